"""The ``Layout`` class and the layout definitions for the company schema."""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettune.sources.schemas import TABLES


class LayoutError(ValueError):
    """Raised when a layout definition is invalid for its source table."""


@dataclass(frozen=True)
class Layout:
    """A copy of ``table`` sorted by ``keys``, nulls last. The other fields model common index types."""

    name: str
    table: str
    keys: tuple[str, ...]
    # Keys sorted in descending order.
    descending: tuple[str, ...] = ()
    # Covering index: non-key columns to store. None stores all columns.
    include: tuple[str, ...] | None = None
    # Partial index: a SQL predicate that selects the rows to store.
    where: str | None = None
    # Function-based index: maps computed key names to SQL expressions.
    computed: Mapping[str, str] = field(default_factory=dict)
    # Other columns used in equality lookups; Parquet writes a Bloom filter for each in every row group.
    bloom_filters: tuple[str, ...] = ()
    # Maintenance skips unusable and temporary layouts.
    is_usable: bool = True
    is_temporary: bool = False

    @classmethod
    def from_json(cls, json_str: str) -> "Layout":
        """Deserialize a definition produced by ``as_json``."""
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in json.loads(json_str).items()
            }
        )

    @property
    def row_key(self) -> list[str]:
        """The source table's primary key, or an empty list if the table is not declared in ``TABLES``."""
        return list(TABLES[self.table].key) if self.table in TABLES else []

    @property
    def entry_key(self) -> list[str]:
        """The layout keys, followed by the primary key as a tiebreaker."""
        return list(dict.fromkeys([*self.keys, *self.row_key]))

    def order(self) -> list[Column]:
        """Return the layout's sort expressions."""
        return [
            (F.desc_nulls_last if key in self.descending else F.asc_nulls_last)(key)
            for key in self.entry_key
        ]

    def columns(self, source_df: DataFrame) -> list[str]:
        """Return the names of the columns to store."""
        return (
            source_df.columns if self.include is None else [*self.keys, *self.include]
        )

    def as_json(self) -> str:
        """Serialize the definition to JSON for storage alongside the layout."""
        return json.dumps(asdict(self), sort_keys=True)

    def source_rows(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Validate the definition and return the filtered source rows with computed keys added."""
        if self.table not in tables:
            raise LayoutError(f"{self.name}: there is no table {self.table}")
        if not self.keys or not set(self.descending) <= set(self.keys):
            raise LayoutError(
                f"{self.name}: needs at least one key, and only keys can be descending"
            )
        try:
            df = tables[self.table].filter(self.where or "true")
            df = df.withColumns(
                {name: F.expr(expression) for name, expression in self.computed.items()}
            )
        except AnalysisException as error:
            raise LayoutError(f"{self.name}: {error.getMessage()}") from error
        required_cols = (*self.keys, *(self.include or ()), *self.bloom_filters)
        if missing_cols := [name for name in required_cols if name not in df.columns]:
            raise LayoutError(
                f"{self.name}: {self.table} has no column {', '.join(missing_cols)}"
            )
        return df


EMP_EMAIL = Layout("emp_email", "employees", ("email",))
EMP_DEPT = Layout("emp_dept", "employees", ("department_id",))
EMP_STATUS = Layout("emp_status", "employees", ("status",))
EMP_DEPT_STATUS = Layout("emp_dept_status", "employees", ("department_id", "status"))
# An explicit collation makes the stored key independent of the locale of the machine that computes it.
EMP_EMAIL_UPPER = Layout(
    "emp_email_upper",
    "employees",
    ("email_upper",),
    computed={"email_upper": "upper(email COLLATE UNICODE)::string"},
)
EMP_LASTNAME = Layout("emp_lastname", "employees", ("last_name",))
EMP_ACTIVE = Layout(
    "emp_active", "employees", ("department_id", "salary"), where="status = 'Active'"
)
ORD_DATE_STATUS = Layout("ord_date_status", "customer_orders", ("order_date", "status"))
ORD_COVERING = Layout(
    "ord_covering",
    "customer_orders",
    ("customer_id", "order_date", "status"),
    include=("total_amount",),
)

COMPANY_LAYOUTS = (
    EMP_EMAIL,
    EMP_DEPT,
    EMP_STATUS,
    EMP_DEPT_STATUS,
    EMP_EMAIL_UPPER,
    EMP_LASTNAME,
    EMP_ACTIVE,
    ORD_DATE_STATUS,
    ORD_COVERING,
)
# Layouts rebuilt by the statistics maintenance job.
MAINTAINED_LAYOUTS = (EMP_EMAIL, EMP_DEPT_STATUS, EMP_ACTIVE, ORD_DATE_STATUS)

# Covering layouts that serve employee lookups without reading the source table.
EMP_BY_EMAIL = replace(
    EMP_EMAIL_UPPER, include=("employee_id", "first_name", "last_name", "email")
)
EMP_BY_DEPT_STATUS = replace(
    EMP_DEPT_STATUS, include=("employee_id", "first_name", "last_name", "salary")
)
EMPLOYEE_INDEXES = (
    replace(EMP_EMAIL, include=("employee_id",)),
    replace(EMP_EMAIL_UPPER, include=("employee_id",)),
    EMP_BY_DEPT_STATUS,
    replace(EMP_ACTIVE, include=("employee_id",)),
)

# These layouts are maintained by incremental merges instead of full rebuilds.
ORDER_INDEXES = (replace(ORD_DATE_STATUS, descending=("order_date",)), ORD_COVERING)
ORD_PENDING = Layout(
    "ord_pending",
    "customer_orders",
    ("order_date",),
    include=("order_id", "customer_id", "total_amount"),
    where="status = 'Pending'",
)
