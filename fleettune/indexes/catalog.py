"""Index catalog reports. Name matching is exact and case-sensitive, using the names reported by each server."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettune.functions import as_list
from fleettune.sources.schemas import INDEX_KEY, TABLE_KEY

# Default tables to include in a report.
MAIN_TABLES = ("Employees", "Orders", "OrderDetails")


def is_index() -> Column:
    """Check whether a catalog row is an index rather than a heap (a table without a clustered index)."""
    return F.col("index_type") != "HEAP"


def is_valid() -> Column:
    """Check whether the index status is VALID."""
    return F.col("status") == "VALID"


def enforces_constraint() -> Column:
    """Check whether the index enforces a unique or primary key, and so must be kept regardless of usage."""
    return F.col("is_unique") | F.col("is_primary_key")


def key_list() -> Column:
    """Return the index's ``(column_id, descend)`` pairs in key order, excluding included columns."""
    keys = F.filter("index_columns", lambda entry: entry.key_ordinal > 0)
    sorted_keys = F.sort_array(
        F.transform(
            keys,
            lambda entry: _select_struct_fields(
                entry, "key_ordinal", "column_id", "descend"
            ),
        )
    )
    return F.transform(
        sorted_keys, lambda entry: _select_struct_fields(entry, "column_id", "descend")
    )


def key_prefixes(keys_col: str) -> Column:
    """Return all prefixes of a key list, including the full list. These are the lookups the index supports."""
    return F.transform(keys_col, lambda _, position: F.slice(keys_col, 1, position + 1))


def index_key_columns(
    indexes: DataFrame,
    tables: DataFrame,
    table_names: Sequence[str] = ("EMPLOYEES", "Employees", "Orders"),
) -> DataFrame:
    """Return one row per index key column for the given tables. Columns missing from the table have a null name."""
    selected_indexes = indexes.filter(F.col("table_name").isin(as_list(table_names)))
    index_columns = _explode_index_columns(
        selected_indexes.join(
            tables.select(*TABLE_KEY, "table_columns"), TABLE_KEY, "left"
        )
    )
    report = index_columns.filter(~F.col("is_included_column").eqNullSafe(True)).select(
        *INDEX_KEY,
        "column_id",
        "table_name",
        "index_name",
        "index_type",
        "is_unique",
        "status",
        "column_name",
        "key_ordinal",
        "descend",
        "distinct_keys",
    )
    sort_order = [F.asc_nulls_last("index_name"), F.asc_nulls_last("key_ordinal")]
    return report.orderBy(
        "instance_id", *sort_order, "object_id", "index_id", "column_id"
    )


def table_index_keys(
    indexes: DataFrame, tables: DataFrame, table_name: str = "Employees"
) -> DataFrame:
    """Return one row per index key column for a table, with index cardinality. The primary key sorts first."""
    selected_indexes = indexes.filter(F.col("table_name") == table_name)
    index_columns = _explode_index_columns(
        selected_indexes.join(
            tables.select(*TABLE_KEY, "table_columns"), TABLE_KEY, "left"
        )
    )
    key_columns = index_columns.filter(F.col("key_ordinal") > 0)
    return key_columns.orderBy(
        *TABLE_KEY, F.desc("is_primary_key"), "index_id", "key_ordinal", "column_id"
    ).select(
        *INDEX_KEY,
        "table_name",
        "is_unique",
        "index_name",
        "key_ordinal",
        "column_name",
        "descend",
        "distinct_keys",
        "index_type",
    )


def index_inventory(
    indexes: DataFrame, tables: DataFrame, table_names: Sequence[str] = MAIN_TABLES
) -> DataFrame:
    """Return one row per key or included index column for the given tables. Unknown columns are dropped."""
    selected_tables = tables.filter(F.col("table_name").isin(as_list(table_names)))
    joined = indexes.drop("table_name").join(
        selected_tables.select(*TABLE_KEY, "table_name", "table_columns"), TABLE_KEY
    )
    index_columns = _explode_index_columns(joined)
    report = index_columns.filter(
        F.array_contains("table_columns.column_id", F.col("column_id"))
    ).select(
        *INDEX_KEY,
        "column_id",
        "table_name",
        "index_name",
        "index_type",
        "is_unique",
        "is_primary_key",
        "key_ordinal",
        "column_name",
        "is_included_column",
    )
    return report.orderBy(
        "instance_id",
        "table_name",
        "index_name",
        "key_ordinal",
        "object_id",
        "index_id",
        "column_id",
    )


def index_definitions(indexes: DataFrame, schema: str = "public") -> DataFrame:
    """Return the full definition of every index in a schema."""
    schema_indexes = indexes.filter((F.col("schema_name") == schema) & is_index())
    report = schema_indexes.select(
        *INDEX_KEY, "schema_name", "table_name", "index_name", "index_def"
    )
    return report.orderBy(
        "instance_id",
        "table_name",
        F.asc_nulls_last("index_name"),
        "object_id",
        "index_id",
    )


def _explode_index_columns(indexes: DataFrame) -> DataFrame:
    """Explode ``index_columns`` and look up each column's name in the same row's ``table_columns``."""
    column_name = F.try_element_at(
        F.map_from_entries("table_columns"), F.col("column_id")
    )
    return indexes.select("*", F.inline("index_columns")).withColumn(
        "column_name", column_name
    )


def _select_struct_fields(struct_col: Column, *field_names: str) -> Column:
    return F.struct(*[struct_col[name].alias(name) for name in field_names])
