"""Entry points for building, querying and maintaining layouts over a directory of tables.

Each entry point writes its layout to ``output_dir`` and queries the stored copy.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettune.concurrency import run_concurrently
from fleettune.functions.text import unicode_upper
from fleettune.layouts import bitmap, build, definitions, health, maintenance, merge
from fleettune.layouts.definitions import Layout
from fleettune.operators.bags import union_all
from fleettune.sources.schemas import ORDER_COLUMNS
from fleettune.sources.store import Store
from fleettune.sources.tables import read_table, read_tables


def layout_sorted(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store employees sorted by email, the equivalent of a single-column index."""
    return _build_from_source(spark, data_dir, output_dir, definitions.EMP_EMAIL)


def layout_composite(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date | str = "2024-01-01",
    last_day: date | str = "2024-06-30",
    status: str = "Delivered",
) -> DataFrame:
    """Store orders sorted by date (descending) and status, then filter them by date range and status."""
    layout = replace(
        definitions.ORD_DATE_STATUS,
        name="ord_newest_first",
        descending=("order_date",),
        include=("order_id", "customer_id", "total_amount"),
    )
    in_date_range = F.col("order_date").between(
        F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    )
    matches = _build_from_source(spark, data_dir, output_dir, layout).filter(
        in_date_range & (F.col("status") == status)
    )
    return matches.select(
        "order_id", "order_date", "status", "customer_id", "total_amount"
    )


def layout_covering(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store only the order columns needed by spending queries, sorted by customer, date and status."""
    return _build_from_source(spark, data_dir, output_dir, definitions.ORD_COVERING)


def layout_partial(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store only the ids of active employees, sorted by department and salary."""
    layout = replace(
        definitions.EMP_ACTIVE, name="emp_active_ids", include=("employee_id",)
    )
    return _build_from_source(spark, data_dir, output_dir, layout).select(
        "employee_id", *layout.keys
    )


def layout_expression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store employee emails sorted by their uppercase form, enabling pushdown of case-insensitive lookups."""
    layout = replace(
        definitions.EMP_EMAIL_UPPER,
        name="emp_email_upper_ids",
        include=("employee_id", "email"),
    )
    return _build_from_source(spark, data_dir, output_dir, layout).select(
        "employee_id", *layout.keys, "email"
    )


def layout_prefix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prefix: str = "Ma",
) -> DataFrame:
    """Store employees sorted by last name in binary order, then return those whose last name starts with ``prefix``."""
    stored = _build_from_source(spark, data_dir, output_dir, definitions.EMP_LASTNAME)
    return stored.filter(F.col("last_name").startswith(prefix)).select(
        "employee_id", "first_name", "last_name"
    )


def employee_index_lookups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    email: str = "Probe@Example.com",
    department_id: int = 1,
    status: str = "Active",
) -> DataFrame:
    """Look up employees by case-insensitive email and by department and status, each from its own covering layout."""
    store = Store(spark, output_dir)
    by_email = definitions.EMP_BY_EMAIL
    by_department = definitions.EMP_BY_DEPT_STATUS
    build.build_outdated_layouts(
        store, [by_email, by_department], read_tables(spark, data_dir, ["employees"])
    )
    predicates = {
        by_email.name: F.col("email_upper") == unicode_upper(F.lit(email)),
        by_department.name: (F.col("department_id") == department_id)
        & (F.col("status") == status),
    }
    matches = union_all(
        store.read(name).filter(predicate).withColumn("layout_name", F.lit(name))
        for name, predicate in predicates.items()
    )
    return matches.select(
        "layout_name", "employee_id", "first_name", "last_name", "email", "salary"
    )


def layout_bitmap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store bitmap indexes on employee status and department, and use them to count each combination."""
    employees = read_table(spark, data_dir, "employees")
    with Store(spark, output_dir).publish() as draft:
        draft.replace_all(
            {
                "emp_status_bitmap": bitmap.build_bitmap(
                    employees, "status", "employee_id"
                ),
                "emp_dept_bitmap": bitmap.build_bitmap(
                    employees, "department_id", "employee_id"
                ),
            }
        )
    counts = bitmap.count_value_pairs(
        draft.read("emp_status_bitmap"),
        "status",
        draft.read("emp_dept_bitmap"),
        "department_id",
    )
    return counts.withColumnsRenamed(
        {"row_count": "employee_count", "first_count": "status_count"}
    )


def layout_merge_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Incrementally merge order versions into the pending orders layout, one load at a time."""
    layout = definitions.ORD_PENDING
    tables = read_tables(spark, data_dir, [layout.table])
    versions = read_table(spark, data_dir, "order_versions")
    pending = merge.keep_layout_current(
        Store(spark, output_dir), layout, tables, versions, **options
    )
    return pending.select(
        "order_id", "customer_id", "order_date", "total_amount", "version_no"
    )


def layout_health(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = ("order_id", "customer_id"),
) -> DataFrame:
    """Report the size and key range of each file in the orders table, and how many are out of order."""
    return health.layout_health(read_table(spark, data_dir, "customer_orders"), keys)


def layout_lookup_cost(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = ("order_id", "order_date", "customer_id"),
) -> DataFrame:
    """Report how much of the orders table a lookup on each key must scan, to show what a layout would save."""
    orders = read_table(spark, data_dir, "customer_orders")
    return union_all(
        run_concurrently(
            spark, [partial(health.lookup_cost, orders, key) for key in keys]
        )
    )


def compact_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mirror the source files of the orders table, then compact and re-sort only the small or overlapping ones."""
    store = Store(spark, output_dir)
    with store.publish() as draft:
        maintenance.mirror_source_files(
            draft, "orders", read_table(spark, data_dir, "customer_orders")
        )
    with store.publish() as draft:
        maintenance.reorganize(draft, "orders", "order_id")
    return store.read("orders").select(
        *ORDER_COLUMNS,
        F.col("file_id").alias("source_file_id"),
        (~health.is_in_source_file()).alias("rewritten"),
    )


def rebuild_layout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Rewrite all orders sorted by customer, leaving free space per file, and return them with new file numbers."""
    keys = ["customer_id", "order_id"]
    orders = read_table(spark, data_dir, "customer_orders")
    with Store(spark, output_dir).publish() as draft:
        maintenance.rebuild(
            draft, "orders_by_customer", orders, keys, "file_id", **options
        )
    numbered = maintenance.with_file_numbers(
        draft.read("orders_by_customer"), keys, "new_file_no"
    )
    return numbered.select(*ORDER_COLUMNS, "new_file_no")


def rebuild_layouts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layouts: Sequence[Layout] = definitions.MAINTAINED_LAYOUTS,
    **options,
) -> DataFrame:
    """Rebuild each usable, permanent layout in ``layouts`` from its source table, continuing if one fails."""
    tables = read_tables(spark, data_dir, {layout.table for layout in layouts})
    return build.rebuild_layouts(Store(spark, output_dir), layouts, tables, **options)


def _build_from_source(
    spark: SparkSession, data_dir: str, output_dir: str | None, layout: Layout
) -> DataFrame:
    return build.build_layout(
        Store(spark, output_dir), layout, read_tables(spark, data_dir, [layout.table])
    )
