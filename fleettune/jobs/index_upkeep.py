"""Incrementally update all layouts of the orders table."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettune.concurrency import run_concurrently
from fleettune.layouts.definitions import ORDER_INDEXES, Layout
from fleettune.layouts.maintenance import with_file_numbers
from fleettune.layouts.merge import (
    VERSIONS_APPLIED_TABLE,
    read_first_keys,
    keep_layout_current,
    initialize_layouts,
)
from fleettune.operators.bags import union_all
from fleettune.sources.loads import DEFAULT_NUM_LOADS
from fleettune.sources.schemas import ORDER_COLUMNS
from fleettune.sources.store import Store
from fleettune.sources.tables import read_table


def index_upkeep_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layouts: Sequence[Layout] = ORDER_INDEXES,
    loads: int = DEFAULT_NUM_LOADS,
) -> DataFrame:
    """Merge new order versions into every layout and return each layout's orders, file numbers and versions applied."""
    store = Store(spark, output_dir)
    versions = read_table(spark, data_dir, "order_versions")
    tables = {
        "customer_orders": read_table(spark, data_dir, "customer_orders").select(
            *ORDER_COLUMNS
        )
    }

    layouts_to_update = initialize_layouts(store, layouts, tables)
    run_concurrently(
        spark,
        [
            partial(keep_layout_current, store, layout, tables, versions, loads)
            for layout in layouts_to_update
        ],
    )
    release = store.current()

    def read_layout(layout: Layout) -> DataFrame:
        layout_df = release.read(layout.name)
        first_keys = read_first_keys(release, layout)
        versions_applied = F.lit(
            release.marks[layout.name][VERSIONS_APPLIED_TABLE]
        ).cast("long")
        numbered = with_file_numbers(
            layout_df, layout.entry_key, "file_no", layout.order(), first_keys
        )
        return numbered.withColumns(
            {
                "layout_name": F.lit(layout.name),
                VERSIONS_APPLIED_TABLE: versions_applied,
            }
        )

    combined = union_all(
        run_concurrently(spark, [partial(read_layout, layout) for layout in layouts])
    )
    return combined.select(
        "layout_name", *ORDER_COLUMNS, "file_no", VERSIONS_APPLIED_TABLE
    )
