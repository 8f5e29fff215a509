"""Rebuild all layouts of a table at a given fill factor."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettune.concurrency import run_concurrently
from fleettune.layouts.build import (
    FILL_FACTOR_PCT,
    build_layout,
    build_layouts,
    rows_at_fill_factor,
    read_layout_definitions,
)
from fleettune.layouts.definitions import EMPLOYEE_INDEXES, Layout
from fleettune.layouts.maintenance import with_file_numbers
from fleettune.operators.bags import union_all
from fleettune.sources.store import Store
from fleettune.sources.tables import read_tables


def table_reindex_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "employees",
    layouts: Sequence[Layout] = EMPLOYEE_INDEXES,
    fill_pct: int = FILL_FACTOR_PCT,
    full_files: int = 16,
) -> DataFrame:
    """Rebuild a table's registered layouts at a fill factor and return each row's file number per layout.

    File capacity is the table's row count divided by ``full_files``, and each new file holds at most ``fill_pct``
    percent of that. Readers see the previous version of each layout until its rebuild completes.
    """
    store = Store(spark, output_dir)
    tables = read_tables(
        spark, data_dir, {table, *(layout.table for layout in layouts)}
    )
    build_layouts(store, layouts, tables)
    row_limit = rows_at_fill_factor(
        math.ceil(tables[table].count() / full_files), fill_pct
    )

    def rebuild_layout(layout: Layout) -> DataFrame:
        layout_df = build_layout(store, layout, tables, row_limit)
        return with_file_numbers(
            layout_df, layout.entry_key, "file_no", layout.order()
        ).select(
            F.lit(layout.name).alias("layout_name"),
            *layout.row_key,
            F.lit(row_limit).cast("long").alias("row_limit"),
            "file_no"
        )

    registered_layouts = read_layout_definitions(store.current(), table)
    return union_all(
        run_concurrently(
            spark, [partial(rebuild_layout, layout) for layout in registered_layouts]
        )
    )
