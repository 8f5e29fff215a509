"""Routine statistics maintenance job."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettune.concurrency import run_concurrently
from fleettune.functions.times import REPORTING_TIME, TimestampLike
from fleettune.layouts.build import rebuild_layouts
from fleettune.layouts.definitions import MAINTAINED_LAYOUTS, Layout
from fleettune.profiling import stored
from fleettune.profiling.columns import COLUMN_KEY
from fleettune.profiling.keys import ORDER_KEYS
from fleettune.profiling.queries import statistics_age
from fleettune.sources.schemas import COMPANY_TABLES
from fleettune.sources.store import Store
from fleettune.sources.tables import read_tables
from fleettune.space.queries import tablespace_usage


def statistics_maintenance_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: TimestampLike = REPORTING_TIME,
    layouts: Sequence[Layout] = MAINTAINED_LAYOUTS,
) -> DataFrame:
    """Gather the company schema's statistics, rebuild its layouts, and report statistics age and space usage.

    The three steps are independent, so they run concurrently and publish separately. Returns the stored statistics
    for every column.
    """
    store = Store(spark, output_dir)
    tables = read_tables(spark, data_dir, COMPANY_TABLES)
    run_concurrently(
        spark,
        [
            partial(_gather_statistics, store, tables, as_of),
            partial(rebuild_layouts, store, layouts, tables),
            partial(_write_reports, store, data_dir, as_of),
        ],
    )
    column_stats = store.read(stored.COLUMN_STATISTICS).filter(
        F.col("table_name").isin(*tables)
    )
    return column_stats.select(
        *COLUMN_KEY,
        "num_rows",
        "num_nulls",
        "num_distinct",
        "histogram",
        "last_analyzed"
    )


def _gather_statistics(
    store: Store, tables: Mapping[str, DataFrame], as_of: TimestampLike
) -> None:
    with store.publish() as draft:
        stored.analyze(
            draft,
            tables,
            as_of,
            with_histograms=True,
            keys={"customer_orders": ORDER_KEYS},
        )


def _write_reports(store: Store, data_dir: str, as_of: TimestampLike) -> None:
    with store.publish() as draft:
        draft.replace_all(
            {
                "statistics_age": statistics_age(store.spark, data_dir, as_of),
                "tablespace_usage": tablespace_usage(store.spark, data_dir),
            }
        )
