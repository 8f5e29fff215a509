"""Measure layout fragmentation, choose and apply a maintenance action, and verify the result."""

from collections.abc import Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettune.concurrency import run_concurrently
from fleettune.functions.times import REPORTING_TIME, TimestampLike
from fleettune.layouts.maintenance import maintain, mirror_source_files
from fleettune.profiling.stored import save_table_statistics
from fleettune.sources.store import Store
from fleettune.sources.tables import read_table, create_records_df

MAINTENANCE_LOG_TABLE = "maintenance_log"

_SOURCE_TABLE = "orders_as_exported"
_OUTCOME_SCHEMA = """key_name string, fragmentation_pct decimal(38,2), action string, row_count bigint, rows_changed bigint,
    fragmentation_after_pct decimal(38,2)"""


def layout_maintenance_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keys: Sequence[str] = ("order_id", "order_date", "customer_id"),
    as_of: TimestampLike = REPORTING_TIME,
) -> DataFrame:
    """Cluster a copy of the orders table by each key, using the cheapest sufficient maintenance action.

    The copies initially share one set of files. They are published, with refreshed table statistics, only if all of
    them still contain exactly the source rows. Returns the metrics and the action taken for each key.
    """
    table_names = {key: f"orders_by_{key}" for key in keys}
    with Store(spark, output_dir).publish() as draft:
        orders = read_table(spark, data_dir, "customer_orders")
        mirror_source_files(draft, _SOURCE_TABLE, orders)
        for name in table_names.values():
            draft.link(name, draft.paths(_SOURCE_TABLE), orders.drop("file_id").schema)

        outcomes = run_concurrently(
            spark,
            [partial(maintain, draft, name, key) for key, name in table_names.items()],
        )
        report = create_records_df(spark, map(asdict, outcomes), _OUTCOME_SCHEMA)
        save_table_statistics(
            draft, {name: draft.read(name) for name in table_names.values()}, as_of
        )
        draft.append(
            MAINTENANCE_LOG_TABLE, report.withColumn("run_no", F.lit(draft.number))
        )
    return report
