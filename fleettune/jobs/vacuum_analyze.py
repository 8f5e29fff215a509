"""Vacuum and analyze the orders table."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettune.concurrency import run_concurrently
from fleettune.functions.times import REPORTING_TIME, TimestampLike, timestamp_literal
from fleettune.layouts.build import in_key_order
from fleettune.operators.versions import VERSION, apply_versions
from fleettune.profiling.stored import analyze
from fleettune.sources.store import Store
from fleettune.sources.tables import read_table

VACUUM_LOG_TABLE = "vacuum_log"


def vacuum_analyze_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: TimestampLike = REPORTING_TIME,
) -> DataFrame:
    """Rewrite the orders table without dead or deleted row versions, refresh statistics, and return the live rows."""
    orders = read_table(spark, data_dir, "customer_orders")
    versions = read_table(spark, data_dir, "order_versions")
    return vacuum_analyze(
        Store(spark, output_dir),
        "customer_orders",
        orders,
        versions,
        ["order_id"],
        as_of,
    )


def vacuum_analyze(
    store: Store,
    name: str,
    table: DataFrame,
    versions: DataFrame,
    key: Sequence[str],
    as_of: TimestampLike,
) -> DataFrame:
    """Atomically publish the live rows sorted by key, their statistics, and a log entry counting removed versions."""
    with store.publish() as draft:
        draft.replace(
            name,
            in_key_order(
                apply_versions(table, versions, key), [F.asc(col) for col in key], key
            ),
        )
        live_df = draft.read(name)

        base_count = table.agg(F.count("*")).scalar()
        version_count = versions.agg(F.count_distinct(VERSION)).scalar()
        log_entry = live_df.agg(F.count("*").alias("versions_kept")).select(
            F.lit(name).alias("table_name"),
            timestamp_literal(as_of).alias("vacuumed_at"),
            "versions_kept",
            (base_count + version_count - F.col("versions_kept")).alias(
                "versions_removed"
            ),
        )
        run_concurrently(
            store.spark,
            [
                partial(draft.append, VACUUM_LOG_TABLE, log_entry),
                partial(analyze, draft, {name: live_df}, as_of),
            ],
        )
    return live_df
