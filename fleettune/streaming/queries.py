"""Streaming entry points that read tables from ``data_dir``.

Each entry point processes the files added since its last run with the same ``output_dir``, in micro-batches of
``files_per_batch`` if given, then stops and returns the stored result.
"""

from pyspark.sql import DataFrame, SparkSession

from fleettune.company.sales import sort_by_month
from fleettune.sources.store import Store
from fleettune.sources.tables import read_table, stream_table
from fleettune.statements.log import with_mean_duration
from fleettune.streaming import revenue, sessions, statements, waits


def stream_daily_slow_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the statement log and maintain daily totals of slow statements by pattern."""
    store = Store(spark, output_dir)
    log = stream_table(spark, data_dir, "statement_log", files_per_batch)
    statements.start_daily_slow_summary_stream(log, store).awaitTermination()
    return store.read(statements.DAILY_SLOW_SUMMARY)


def stream_digest_rollup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the statement log and maintain running totals per pattern."""
    store = Store(spark, output_dir)
    log = stream_table(spark, data_dir, "statement_log", files_per_batch)
    statements.start_digest_totals_stream(log, store).awaitTermination()
    return with_mean_duration(store.read(statements.DIGEST_TOTALS))


def stream_session_waits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream session samples and maintain per-minute wait statistics for each server's active user sessions."""
    store = Store(spark, output_dir)
    samples = stream_table(spark, data_dir, "session_samples", files_per_batch)
    sessions.start_session_waits_stream(samples, store).awaitTermination()
    return store.read(sessions.SESSION_WAITS).drop(*sessions.LOOKUP_COLUMNS)


def stream_blocking_episodes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    **options
) -> DataFrame:
    """Stream session samples and maintain each session's blocking episodes."""
    store = Store(spark, output_dir)
    samples = stream_table(spark, data_dir, "session_samples", files_per_batch)
    sessions.start_blocking_episodes_stream(
        samples, store, **options
    ).awaitTermination()
    return store.read(sessions.BLOCKING_EPISODES).drop(*sessions.LOOKUP_COLUMNS)


def stream_wait_deltas(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream wait snapshots and maintain per-snapshot wait deltas, correcting them when late data arrives."""
    store = Store(spark, output_dir)
    history = stream_table(spark, data_dir, "wait_history", files_per_batch)
    waits.start_wait_deltas_stream(history, store).awaitTermination()
    return store.read(waits.SNAPSHOT_DELTAS)


def stream_revenue_upkeep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream order versions and update monthly revenue incrementally."""
    store = Store(spark, output_dir)
    versions = stream_table(spark, data_dir, "order_versions", files_per_batch)
    revenue.start_revenue_stream(
        read_table(spark, data_dir, "customer_orders"), versions, store
    ).awaitTermination()
    return sort_by_month(store.read(revenue.MONTHLY_REVENUE).drop("priced_orders"))
