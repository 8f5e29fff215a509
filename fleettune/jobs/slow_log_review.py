"""Incremental daily summary of the slow query log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettune.functions.numeric import decimal_sum
from fleettune.operators.ranking import RANK, top_per_group
from fleettune.sources.increments import RunningTotals
from fleettune.sources.loads import DEFAULT_NUM_LOADS, apply_in_loads
from fleettune.sources.store import Draft, Store
from fleettune.sources.tables import read_table
from fleettune.statements.log import (
    DATE_PATTERN_KEY,
    START_TIME_KEY,
    DAILY_KEY,
    slow_statements_with_date,
    select_with_start_key,
    mean_milliseconds,
)

SUMMARY_TABLE = "slow_log_summary"
PROGRESS_TABLE = "slow_log_loads"


def slow_log_review_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 10,
    loads: int = DEFAULT_NUM_LOADS,
) -> DataFrame:
    """Merge new log files into the stored daily summary and return each day's slowest query patterns."""
    store = Store(spark, output_dir)
    log_df = read_table(spark, data_dir, "statement_log")
    _build_running_summary().declare(store, _prepare_slow_statements(log_df))
    apply_in_loads(store, PROGRESS_TABLE, log_df, merge_load, loads)
    return top_slow_patterns(store.read(SUMMARY_TABLE), k)


def merge_load(draft: Draft, load: DataFrame) -> None:
    """Merge a load's slow statements into the summary by start date, skipping those already counted."""
    _build_running_summary().add(draft, _prepare_slow_statements(load))


def top_slow_patterns(summary_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` query patterns by mean duration for each server and day."""
    with_avg_df = summary_df.withColumn(
        "avg_ms", mean_milliseconds("total_us", "timed_count")
    )
    sort_order = [
        F.desc_nulls_last("avg_ms"),
        F.asc_nulls_last("schema_name"),
        F.asc_nulls_last("digest_text"),
    ]
    return top_per_group(
        with_avg_df, ["instance_id", "log_date"], sort_order, k
    ).select(
        "instance_id",
        "log_date",
        RANK,
        "schema_name",
        "digest_text",
        "slow_count",
        "avg_ms",
    )


def _build_running_summary() -> RunningTotals:
    return RunningTotals(SUMMARY_TABLE, DATE_PATTERN_KEY, START_TIME_KEY, _summarize)


def _prepare_slow_statements(log_df: DataFrame) -> DataFrame:
    return select_with_start_key(
        slow_statements_with_date(log_df), *DAILY_KEY, "duration_us"
    )


def _summarize(statements: DataFrame) -> DataFrame:
    return statements.groupBy(*DAILY_KEY).agg(
        F.count("*").alias("slow_count"),
        F.count("duration_us").alias("timed_count"),
        decimal_sum("duration_us").alias("total_us"),
    )
