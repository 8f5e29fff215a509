"""Statement report entry points that read tables from ``data_dir``. ``options`` are forwarded to each report."""

from pyspark.sql import DataFrame, SparkSession

from fleettune.functions.times import TimestampLike
from fleettune.sources.tables import read_table
from fleettune.statements import cache, duration_model, log, texts


def expensive_statements(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the cached statements with the highest elapsed time per execution on each server."""
    return cache.expensive_statements(
        read_table(spark, data_dir, "sql_cursors"), **options
    )


def disk_heavy_statements(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the cached statements with the most disk reads per execution on each server."""
    return cache.disk_heavy_statements(
        read_table(spark, data_dir, "sql_cursors"), **options
    )


def sql_antipattern_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag SQL anti-patterns in each cached statement."""
    return texts.sql_antipattern_scan(read_table(spark, data_dir, "sql_cursors"))


def statement_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize statements by normalized SQL text, for servers that do not provide digests."""
    return texts.statement_patterns(read_table(spark, data_dir, "sql_cursors"))


def slow_statements(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the logged statements that exceeded the duration threshold or used no index."""
    return log.slow_statements(read_table(spark, data_dir, "statement_log"), **options)


def slow_digests(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the slowest patterns in a schema on each server."""
    return log.slow_digests(read_table(spark, data_dir, "statement_log"), **options)


def digest_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the full statement log by pattern in batch mode."""
    return log.digest_rollup(read_table(spark, data_dir, "statement_log"))


def daily_slow_summary(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Aggregate slow statements by day and pattern in batch mode."""
    return log.daily_slow_summary(
        read_table(spark, data_dir, "statement_log"), **options
    )


def tuning_improvement(
    spark: SparkSession,
    data_dir: str,
    changed_at: TimestampLike = "2025-03-17 00:00:00",
    **options
) -> DataFrame:
    """Compare each pattern's mean duration before and after a tuning change."""
    return log.tuning_improvement(
        read_table(spark, data_dir, "statement_log"), changed_at, **options
    )


def digest_latency_percentiles(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Return the median and tail latency of each pattern across all servers."""
    return log.digest_latency_percentiles(
        read_table(spark, data_dir, "statement_log"), **options
    )


def statement_duration_model(
    spark: SparkSession,
    data_dir: str,
    train_before: TimestampLike = "2025-03-24 00:00:00",
    **options
) -> DataFrame:
    """Score recent runs with a model trained on earlier ones, by default flagging those over 10x the prediction."""
    statements = read_table(spark, data_dir, "statement_log")
    return duration_model.unusually_slow_runs(statements, train_before, **options)
