"""Entry points that run the wait reports on the tables in ``data_dir``. ``options`` are forwarded to each report."""

from pyspark.sql import DataFrame, SparkSession

from fleettune.sources.exports import good_lines
from fleettune.sources.tables import read_table
from fleettune.waits import clusters, deltas, events, file_io, sessions


def top_waits(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the top events by cumulative wait time for each instance and snapshot."""
    return events.top_waits(read_table(spark, data_dir, "wait_history"), **options)


def latest_snapshot_waits(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the top events by wait time in each instance's latest snapshot."""
    latest_df = events.get_latest_snapshots(read_table(spark, data_dir, "wait_history"))
    return events.latest_snapshot_waits(latest_df, **options)


def wait_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wait counter deltas between consecutive snapshots, accounting for restarts."""
    return deltas.wait_deltas(read_table(spark, data_dir, "wait_history"))


def weekly_wait_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly wait time per instance and wait class."""
    return deltas.weekly_wait_review(read_table(spark, data_dir, "wait_history"))


def slow_statement_wait_context(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Return the instance's dominant wait at the time each slow statement started."""
    statement_log_df = read_table(spark, data_dir, "statement_log")
    return deltas.slow_statement_wait_context(
        statement_log_df, read_table(spark, data_dir, "wait_history"), **options
    )


def instance_wait_clusters(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return clusters of instances that share a bottleneck."""
    return clusters.instance_wait_clusters(
        read_table(spark, data_dir, "wait_history"), **options
    )


def waiting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active user sessions and their wait events at each poll."""
    return sessions.waiting_sessions(read_table(spark, data_dir, "session_samples"))


def blocking_pairs(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the blocker/waiter pairs at each poll, with the blocker's SQL text."""
    samples_df = read_table(spark, data_dir, "session_samples")
    return sessions.blocking_pairs(
        samples_df, read_table(spark, data_dir, "sql_cursors"), **options
    )


def blocking_roots(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the root blocker of each blocked session, which is the session to act on."""
    return sessions.blocking_roots(
        read_table(spark, data_dir, "session_samples"), **options
    )


def worst_blockers(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the top root blockers per instance, each with its kill statement."""
    return sessions.worst_blockers(blocking_roots(spark, data_dir), **options)


def deadlock_cycles(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the deadlock cycles and the number of other sessions that each one blocks."""
    return sessions.deadlock_cycles(
        read_table(spark, data_dir, "session_samples"), **options
    )


def file_io_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average read and write latency per data file and capture."""
    exports_df = read_table(spark, data_dir, "view_exports")
    return file_io.file_io_latency(
        good_lines(exports_df, "file_stats"), good_lines(exports_df, "data_files")
    )
