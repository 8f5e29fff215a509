"""The most expensive statements in each server's cache. A statement's counters are summed across its cursors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettune.functions.numeric import (
    MICROS_PER_SECOND,
    one_if_zero,
    rounded_ratio,
    widen_to_decimal,
)
from fleettune.operators.ranking import RANK, top_per_group
from fleettune.sources.schemas import STATEMENT_KEY

_COUNTERS = ("executions", "elapsed_time", "disk_reads", "buffer_gets")


def expensive_statements(
    cursors: DataFrame,
    k: int = 10,
    executions_threshold: int = 5,
    max_text_length: int = 100,
) -> DataFrame:
    """Return each server's top ``k`` statements by average elapsed time, with truncated SQL text."""
    executions = one_if_zero("executions")
    # Truncating before taking the minimum gives the same result and shuffles far less data.
    statements = _aggregate_statement_totals(
        cursors, F.substring("sql_text", 1, max_text_length)
    )
    candidates = statements.filter(
        F.col("executions") > executions_threshold
    ).withColumn(
        "avg_elapsed_secs",
        rounded_ratio("elapsed_time", widen_to_decimal(executions) * MICROS_PER_SECOND),
    )
    return top_per_group(
        candidates, ["instance_id"], [F.desc("avg_elapsed_secs"), "sql_id"], k
    ).select(
        "instance_id",
        RANK,
        "sql_id",
        rounded_ratio("elapsed_time", MICROS_PER_SECOND).alias("elapsed_secs"),
        "executions",
        "avg_elapsed_secs",
        "disk_reads",
        "buffer_gets",
        rounded_ratio("buffer_gets", executions, places=0)
        .cast("long")
        .alias("bufgets_per_exec"),
        "sql_text",
    )


def disk_heavy_statements(
    cursors: DataFrame,
    k: int = 20,
    disk_reads_threshold: int = 1000,
    executions_threshold: int = 10,
) -> DataFrame:
    """Return each server's top ``k`` statements by disk reads per execution, an indicator of missing indexes."""
    executions = one_if_zero("executions")
    candidates = (
        _aggregate_statement_totals(cursors, F.col("sql_text"))
        .filter(
            (F.col("disk_reads") > disk_reads_threshold)
            & (F.col("executions") > executions_threshold)
        )
        .withColumn("disk_reads_per_exec", rounded_ratio("disk_reads", executions))
    )
    return top_per_group(
        candidates, ["instance_id"], [F.desc("disk_reads_per_exec"), "sql_id"], k
    ).select(
        "instance_id",
        RANK,
        "sql_id",
        "sql_text",
        "executions",
        "disk_reads",
        "buffer_gets",
        "disk_reads_per_exec",
        rounded_ratio("buffer_gets", executions).alias("bufgets_per_exec"),
    )


def _aggregate_statement_totals(cursors: DataFrame, sql_text: Column) -> DataFrame:
    totals = [F.sum(counter).alias(counter) for counter in _COUNTERS]
    return cursors.groupBy(*STATEMENT_KEY).agg(
        *totals, F.min(sql_text).alias("sql_text")
    )
