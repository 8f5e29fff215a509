"""Aggregations over the statement log, the largest table.

Statements can be delivered more than once, so they are deduplicated after filtering and column pruning. This is
the only shuffle of unaggregated rows; it is keyed by statement ID, so a hot server or pattern cannot cause skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettune.functions import ColumnOrName
from fleettune.functions.numeric import (
    MICROS_PER_MILLI,
    MICROS_PER_SECOND,
    percent,
    rounded_ratio,
    decimal_sum,
    widen_to_decimal,
)
from fleettune.functions.times import (
    TimestampLike,
    timestamp_literal,
    floor_epoch_seconds,
)
from fleettune.operators.bags import deduplicate_by_key
from fleettune.operators.ranking import RANK, top_per_group

SLOW_THRESHOLD_US = MICROS_PER_SECOND

PATTERN_KEY = ["instance_id", "schema_name", "digest_text"]
DAILY_KEY = ["instance_id", "log_date", "schema_name", "digest_text"]
# Keys for stored statements and daily totals. The time column comes first to enable file skipping.
START_TIME_KEY = ["start_second", "statement_id"]
DATE_PATTERN_KEY = ["log_date", *PATTERN_KEY]
# Input columns for the per-pattern and daily aggregations.
PATTERN_INPUT_COLUMNS = ["started_at", "duration_us", "rows_examined", "rows_sent"]
DAILY_INPUT_COLUMNS = ["duration_us", "rows_examined", "used_index"]


def deduplicate_statements(log: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select ``statement_id`` and the given columns, deduplicated by ``statement_id``."""
    return deduplicate_by_key(log, ["statement_id"], *columns)


def select_with_start_key(log: DataFrame, *columns: str) -> DataFrame:
    """Select the ``START_TIME_KEY`` columns and the given columns."""
    return log.select(
        floor_epoch_seconds("started_at").alias("start_second"),
        "statement_id",
        *columns,
    )


def is_slow(above_us: int = SLOW_THRESHOLD_US, unindexed: bool = True) -> Column:
    """Return the slow-log predicate: duration exceeds the threshold or, with ``unindexed``, ``used_index`` is false."""
    exceeds_threshold = F.col("duration_us") > above_us
    return exceeds_threshold | ~F.col("used_index") if unindexed else exceeds_threshold


def mean_milliseconds(total_us: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the exact mean in milliseconds, rounded to 3 decimal places, or null if ``count`` is zero."""
    return rounded_ratio(total_us, widen_to_decimal(count) * MICROS_PER_MILLI, places=3)


def slow_statements(
    log: DataFrame, above_us: int = SLOW_THRESHOLD_US, unindexed: bool = True
) -> DataFrame:
    """Return the slow statements, each with a ``reason``: ``duration``, ``no_index`` or ``both``."""
    exceeds_threshold = is_slow(above_us, unindexed=False)
    reason = (
        F.when(exceeds_threshold & ~F.col("used_index"), "both")
        .when(exceeds_threshold, "duration")
        .otherwise("no_index")
    )
    return deduplicate_statements(
        log.filter(is_slow(above_us, unindexed)),
        "instance_id",
        "started_at",
        "schema_name",
        "digest_text",
        "duration_us",
        "rows_examined",
        "rows_sent",
        reason.alias("reason"),
    )


def slow_digests(log: DataFrame, schema: str = "companydb", k: int = 10) -> DataFrame:
    """Return the top ``k`` patterns per server by mean duration in the given schema."""
    statements = deduplicate_statements(
        log.filter(F.col("schema_name") == schema),
        "instance_id",
        F.col("digest_text").alias("query_pattern"),
        "duration_us",
        "rows_examined",
        "rows_sent",
    )
    pattern_stats = statements.groupBy("instance_id", "query_pattern").agg(
        F.count("*").alias("executions"),
        mean_milliseconds(decimal_sum("duration_us"), F.count("duration_us")).alias(
            "avg_ms"
        ),
        F.max("duration_us").alias("max_us"),
        F.sum("rows_examined").alias("rows_examined"),
        F.sum("rows_sent").alias("rows_returned"),
    )
    order = [F.desc_nulls_last("avg_ms"), F.asc_nulls_last("query_pattern")]
    return top_per_group(pattern_stats, ["instance_id"], order, k).select(
        "instance_id",
        RANK,
        "query_pattern",
        "executions",
        "avg_ms",
        rounded_ratio("max_us", MICROS_PER_MILLI, places=3).alias("max_ms"),
        "rows_examined",
        "rows_returned",
    )


def digest_rollup(log: DataFrame) -> DataFrame:
    """Aggregate all statements by server, schema and pattern."""
    return with_mean_duration(
        pattern_totals(
            deduplicate_statements(log, *PATTERN_KEY, *PATTERN_INPUT_COLUMNS)
        )
    )


def pattern_totals(statements: DataFrame) -> DataFrame:
    """Compute mergeable aggregates of deduplicated statements by server, schema and pattern."""
    return statements.groupBy(*PATTERN_KEY).agg(
        F.count("*").alias("count_star"),
        decimal_sum("duration_us").alias("total_us"),
        F.count("duration_us").alias("timed_count"),
        F.max("duration_us").alias("max_us"),
        F.sum("rows_examined").alias("sum_rows_examined"),
        F.sum("rows_sent").alias("sum_rows_sent"),
        F.min("started_at").alias("first_seen"),
        F.max("started_at").alias("last_seen"),
    )


def with_mean_duration(totals: DataFrame) -> DataFrame:
    """Replace ``total_us`` and ``timed_count`` in the output of ``pattern_totals`` with ``avg_us``."""
    mean = F.try_divide(F.col("total_us").cast("double"), "timed_count")
    return (
        totals.withColumn("total_us", mean)
        .withColumnRenamed("total_us", "avg_us")
        .drop("timed_count")
    )


def slow_statements_with_date(
    log: DataFrame, above_us: int = SLOW_THRESHOLD_US
) -> DataFrame:
    """Filter to slow statements and add ``log_date``, derived from the start time rather than the arrival time."""
    return log.filter(is_slow(above_us)).withColumn(
        "log_date", F.col("started_at").cast("date")
    )


def daily_slow_summary(log: DataFrame, above_us: int = SLOW_THRESHOLD_US) -> DataFrame:
    """Aggregate slow statements by server, day, schema and pattern."""
    return daily_totals(
        deduplicate_statements(
            slow_statements_with_date(log, above_us), *DAILY_KEY, *DAILY_INPUT_COLUMNS
        )
    )


def daily_totals(statements: DataFrame) -> DataFrame:
    """Aggregate deduplicated statements by server, ``log_date``, schema and pattern."""
    return statements.groupBy(*DAILY_KEY).agg(
        F.count("*").alias("slow_count"),
        F.count_if(~F.col("used_index")).alias("no_index_count"),
        F.sum("duration_us").alias("total_us"),
        F.max("duration_us").alias("max_us"),
        F.sum("rows_examined").alias("rows_examined"),
    )


def tuning_improvement(
    log: DataFrame, changed_at: TimestampLike, min_runs: int = 5
) -> DataFrame:
    """Return each pattern's mean duration before and after a change, and the percentage improvement.

    A pattern needs at least ``min_runs`` timed runs in each period. A slowdown gives a negative percentage.
    """
    timed_runs = log.filter(
        F.col("duration_us").isNotNull() & F.col("digest_text").isNotNull()
    )
    is_before_expr = (F.col("started_at") < timestamp_literal(changed_at)).alias(
        "is_before"
    )
    is_before = F.col("is_before")
    duration = F.col("duration_us")
    period_totals = (
        deduplicate_statements(timed_runs, *PATTERN_KEY, "duration_us", is_before_expr)
        .groupBy(*PATTERN_KEY)
        .agg(
            F.count_if(is_before).alias("before_runs"),
            F.count_if(~is_before).alias("after_runs"),
            decimal_sum(F.when(is_before, duration)).alias("before_us"),
            decimal_sum(F.when(~is_before, duration)).alias("after_us"),
        )
    )
    # Scale both means to a common denominator, which cancels out in the percentage.
    scaled_before = F.col("before_us") * F.col("after_runs")
    scaled_after = F.col("after_us") * F.col("before_runs")
    return period_totals.filter(
        F.least("before_runs", "after_runs") >= max(min_runs, 1)
    ).select(
        *PATTERN_KEY,
        "before_runs",
        "after_runs",
        (
            F.col("before_us").cast("double") / F.col("before_runs") / MICROS_PER_MILLI
        ).alias("before_avg_ms"),
        (
            F.col("after_us").cast("double") / F.col("after_runs") / MICROS_PER_MILLI
        ).alias("after_avg_ms"),
        percent(scaled_before - scaled_after, scaled_before).alias("improvement_pct"),
    )


def digest_latency_percentiles(log: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Return approximate fleet-wide p50, p95 and p99 latency per pattern, with the exact count and maximum.

    The quantiles use mergeable sketches with a relative rank error of ``1 / accuracy``, so even the
    hottest pattern sends only one sketch per map task to its reducer.
    """
    timed_runs = deduplicate_statements(
        log.filter(F.col("duration_us").isNotNull()), "digest_text", "duration_us"
    )
    quantiles = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}
    estimates = F.approx_percentile("duration_us", list(quantiles.values()), accuracy)
    return timed_runs.groupBy("digest_text").agg(
        F.count("*").alias("executions"),
        *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        F.max("duration_us").alias("max_us"),
    )
