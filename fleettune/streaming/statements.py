"""Streaming versions of the statement log aggregations, updated incrementally per micro-batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleettune.sources.increments import RunningTotals
from fleettune.sources.store import Store
from fleettune.statements.log import (
    DATE_PATTERN_KEY,
    START_TIME_KEY,
    DAILY_INPUT_COLUMNS,
    DAILY_KEY,
    PATTERN_INPUT_COLUMNS,
    PATTERN_KEY,
    daily_totals,
    slow_statements_with_date,
    select_with_start_key,
    pattern_totals,
)
from fleettune.streaming.sink import start_totals_stream

DAILY_SLOW_SUMMARY = "daily_slow_summary"
DIGEST_TOTALS = "digest_totals"


def start_daily_slow_summary_stream(
    log: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain daily totals of slow statements by pattern. A late statement updates the day on which it started."""
    totals = RunningTotals(
        DAILY_SLOW_SUMMARY,
        DATE_PATTERN_KEY,
        START_TIME_KEY,
        daily_totals,
        {"max_us": F.max},
    )
    return start_totals_stream(
        select_with_start_key(
            slow_statements_with_date(log), *DAILY_KEY, *DAILY_INPUT_COLUMNS
        ),
        store,
        totals,
        every,
    )


def start_digest_totals_stream(
    log: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain ``pattern_totals`` incrementally for every pattern."""
    min_max_aggregates = {"max_us": F.max, "first_seen": F.min, "last_seen": F.max}
    totals = RunningTotals(
        DIGEST_TOTALS, PATTERN_KEY, START_TIME_KEY, pattern_totals, min_max_aggregates
    )
    return start_totals_stream(
        select_with_start_key(log, *PATTERN_KEY, *PATTERN_INPUT_COLUMNS),
        store,
        totals,
        every,
    )
