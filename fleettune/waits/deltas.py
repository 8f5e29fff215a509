"""Wait counter deltas between snapshots.

Counters are cumulative since startup, so a delta is the difference from the event's previous reading, even
across missing snapshots. A decrease indicates a restart, in which case the new counter values are the deltas.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleettune.functions.numeric import false_if_null, integer_divide, decimal_sum
from fleettune.functions.times import truncate_to_week
from fleettune.operators.bags import union_all
from fleettune.operators.ordered import (
    PREVIOUS,
    with_preceding_aggregates,
    with_previous_row,
)
from fleettune.operators.ranking import first_per_group
from fleettune.sources.schemas import SNAPSHOT_KEY
from fleettune.statements.log import SLOW_THRESHOLD_US, deduplicate_statements, is_slow
from fleettune.waits.events import deduplicate_readings, is_non_idle_wait

SERIES_KEY = ["instance_id", "event_name"]
# Maps each counter column to its delta column.
DELTA_COLUMNS = {"total_waits": "waits_delta", "time_waited_micro": "time_delta_micro"}
# Maximum readings of one series per window partition, regardless of the series' length.
SNAPSHOTS_PER_SLICE = 4096


def select_complete_readings(
    history: DataFrame, *columns: str, counters: Sequence[str] = tuple(DELTA_COLUMNS)
) -> DataFrame:
    """Drop readings with a null counter and deduplicate the rest, selecting the counters and the given columns."""
    return deduplicate_readings(
        history.dropna(subset=list(counters)), *counters, *columns
    )


def with_counter_deltas(
    readings: DataFrame, by: Sequence[str] = tuple(SERIES_KEY)
) -> DataFrame:
    """Add ``previous_snap_id``, a delta column for each counter present, and ``was_reset``.

    The deltas are null for the first reading of a series.
    """
    counters = [counter for counter in DELTA_COLUMNS if counter in readings.columns]
    slice_id = integer_divide("snap_id", SNAPSHOTS_PER_SLICE)
    with_previous = with_previous_row(
        readings, by, ["snap_id"], ["snap_id", *counters], slice_id
    )
    previous = F.col(PREVIOUS)
    was_reset = false_if_null(
        reduce(or_, [F.col(counter) < previous[counter] for counter in counters])
    )
    deltas = [
        (F.col(name) - F.when(was_reset, 0).otherwise(previous[name])).alias(
            DELTA_COLUMNS[name]
        )
        for name in counters
    ]
    return with_previous.select(
        *readings.columns,
        previous.snap_id.alias("previous_snap_id"),
        *deltas,
        was_reset.alias("was_reset")
    )


def non_idle_wait_deltas(
    readings: DataFrame, by: Sequence[str] = tuple(SERIES_KEY)
) -> DataFrame:
    """Return deltas for the non-idle readings that have a predecessor. The predecessor may be an idle reading."""
    return with_counter_deltas(readings, by).filter(
        F.col("previous_snap_id").isNotNull() & is_non_idle_wait()
    )


def wait_deltas(history: DataFrame) -> DataFrame:
    """Return the wait count and wait time deltas of every reading, including idle events."""
    return with_counter_deltas(select_complete_readings(history, "snap_time")).select(
        *SERIES_KEY,
        "snap_id",
        "snap_time",
        "previous_snap_id",
        *DELTA_COLUMNS.values(),
        "was_reset"
    )


def weekly_wait_review(history: DataFrame) -> DataFrame:
    """Aggregate waits and wait time by server, week and wait class, with each class's share of the weekly wait time."""
    weekly_totals = (
        non_idle_wait_deltas(
            select_complete_readings(history, "snap_time", "wait_class")
        )
        .groupBy(
            "instance_id",
            truncate_to_week("snap_time").alias("week_start"),
            "wait_class",
        )
        .agg(
            F.sum("waits_delta").alias("waits"),
            F.sum("time_delta_micro").alias("time_waited_micro"),
        )
    )
    total_wait_time = decimal_sum("time_waited_micro").over(
        Window.partitionBy("instance_id", "week_start")
    )
    return weekly_totals.withColumn(
        "share_pct", F.try_divide(F.col("time_waited_micro") * 100.0, total_wait_time)
    )


def slow_statement_wait_context(
    log: DataFrame, history: DataFrame, above_us: int = SLOW_THRESHOLD_US
) -> DataFrame:
    """Join each slow statement to its server's next snapshot and that snapshot's top event by wait time delta.

    This is an as-of join. Statements and snapshots are unioned and sorted by descending time per server, and each
    statement takes the nearest preceding snapshot in that order. This avoids pairing it with every later snapshot.
    """
    statements = deduplicate_statements(
        log.filter(is_slow(above_us, unindexed=False)),
        "instance_id",
        "started_at",
        "duration_us",
    )
    snapshots = _snapshots_with_top_event(history).select(
        "instance_id",
        F.col("snap_time").alias("started_at"),
        F.struct("snap_time", "snap_id", "top_event", "top_gain_micro").alias(
            "snapshot"
        ),
    )
    # Statements sort first on timestamp ties, so a snapshot matches only if it is strictly later.
    newest_first = [F.desc("started_at"), F.asc_nulls_last("statement_id"), "snapshot"]
    timeline = with_preceding_aggregates(
        union_all([statements, snapshots]),
        ["instance_id"],
        newest_first,
        next=(F.min, "snapshot"),
    )
    return timeline.filter(F.col("statement_id").isNotNull()).select(
        *statements.columns, "next.snap_id", "next.top_event", "next.top_gain_micro"
    )


def _snapshots_with_top_event(history: DataFrame) -> DataFrame:
    deltas = non_idle_wait_deltas(
        select_complete_readings(history, "wait_class", counters=["time_waited_micro"])
    )
    top_events = first_per_group(
        deltas, SNAPSHOT_KEY, [F.desc("time_delta_micro"), "event_name"]
    ).select(
        *SNAPSHOT_KEY,
        F.col("event_name").alias("top_event"),
        F.col("time_delta_micro").alias("top_gain_micro")
    )
    return (
        history.select(*SNAPSHOT_KEY, "snap_time")
        .distinct()
        .join(top_events, SNAPSHOT_KEY, "left")
    )
