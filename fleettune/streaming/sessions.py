"""Streaming aggregations of session samples: per-minute user waits and blocking episodes."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleettune.functions.numeric import false_if_null
from fleettune.functions.times import (
    epoch_seconds,
    truncate_to_minute,
    floor_epoch_seconds,
    seconds_between,
)
from fleettune.operators.ranges import overlaps_any, compute_value_ranges
from fleettune.sources.increments import RunningTotals, unseen_rows
from fleettune.sources.scratch import staged
from fleettune.sources.store import REMOVED, Draft, Store
from fleettune.streaming.sink import start_stream, start_totals_stream
from fleettune.waits.sessions import is_blocked, is_waiting_user

SESSION_WAITS = "session_waits"
BLOCKING_EPISODES = "blocking_episodes"
# The polling interval is 10 seconds, so this tolerates a delayed poll but not a missed one.
EPISODE_GAP_SECONDS = 15
# The stored tables also hold their timestamps as epoch seconds, which are used for lookups.
LOOKUP_COLUMNS = ("first_second", "last_second")

_COUNTED_SAMPLES_TABLE = f"{BLOCKING_EPISODES}_counted"
_SESSION_KEY = ["instance_id", "sid", "serial_no"]
# The time column comes first to enable file skipping.
_MINUTE_KEY = ["first_second", "instance_id", "minute_start", "wait_class"]
_EPISODE_KEY = ["first_second", "first_seen", *_SESSION_KEY]


def start_session_waits_stream(
    samples: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain sample, distinct session and blocked counts and the longest wait per server, minute and wait class.

    Late samples are assigned by event time. Distinct counts are not additive across batches, so each sample is exploded
    into two rows: the sample and a session marker with null sample fields. Deduplicating these rows gives both counts.
    """
    facts = samples.filter(is_waiting_user()).select(
        *_SESSION_KEY,
        truncate_to_minute("sampled_at").alias("minute_start"),
        floor_epoch_seconds(truncate_to_minute("sampled_at")).alias("first_second"),
        "wait_class",
        F.inline(
            F.array(
                F.struct("sampled_at", "seconds_in_wait", "blocking_session"),
                F.lit(None),
            )
        ),
    )
    totals = RunningTotals(
        SESSION_WAITS,
        key=_MINUTE_KEY,
        row_key=[*_MINUTE_KEY, "sid", "serial_no", "sampled_at"],
        summarize=_aggregate_by_minute,
        extremes={"longest_wait_seconds": F.max},
    )
    return start_totals_stream(facts, store, totals, every)


def start_blocking_episodes_stream(
    samples: DataFrame,
    store: Store,
    every: str | None = None,
    gap_seconds: int = EPISODE_GAP_SECONDS,
) -> StreamingQuery:
    """Maintain a table of episodes: sequences of one session's blocked samples at most ``gap_seconds`` apart.

    Spark's session windows require a watermark, which would drop late samples and delay open episodes. Instead,
    each micro-batch is merged into the stored episodes of the affected sessions.
    """
    blocked_samples = samples.filter(is_blocked()).select(
        *_SESSION_KEY,
        F.col("sampled_at").alias("first_seen"),
        F.col("sampled_at").alias("last_seen"),
        F.lit(1).cast("long").alias("sample_count"),
        F.col("blocking_session").alias("first_blocker"),
        F.col("seconds_in_wait").alias("longest_wait_seconds"),
        *[floor_epoch_seconds("sampled_at").alias(name) for name in LOOKUP_COLUMNS],
    )

    def merge_batch(draft: Draft, batch: DataFrame) -> None:
        with unseen_rows(
            draft, _COUNTED_SAMPLES_TABLE, batch, _EPISODE_KEY
        ) as new_samples:
            _merge_episodes(gap_seconds, draft, new_samples)

    store.declare(BLOCKING_EPISODES, blocked_samples.schema, _EPISODE_KEY)
    return start_stream(blocked_samples, store, BLOCKING_EPISODES, merge_batch, every)


def _aggregate_by_minute(facts: DataFrame) -> DataFrame:
    is_sample = F.col("sampled_at").isNotNull()
    return facts.groupBy(*_MINUTE_KEY).agg(
        F.count_if(is_sample).alias("sample_count"),
        F.count_if(~is_sample).alias("session_count"),
        F.count_if(is_blocked()).alias("blocked_count"),
        F.max("seconds_in_wait").alias("longest_wait_seconds"),
    )


def _merge_episodes(gap_seconds: int, draft: Draft, new_samples: DataFrame) -> None:
    # Samples in the same gap-sized time bucket always belong to one episode. Pre-aggregating by bucket bounds a
    # session's row count by the elapsed time, regardless of the number of samples.
    time_bucket = F.floor(epoch_seconds("first_seen") / gap_seconds).alias("span")
    with staged(
        draft.spark,
        new_samples.groupBy(*_SESSION_KEY, time_bucket)
        .agg(*_episode_merge_aggregates())
        .drop("span"),
    ) as new_segments:
        if not (time_ranges := compute_value_ranges(new_samples, "first_second")):
            return
        padding = math.ceil(gap_seconds)
        overlap_filter = overlaps_any(
            *LOOKUP_COLUMNS,
            [(start - padding, end + padding) for start, end in time_ranges],
        )
        stored_episodes = draft.read(
            BLOCKING_EPISODES,
            matching=new_segments.select(*_SESSION_KEY),
            lasting=overlap_filter,
        )
        segments = new_segments.withColumn("is_new", F.lit(True)).unionByName(
            stored_episodes.withColumn("is_new", F.lit(False))
        )

        window = Window.partitionBy(*_SESSION_KEY).orderBy("first_seen")
        previous_end = F.max("last_seen").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged_segments = segments.withColumn(
            "continues",
            false_if_null(seconds_between(previous_end, "first_seen") <= gap_seconds),
        )
        numbered_segments = flagged_segments.withColumn(
            "episode", F.count_if(~F.col("continues")).over(window)
        )

        episodes = numbered_segments.groupBy(*_SESSION_KEY, "episode").agg(
            *_episode_merge_aggregates(), F.bool_or("is_new").alias("is_new")
        )
        upserts = episodes.filter("is_new").select(
            *stored_episodes.columns, F.lit(False).alias(REMOVED)
        )
        deletes = flagged_segments.filter("continues AND NOT is_new").select(
            *stored_episodes.columns, F.lit(True).alias(REMOVED)
        )
        draft.upsert(BLOCKING_EPISODES, upserts.unionByName(deletes), _EPISODE_KEY)


def _episode_merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge segments into one episode."""
    return [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("sample_count").alias("sample_count"),
        F.min_by("first_blocker", "first_seen").alias("first_blocker"),
        F.max("longest_wait_seconds").alias("longest_wait_seconds"),
        F.min("first_second").alias("first_second"),
        F.max("last_second").alias("last_second"),
    ]
