"""Streaming computation of non-idle wait deltas per snapshot.

A late reading changes the delta of the next reading, so each micro-batch fetches the adjacent stored readings for
every affected series. The adjustment to the stored totals is the difference between the deltas computed with and
without the batch. Fetching more than the nearest readings is harmless, because the extra deltas cancel out.

Readings are sorted by server and snapshot, so a micro-batch reads only the affected servers and snapshot ranges.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fleettune.concurrency import run_concurrently
from fleettune.operators.bags import union_all
from fleettune.operators.ranges import (
    build_range_filter,
    overlaps_any,
    compute_value_ranges,
)
from fleettune.sources.schemas import SNAPSHOT_KEY
from fleettune.sources.scratch import Stage, staging
from fleettune.sources.store import Draft, Store
from fleettune.streaming.sink import start_stream
from fleettune.waits.deltas import (
    DELTA_COLUMNS,
    SERIES_KEY,
    select_complete_readings,
    non_idle_wait_deltas,
)

SNAPSHOT_DELTAS = "snapshot_gains"
READINGS = "wait_readings"
# The minimum and maximum snapshot ID of each series.
SERIES_EXTENTS = "wait_series"

_TOTAL_COLUMNS = ["event_count", "reset_count", *DELTA_COLUMNS.values()]
# Adjacent readings are searched for in blocks of 2 ** bits snapshots, growing until they cover the full ID range.
_BLOCK_BITS = range(3, 64, 4)
_BLOCK_KEY = [*SERIES_KEY, "block"]


def start_wait_deltas_stream(
    history: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain per-snapshot counts of non-idle events and counter resets, and the wait count and wait time deltas."""
    schema = StructType.fromDDL(
        ", ".join(f"{name} bigint" for name in [*SNAPSHOT_KEY, *_TOTAL_COLUMNS])
    )
    store.declare(SNAPSHOT_DELTAS, schema, SNAPSHOT_KEY)
    readings = history.select(*SERIES_KEY, "snap_id", "wait_class", *DELTA_COLUMNS)
    return start_stream(readings, store, SNAPSHOT_DELTAS, _merge_readings, every)


def _merge_readings(draft: Draft, batch: DataFrame) -> None:
    with staging(draft.spark) as stage:
        incoming = stage(select_complete_readings(batch, "wait_class"))
        snap_ids, adjacent_readings = incoming.select(
            *SERIES_KEY, "snap_id"
        ), incoming.limit(0)
        stored_totals = draft.read(SNAPSHOT_DELTAS)
        if READINGS in draft:
            server_filter = build_range_filter(incoming, "instance_id")
            extents = draft.read(
                SERIES_EXTENTS,
                matching=incoming.select(*SERIES_KEY),
                lasting=server_filter,
            )
            adjacent_readings = _read_adjacent_readings(
                draft, snap_ids.join(extents, SERIES_KEY), stage
            )
            snapshot_keys = incoming.unionByName(adjacent_readings).select(
                *SNAPSHOT_KEY
            )
            stored_totals = draft.read(
                SNAPSHOT_DELTAS,
                matching=snapshot_keys,
                lasting=server_filter & build_range_filter(snapshot_keys, "snap_id"),
            )
            snap_ids = snap_ids.union(
                extents.select(
                    *SERIES_KEY, F.explode(F.array("oldest_id", "newest_id"))
                )
            )

        new_readings = incoming.join(
            adjacent_readings, [*SERIES_KEY, "snap_id"], "left_anti"
        )
        grouped_totals = stored_totals.unionByName(
            _compute_snapshot_adjustments(new_readings, adjacent_readings)
        ).groupBy(*SNAPSHOT_KEY)
        updated_extents = snap_ids.groupBy(*SERIES_KEY).agg(
            F.min("snap_id").alias("oldest_id"), F.max("snap_id").alias("newest_id")
        )
        writes = [
            partial(
                draft.upsert,
                SNAPSHOT_DELTAS,
                grouped_totals.agg(
                    *[F.sum(name).alias(name) for name in _TOTAL_COLUMNS]
                ),
                SNAPSHOT_KEY,
            ),
            partial(draft.upsert, SERIES_EXTENTS, updated_extents, SERIES_KEY),
            partial(
                draft.append,
                READINGS,
                new_readings,
                order=[*SNAPSHOT_KEY, "event_name"],
            ),
        ]
        run_concurrently(draft.spark, writes)


def _read_adjacent_readings(
    draft: Draft, incoming: DataFrame, stage: Stage
) -> DataFrame:
    """Return stored readings that include each incoming reading's predecessor and successor, given its series' extent.

    These are in the reading's own block or an adjacent one, unless that block is empty. Only series with an empty
    block are searched again, using a larger block size.
    """
    matches = []
    for bits in _BLOCK_BITS:
        block, min_block, max_block = (
            F.shiftright(name, bits) for name in ("snap_id", "oldest_id", "newest_id")
        )
        clamped_block = F.least(F.greatest(block, min_block), max_block)
        search_blocks = F.sequence(
            F.greatest(clamped_block - 1, min_block),
            F.least(clamped_block + 1, max_block),
        )
        block_keys = stage(
            incoming.select(
                *SERIES_KEY, F.explode(search_blocks).alias("block")
            ).distinct()
        )

        snap_id_ranges = [
            (start << bits, (end + 1 << bits) - 1)
            for start, end in compute_value_ranges(block_keys, "block")
        ]
        candidates = draft.read(READINGS).filter(
            build_range_filter(block_keys, "instance_id")
            & overlaps_any("snap_id", "snap_id", snap_id_ranges)
        )
        matches.append(
            stage(
                candidates.withColumn("block", block).join(
                    block_keys, _BLOCK_KEY, "left_semi"
                )
            )
        )
        empty_blocks = block_keys.join(matches[-1], _BLOCK_KEY, "left_anti")
        if empty_blocks.isEmpty():
            break
        incoming = incoming.join(empty_blocks, SERIES_KEY, "left_semi")
    return union_all(matches).drop("block").distinct()


def _compute_snapshot_adjustments(
    new_readings: DataFrame, adjacent_readings: DataFrame
) -> DataFrame:
    sign = F.col("sign")
    with_batch = adjacent_readings.unionByName(new_readings).withColumn(
        "sign", F.lit(1)
    )
    without_batch = adjacent_readings.withColumn("sign", F.lit(-1))
    return non_idle_wait_deltas(
        with_batch.unionByName(without_batch), by=[*SERIES_KEY, "sign"]
    ).select(
        *SNAPSHOT_KEY,
        sign.alias("event_count"),
        (sign * F.col("was_reset").cast("int")).alias("reset_count"),
        *[
            (sign * F.col(delta_column)).alias(delta_column)
            for delta_column in DELTA_COLUMNS.values()
        ],
    )
