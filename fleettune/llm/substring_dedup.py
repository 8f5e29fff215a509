"""Exact substring deduplication with suffix arrays: remove every passage that occurs earlier in the corpus.

Building a single suffix array would shuffle many times the corpus size. Instead, the corpus is partitioned into small
*shards* such that identical windows always land in the same shard, and each shard gets its own suffix array:

1. Each window has a content-defined anchor. Only anchors are shuffled, about one per 35 bytes. A window with a unique
   anchor cannot have a duplicate, which filters out most of the text.
2. The remaining windows are assigned to a shard by their anchor's canonical location. Adjacent windows usually share a
   shard and are shuffled together as one *passage*. Identical passages are deduplicated before the shuffle.
3. Identical windows are adjacent in a shard's suffix array, and all but the earliest are marked as duplicates.
4. Oversized shards, e.g. for a line that appears on a million pages, are repartitioned using longer anchors. The final
   pass uses the whole window as the anchor, so every shard ends up small.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleettune.functions import ColumnOrName, as_column
from fleettune.llm.anchors import iter_anchor_spans
from fleettune.llm.arrays import (
    to_binary_array,
    to_byte_buffers,
    differs_from_previous,
    lengths_to_offsets,
    concat_ranges,
    is_duplicated,
    find_runs,
)
from fleettune.llm.columns import bind_once, utf8_bytes
from fleettune.llm.suffix_array import build_suffix_arrays
from fleettune.llm.tasks import Batches, Columns, map_partitions, rebatch_by_size
from fleettune.llm.workspace import workspace
from fleettune.operators.joins import join_aggregate, skew_aware_join
from fleettune.operators.ranking import first_per_group
from fleettune.sources.scratch import Stage, materialize

WINDOW_BYTES = 100
# Suffix arrays are built in batches, where the largest sets the iteration count. Shards above this size are split.
SHARD_BYTES = 16 * 1024
# Anchors whose canonical locations fall in the same document block of this size share a shard.
ANCHOR_BLOCK_BYTES = 512

# Ids may be duplicated or null, so documents are keyed by id and text hash.
_DOCUMENT_KEY = ["doc", "variant"]
_POSITION_KEY = [*_DOCUMENT_KEY, "start"]
# [start, end) is a range of window start offsets, not the full byte range that the windows cover.
_WINDOW_RANGE_SCHEMA = "doc bigint, variant bigint, start int, end int"
_PASSAGE_SCHEMA = "shard bigint, doc bigint, variant bigint, start int, passage binary"


def with_duplicate_spans(
    documents: DataFrame, window: int = WINDOW_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Add a ``repeats`` column with the maximal ``(start, end)`` UTF-8 byte spans of ``text`` seen earlier.

    A byte is a duplicate if it lies in a substring of ``window`` bytes that also occurs in a document with a smaller
    ``doc_id``, or starts earlier in the same document. Substrings may overlap but never cross document boundaries.
    Null or empty text, or text shorter than the window, has no duplicate spans.

    Null ids sort last, and different texts with the same id are ordered by hash. Rows with the same id and text are
    treated as one document and all receive the same result. An existing ``repeats`` column is overwritten; all other
    columns are preserved. ``shard_bytes`` affects performance only.
    """
    text = utf8_bytes("text")
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(2**63 - 1))
    keyed = documents.select(
        doc_id.alias("doc"),
        F.xxhash64(text).alias("variant"),
        F.struct("*").alias("row"),
    )
    texts = keyed.select(*_DOCUMENT_KEY, utf8_bytes("row.text").alias("text"))
    with workspace(documents.sparkSession) as save:
        duplicates = _find_duplicate_windows(
            _find_candidate_passages(texts, window, save), window, shard_bytes, save
        )
        byte_span = F.struct("start", (F.col("end") + window - 1).alias("end"))
        spans_by_doc = duplicates.groupBy(*_DOCUMENT_KEY).agg(
            F.sort_array(F.collect_list(byte_span)).alias("spans")
        )
        merged_spans = _merge_spans(
            F.col("spans"), lambda prev, curr: curr["start"] <= prev["end"]
        )
        spans = materialize(spans_by_doc.withColumn("spans", merged_spans))
    repeats = F.coalesce("spans", F.array()).cast(
        "array<struct<start: bigint, end: bigint>>"
    )
    row = F.col("row").withField("repeats", repeats)
    return (
        keyed.join(spans, _DOCUMENT_KEY, "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def remove_duplicate_spans(
    documents: DataFrame, window: int = WINDOW_BYTES
) -> DataFrame:
    """Remove duplicate spans from ``text``, preserving partially covered multi-byte characters and null texts."""
    rows = documents.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )
    spans = bind_once(
        utf8_bytes("text"),
        lambda data: F.transform(
            "repeats", lambda span: _trim_to_char_boundaries(data, span)
        ),
    )
    deduplicated_text = bytes_outside_spans("text", spans).cast("string")
    row = F.col("row").withField(
        "text", F.when(F.col("text").isNotNull(), deduplicated_text)
    )
    return with_duplicate_spans(rows, window).select(row.alias("row")).select("row.*")


def bytes_outside_spans(text: ColumnOrName, spans: ColumnOrName) -> Column:
    """Return the UTF-8 bytes of ``text`` not covered by ``spans``, which must be in ascending order."""

    def remove_spans(data: Column, excluded: Column) -> Column:
        starts = F.array_prepend(excluded["end"], F.lit(0).cast("bigint"))
        ends = F.concat(excluded["start"], F.array(F.length(data)))
        # Casting between string and binary preserves the bytes, even if they are not valid UTF-8.
        parts = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )
        return F.array_join(parts, "").cast("binary")

    return bind_once(
        utf8_bytes(text),
        lambda data: bind_once(
            as_column(spans), lambda excluded: remove_spans(data, excluded)
        ),
    )


def _trim_to_char_boundaries(data: Column, span: Column) -> Column:
    """Shrink the span to exclude partial UTF-8 characters at either end."""

    def find_boundary(position: Column, step: int) -> Column:
        offsets = [position + step * distance for distance in range(4)]
        continuation_flags = [
            F.substring(data, offset + 1, 1).between(F.lit(b"\x80"), F.lit(b"\xbf"))
            for offset in offsets
        ]
        return F.coalesce(
            *[
                F.when(~is_continuation, offset)
                for is_continuation, offset in zip(continuation_flags, offsets)
            ],
            position,
        )

    start = find_boundary(span["start"], 1)
    return F.struct(
        start.alias("start"),
        F.greatest(start, find_boundary(span["end"], -1)).alias("end"),
    )


def _merge_spans(
    spans: Column, should_merge: Callable[[Column, Column], Column]
) -> Column:
    """Merge consecutive spans where ``should_merge`` holds, given sorted structs with ``start`` and ``end`` fields."""
    first_spans = F.filter(
        spans, lambda span, i: ~should_merge(F.get(spans, i - 1), span).eqNullSafe(True)
    )
    last_spans = F.filter(
        spans, lambda span, i: ~should_merge(span, F.get(spans, i + 1)).eqNullSafe(True)
    )
    return F.zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last["end"])
    )


def _find_candidate_passages(texts: DataFrame, window: int, save: Stage) -> DataFrame:
    """Return passages covering every window with a non-unique anchor, each with its assigned shard."""

    def should_merge(prev: Column, curr: Column) -> Column:
        # Keep chunks of periodic text separate so that they can be deduplicated against each other.
        return (
            (prev.end == curr.start)
            & (prev.shard == curr.shard)
            & (prev.end - prev.start <= window)
        )

    with workspace(texts.sparkSession) as save_temp:
        anchors = save_temp(
            map_partitions(
                texts,
                partial(_extract_anchors, window=window),
                f"{_WINDOW_RANGE_SCHEMA}, anchor bigint",
            )
        )
        # Locations sort by document hash first, so all anchors of a shared passage resolve to the same document.
        location = (
            F.shiftleft(F.xxhash64(*_DOCUMENT_KEY), 16)
            + F.expr(f"start div {ANCHOR_BLOCK_BYTES}") % 2**16
        )
        anchor_shards = anchors.groupBy("anchor").agg(
            F.min(location).alias("shard"), F.count("*").alias("uses")
        )
        repeated_anchors = skew_aware_join(
            anchors,
            save_temp(anchor_shards.filter("uses > 1").drop("uses")),
            ["anchor"],
        )
        ranges_by_doc = repeated_anchors.groupBy(*_DOCUMENT_KEY).agg(
            F.sort_array(F.collect_set(F.struct("start", "end", "shard"))).alias(
                "parts"
            )
        )
        candidate_ranges = save(
            ranges_by_doc.withColumn(
                "parts", _merge_spans(F.col("parts"), should_merge)
            )
        )

    def extract_passages(data: Column) -> Column:
        def with_passage(part: Column) -> Column:
            return part.withField(
                "passage",
                F.substring(data, part.start + 1, part.end - part.start + window - 1),
            )

        return F.transform("parts", with_passage)

    passages = texts.join(candidate_ranges, _DOCUMENT_KEY).select(
        *_DOCUMENT_KEY, F.inline(bind_once(F.col("text"), extract_passages))
    )
    return save(passages.select("shard", *_POSITION_KEY, "passage"))


def _find_duplicate_windows(
    passages: DataFrame, window: int, shard_bytes: int, save: Stage
) -> DataFrame:
    """Return disjoint ranges of all windows in the passages that duplicate an earlier window."""
    duplicate_dfs = []
    for gram in [_long_anchor_length(window), window, None]:
        hashed = passages.withColumn(
            "digest", F.unhex(F.substring(F.sha2("passage", 256), 1, 32))
        )
        unique_passages = save(
            first_per_group(hashed, ["shard", "digest"], _POSITION_KEY)
        )
        duplicate_dfs.append(
            save(_find_duplicate_passages(hashed, unique_passages, window))
        )

        shard_flags = unique_passages.groupBy("shard").agg(
            (F.sum(F.length("passage")) > shard_bytes).alias("crowded")
        )
        flagged = join_aggregate(
            unique_passages,
            shard_flags.filter(F.col("crowded") & F.lit(gram is not None)),
            ["shard"],
            "left",
        )
        small_shards = flagged.filter(F.col("crowded").isNull()).select(
            "shard", *_POSITION_KEY, "passage"
        )
        # Batch shards of similar size together, since the largest sets the iteration count for the whole batch.
        sized_shards = small_shards.withColumn(
            "size", F.sum(F.length("passage")).over(Window.partitionBy("shard"))
        )
        sorted_shards = sized_shards.sortWithinPartitions(
            "size", "shard", *_POSITION_KEY
        )
        duplicate_dfs.append(
            save(
                map_partitions(
                    sorted_shards,
                    partial(_find_duplicates_in_shards, window=window),
                    _WINDOW_RANGE_SCHEMA,
                )
            )
        )

        oversized_shards = flagged.filter("crowded").select(*_POSITION_KEY, "passage")
        if oversized_shards.isEmpty():
            break
        passages = save(
            map_partitions(
                oversized_shards,
                partial(_resplit_passages, window=window, gram=gram),
                _PASSAGE_SCHEMA,
            )
        )
    return reduce(DataFrame.union, duplicate_dfs)


def _find_duplicate_passages(
    passages: DataFrame, unique_passages: DataFrame, window: int
) -> DataFrame:
    end = F.col("start") + F.length("passage") - window + 1
    originals = unique_passages.select(
        "shard", "digest", F.struct(*_POSITION_KEY).alias("original")
    )
    matched = passages.select("shard", "digest", *_POSITION_KEY, end.alias("end")).join(
        originals, ["shard", "digest"]
    )
    return matched.filter(F.struct(*_POSITION_KEY) != F.col("original")).select(
        *_POSITION_KEY, "end"
    )


def _short_anchor_length(window: int) -> int:
    """Return an anchor length that yields few anchors while keeping chance matches rare."""
    return max(1, window * 8 // 25)


def _long_anchor_length(window: int) -> int:
    return max(1, window * 3 // 4)


def _extract_anchors(batches: Batches, window: int) -> Iterator[Columns]:
    for batch in batches:
        for rows, starts, ends, anchors in iter_anchor_spans(
            batch["text"], window, _short_anchor_length(window)
        ):
            # Periodic text yields one span per period. Keep the first separate so that the anchor counts as repeated,
            # and merge the rest into block-sized chunks.
            is_new_anchor = differs_from_previous(anchors) | differs_from_previous(rows)
            run_starts, run_lengths = find_runs(
                is_new_anchor
                | np.roll(is_new_anchor, 1)
                | differs_from_previous(starts // ANCHOR_BLOCK_BYTES)
            )
            doc, variant = batch.select(_DOCUMENT_KEY).take(rows[run_starts]).columns
            yield doc, variant, starts[run_starts], ends[
                run_starts + run_lengths - 1
            ], anchors[run_starts]


def _resplit_passages(batches: Batches, window: int, gram: int) -> Iterator[Columns]:
    for batch in batches:
        data, offsets = to_byte_buffers(batch["passage"])
        for rows, starts, ends, anchors in iter_anchor_spans(
            batch["passage"], window, gram
        ):
            lengths = ends - starts + window - 1
            passages = to_binary_array(
                data[concat_ranges(offsets[rows] + starts, lengths)],
                lengths_to_offsets(lengths),
            )
            doc, variant, start = batch.select(_POSITION_KEY).take(rows).columns
            yield anchors, doc, variant, start.to_numpy() + starts, passages


def _find_duplicates_in_shards(batches: Batches, window: int) -> Iterator[Columns]:
    """Yield the duplicate window ranges within each shard. A shard's passages must arrive in corpus order."""
    candidates = (
        _filter_by_repeated_anchors(batch, window)
        for batch in rebatch_by_size(batches, "passage", group="shard")
    )
    for batch in rebatch_by_size(candidates, "passage", group="shard"):
        data, offsets = to_byte_buffers(batch["passage"])
        suffixes = build_suffix_arrays(
            data,
            offsets[np.append(differs_from_previous(batch["shard"].to_numpy()), True)],
        )

        # Suffixes extend into the shard's next passage, so keep only those with a full window in their own passage.
        is_window_start = np.zeros(len(data), bool)
        is_window_start[concat_ranges(offsets[:-1], np.diff(offsets) - window + 1)] = (
            True
        )
        suffixes = suffixes[is_window_start[suffixes]]
        group_starts, run_lengths = find_runs(
            _differs_from_previous(data, suffixes, window)
        )
        is_duplicate = np.zeros(len(data), bool)
        is_duplicate[suffixes] = suffixes > np.minimum.reduceat(
            suffixes, group_starts
        ).repeat(run_lengths)

        is_run_start = differs_from_previous(is_duplicate)
        is_run_start[offsets[:-1]] = True
        starts, run_lengths = find_runs(is_run_start)
        starts, run_lengths = (
            starts[is_duplicate[starts]],
            run_lengths[is_duplicate[starts]],
        )
        rows = np.searchsorted(offsets, starts, "right") - 1
        doc, variant, start = batch.select(_POSITION_KEY).take(rows).columns
        starts = start.to_numpy() + starts - offsets[rows]
        yield doc, variant, starts, starts + run_lengths


def _filter_by_repeated_anchors(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Keep passages with a repeated long anchor. After passage deduplication, only these can contain duplicates."""
    rows, _, _, anchors = map(
        np.concatenate,
        zip(*iter_anchor_spans(batch["passage"], window, _long_anchor_length(window))),
    )
    return batch.take(np.unique(rows[is_duplicated(anchors)]))


def _differs_from_previous(
    data: np.ndarray, starts: np.ndarray, window: int
) -> np.ndarray:
    windows = np.ndarray(len(data) - window + 1, f"S{window}", data, strides=1)
    differs = np.ones(len(starts), bool)
    chunk_size = 2**13
    for i in range(1, len(starts), chunk_size):
        differs[i : i + chunk_size] = differs_from_previous(
            windows[starts[i - 1 : i + chunk_size]]
        )[1:]
    return differs
