"""Sequence packing: pack documents into full training sequences with balanced compute cost.

Attention does not cross segment boundaries, so a sequence's cost is the sum of a linear and a quadratic term per
segment. A training step waits for its most expensive sequence, so balancing cost matters as much as minimising padding.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettune.llm.bpe import Codec
from fleettune.llm.tasks import Batches, Columns, map_partitions, rebatch_by_size
from fleettune.llm.vocabulary import ID_TYPE

_SEGMENT_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings, including the end-of-document (EOS) token id.

    ``attention_weight`` is the cost of one token pair relative to the cost of one token. For a transformer with hidden
    size ``d`` it is about ``1 / (6 * d)``. Documents are packed in random pools of about ``pool_bytes`` of text.
    """

    end_id: int
    capacity: int = 2048
    attention_weight: float = 1 / 6144
    pool_bytes: int = 8 * 1024 * 1024

    def __post_init__(self):
        if self.capacity < 1 or self.pool_bytes < 1:
            raise ValueError(f"The capacity and the pools must not be empty: {self}")

    @property
    def end_bytes(self) -> bytes:
        """The EOS token id in the binary encoding used by ``ids`` columns."""
        return np.array(self.end_id, ID_TYPE).tobytes()

    def cost(self, length: int | Column) -> float | Column:
        """Estimate the compute cost of a segment of ``length`` tokens."""
        return length + self.attention_weight * length**2


class DocumentSegment(NamedTuple):
    """Tokens ``start`` to ``start + length`` of a document, with their target sequence and offset."""

    document: int
    start: int
    length: int
    sequence: int
    offset: int


def pack_documents(
    documents: DataFrame, codec: Codec, packing: PackingConfig
) -> DataFrame:
    """Tokenise each ``text``, append the EOS token, pack the tokens into sequences and return one row per segment.

    A segment has a ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens`` tokens, its
    ``sequence_id`` and ``offset`` in that sequence, and its token ``ids``. Every token belongs to exactly one segment,
    and sequences have no gaps. Each pool uses the minimum number of sequences, so its total padding is less than one
    sequence. Sequence ids are unique but not consecutive.

    A null or empty text produces only the EOS token. Each row is a separate document, so duplicate rows are all packed
    and ``doc_id`` may be null. Other columns are ignored, and empty input gives empty output. Rows are partitioned
    round-robin regardless of content, and packing is deterministic across task retries.
    """
    texts = documents.select("doc_id", "text")
    total_bytes = (
        texts.agg(
            F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + ID_TYPE.itemsize)
        ).first()[0]
        or 1
    )
    n_partitions = min(
        math.ceil(total_bytes / packing.pool_bytes),
        int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    partitioned = texts.repartition(n_partitions).sortWithinPartitions(
        F.xxhash64("doc_id"), "doc_id", "text"
    )
    return map_partitions(
        partitioned,
        partial(_pack_batches, codec=codec, packing=packing),
        _SEGMENT_SCHEMA,
    )


def assemble_sequences(segments: DataFrame, packing: PackingConfig) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, segment ``lengths`` (for the attention mask) and ``cost``.

    The ids are padded to the capacity with the EOS token, unless the token count is a power of two.
    """
    sorted_segments = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = segments.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_segments["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        sorted_segments["length"].alias("lengths"),
        F.sum(packing.cost(F.col("length"))).alias("cost"),
    )
    padded_ids = F.rpad(
        "ids", packing.capacity * ID_TYPE.itemsize, F.lit(packing.end_bytes)
    )
    return sequences.withColumn(
        "ids",
        F.when(F.bit_count(F.length("ids")) == 1, F.col("ids")).otherwise(padded_ids),
    )


def assign_to_sequences(
    lengths: Sequence[int], packing: PackingConfig
) -> list[DocumentSegment]:
    """Greedily assign each document, longest first, to the lowest-cost sequence that has enough free space.

    If a document fits nowhere, its prefix fills the sequence with the most free space and the remainder is requeued as
    a shorter document. Ties are broken by the lower document index and the lower sequence index.
    """
    n_sequences = math.ceil(sum(lengths) / packing.capacity)
    free_space = [packing.capacity] * n_sequences
    costs = [0.0] * n_sequences
    segments = []
    queue = sorted(
        (-length, document, 0) for document, length in enumerate(lengths) if length
    )
    # Lengths are non-increasing, so a sequence that fits one document fits all later ones until it is assigned to.
    space_heap = [(-packing.capacity, sequence) for sequence in range(n_sequences)]
    cost_heap = []
    while queue:
        neg_length, document, start = heapq.heappop(queue)
        remaining = -neg_length
        while space_heap and free_space[space_heap[0][1]] >= remaining:
            _, sequence = heapq.heappop(space_heap)
            heapq.heappush(cost_heap, (costs[sequence], sequence))
        _, sequence = heapq.heappop(cost_heap or space_heap)

        length = min(remaining, free_space[sequence])
        segments.append(
            DocumentSegment(
                document,
                start,
                length,
                sequence,
                packing.capacity - free_space[sequence],
            )
        )
        free_space[sequence] -= length
        costs[sequence] += packing.cost(length)
        if free_space[sequence]:
            heapq.heappush(space_heap, (-free_space[sequence], sequence))
        if length < remaining:
            heapq.heappush(queue, (length - remaining, document, start + length))
    return segments


def _pack_batches(
    batches: Batches, codec: Codec, packing: PackingConfig
) -> Iterator[Columns]:
    base_sequence_id = TaskContext.get().partitionId() << 32
    itemsize = ID_TYPE.itemsize
    for pool in rebatch_by_size(batches, "text", packing.pool_bytes):
        token_ids = [
            encoded + packing.end_bytes
            for encoded in codec.encode(pool["text"]).to_pylist()
        ]
        lengths = [len(encoded) // itemsize for encoded in token_ids]
        segments = sorted(
            assign_to_sequences(lengths, packing),
            key=lambda segment: (segment.sequence, segment.offset),
        )
        segment_tokens = [
            token_ids[segment.document][
                itemsize * segment.start : itemsize * (segment.start + segment.length)
            ]
            for segment in segments
        ]
        document, start, length, sequence, offset = np.array(segments).T
        doc_ids = pool["doc_id"].take(document)
        doc_tokens = np.take(lengths, document)
        yield doc_ids, start, length, doc_tokens, base_sequence_id + sequence, offset, segment_tokens
        base_sequence_id += segments[-1].sequence + 1
