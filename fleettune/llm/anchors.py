"""Minimizer hashing for sliding text windows. Identical windows always share a key, and adjacent ones usually do."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from fleettune.llm.arrays import (
    to_byte_buffers,
    differs_from_previous,
    sliding_uint64,
    splitmix64,
    find_runs,
)

# Number of windows hashed per chunk, small enough for the arrays to fit in the CPU cache.
_CHUNK_SIZE = 2**16
# The low bits of each hash are replaced by its position in the chunk, so the minimum also gives the argmin.
_POSITION_MASK = np.uint64(2**24 - 1)


def iter_anchor_spans(
    texts: pa.Array, window: int, gram: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Group the sliding windows of each text into spans of consecutive windows that share an anchor.

    A window's anchor is the minimum hash of its ``gram``-byte substrings, taking the leftmost on ties, so no two
    windows in a span are identical. Yields four arrays: the row index, the first window's start offset, the last
    window's start offset plus one, and the anchor.
    """
    data, offsets = to_byte_buffers(texts)
    boundaries = np.sort(np.concatenate([offsets, offsets - window + 1]))
    for base in range(0, len(data) - window + 1, _CHUNK_SIZE):
        hashes = _gram_hashes(data[base : base + _CHUNK_SIZE + window - 1], gram)
        minimizers = _sliding_minimum(
            hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64),
            window - gram + 1,
        )
        is_run_start = differs_from_previous(minimizers)
        is_run_start[
            boundaries[
                slice(*np.searchsorted(boundaries, [base, base + len(minimizers)]))
            ]
            - base
        ] = True
        starts, counts = find_runs(is_run_start)
        rows = np.searchsorted(offsets, base + starts, "right") - 1
        in_bounds = base + starts + window <= offsets[rows + 1]
        starts = starts[in_bounds]
        counts = counts[in_bounds]
        rows = rows[in_bounds]
        span_starts = base + starts - offsets[rows]
        yield rows, span_starts, span_starts + counts, hashes[
            minimizers[starts] & _POSITION_MASK
        ].view(np.int64)


def _gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    width = min(gram, 8)
    hashes = splitmix64(sliding_uint64(data)[: len(data) - width + 1] << 64 - 8 * width)
    while width < gram:
        step = min(width, gram - width)
        combined = hashes[:-step] * 0x9E3779B97F4A7C15
        combined ^= combined >> 29
        combined += hashes[step:]
        hashes, width = combined, width + step
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
