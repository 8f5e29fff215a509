"""Word shingling and SuperMinHash signatures (Ertl, 2017), vectorized over a batch of texts."""

import numpy as np
import pyarrow as pa

from fleettune.llm.arrays import (
    to_byte_buffers,
    differs_from_previous,
    sliding_uint64,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    row_indices,
    row_sums,
)

# The 64-bit golden ratio constant, used as the SplitMix64 seed increment.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_EMPTY_SLOT = np.iinfo(np.uint64).max
# Lowercases A-Z and maps ASCII whitespace to spaces.
_NORMALIZATION_TABLE = (
    bytes(range(256)).lower().translate(bytes.maketrans(b"\t\n\v\f\r", b"     "))
)


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes, along with per-text offsets.

    A text shorter than ``width`` words produces a single shingle, and a text with no words produces none.
    """
    word_hashes, word_offsets = _hash_words(texts)
    word_counts = np.diff(word_offsets)
    counts = np.maximum(word_counts - width + 1, word_counts > 0)
    # Zero-pad each text so that a short one still fills a shingle.
    padded = np.zeros(len(word_hashes) + width * (len(texts) + 1), np.uint64)
    starts = word_offsets[:-1] + width * np.arange(len(texts))
    padded[concat_ranges(starts, word_counts)] = word_hashes
    window_hashes = padded[:-width].copy()
    for shift in range(1, width):
        window_hashes *= _GOLDEN_RATIO_64
        window_hashes += padded[shift : shift - width]
    shingles = splitmix64(window_hashes[concat_ranges(starts, counts)])
    offsets = lengths_to_offsets(counts)

    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_distinct = differs_from_previous(shingles)
    is_distinct[offsets[:-1][counts > 0]] = True
    return shingles[is_distinct], lengths_to_offsets(is_distinct)[offsets]


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Return a ``size``-slot signature per set. Two sets match in a slot with probability equal to their Jaccard index.

    Each element seeds its own Fisher-Yates shuffle of the slots and assigns the slot at rank ``j`` a candidate value of
    ``j`` plus a random fraction. Each slot keeps its minimum. An element can rank only one slot first, so the slots are
    negatively correlated, which reduces variance. The shuffles advance one rank at a time, and a set stops early once
    all its slots are filled, since later ranks cannot produce smaller values. Large sets thus cost one step per element.
    """
    signature = np.full((len(offsets) - 1, size), _EMPTY_SLOT)
    counts = np.diff(offsets)
    active_sets = counts.nonzero()[0]
    set_ids = row_indices(counts)
    permutations, rows = None, None
    for rank in range(size):
        random = splitmix64(elements + np.uint64(_GOLDEN_RATIO_64 * (rank + 1) % 2**64))
        swap_indices = rank + ((random >> 32) * (size - rank) >> 32).astype(np.int64)
        slots = swap_indices if rank == 0 else permutations[rows, swap_indices]
        np.minimum.at(
            signature.reshape(-1),
            set_ids * size + slots,
            (random & 0xFFFFFFFF) + (rank << 32),
        )

        has_empty_slots = (signature[active_sets] == _EMPTY_SLOT).any(axis=1)
        if not has_empty_slots.any():
            break
        is_active = np.repeat(has_empty_slots, counts[active_sets])
        active_sets = active_sets[has_empty_slots]
        elements = elements[is_active]
        set_ids = set_ids[is_active]
        swap_indices = swap_indices[is_active]
        if rank == 0:
            # Only elements of small sets reach this point and need their permutation stored.
            permutations = np.tile(
                np.arange(size, dtype=np.min_scalar_type(size - 1)), (len(elements), 1)
            )
        rows = np.arange(len(elements)) if rank == 0 else rows[is_active]
        permutations[rows, swap_indices] = permutations[rows, rank]
    return signature


def compute_band_keys(signature: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature into a key. The low six bits hold the band index."""
    keys = np.zeros((len(signature), num_bands), np.uint64)
    for start in range(0, signature.shape[1], num_bands):
        keys = splitmix64(keys + signature[:, start : start + num_bands])
    return keys << 6 | np.arange(num_bands, dtype=np.uint64)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_byte_buffers(texts)
    data = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    in_word = np.concatenate([[False], data != ord(" "), [False]])
    continues_word = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = (in_word[1:] & ~continues_word).nonzero()[0]
    ends = (in_word[:-1] & ~continues_word).nonzero()[0]

    # Hash each word in 8-byte blocks, mixing every block with the number of bytes remaining in the word.
    block_counts = (ends - starts + 7) >> 3
    block_starts = np.repeat(starts, block_counts) + 8 * concat_ranges(0, block_counts)
    remaining = (np.repeat(ends, block_counts) - block_starts).astype(np.uint64)
    blocks = sliding_uint64(data)[block_starts] << 64 - 8 * np.minimum(remaining, 8)
    return row_sums(
        splitmix64(splitmix64(blocks) + remaining), lengths_to_offsets(block_counts)
    ), np.searchsorted(starts, offsets)
