"""Batched suffix array construction for many short texts, by grouping on Lyndon prefixes (GSACA; Baier, 2016).

The algorithm needs no recursion or lexicographic renaming. Suffixes are initially grouped by their first byte, which is
their *context*, and each group occupies one suffix array slot per member.

1. Process the groups in descending order. A member's previous-smaller pointer gives the nearest suffix to its left in a
   lower group. That suffix appends the member's context to its own and moves to a new group at the top of its old one.
   After this phase, each context is the longest Lyndon prefix of its suffix.
2. Process the groups in ascending order. Each member consists of repeats of the context followed by a suffix from a
   lower group, whose slot is already known. Sort the group by repeat count, then by that slot.

Steps within a text are sequential, so the work is vectorized across texts: each step processes the next group of every
text. It sorts the suffixes it moves, whereas a single-text implementation would use buckets.
"""

from typing import NamedTuple

import numpy as np

from fleettune.llm.arrays import (
    differs_from_previous,
    concat_ranges,
    row_indices,
    find_runs,
)

# Three positions are packed into one 64-bit sort key.
_POSITION_BITS = 21
_POSITION_MASK = 2**_POSITION_BITS - 1
MAX_POSITIONS = _POSITION_MASK


class _LyndonGroupStep(NamedTuple):
    """The groups finalized in one step, at most one per text."""

    members: np.ndarray
    slots: np.ndarray
    # Sort keys: the group's first slot plus the member's remaining context repeats, and the position after the repeats.
    tiers: np.ndarray
    followers: np.ndarray


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the suffix array of each text ``data[offsets[i]:offsets[i + 1]]``, in that range, as ``data`` indices."""
    if len(data) + len(offsets) > MAX_POSITIONS:
        raise ValueError(
            f"At most {MAX_POSITIONS} bytes and texts can be sorted at once"
        )
    text_ids = row_indices(np.diff(offsets))
    # Reserve a sentinel position before and after every text.
    positions = np.arange(len(data)) + text_ids + 1
    rank = np.zeros(len(data) + len(offsets), np.int32)
    for step in reversed(
        _build_lyndon_groups(text_ids << 8 | data, positions, offsets)
    ):
        keys = (
            step.tiers.astype(np.int64) << _POSITION_BITS | rank.take(step.followers)
        ) << _POSITION_BITS | step.members
        keys.sort()
        rank[keys & _POSITION_MASK] = step.slots + 1
    order = np.empty(len(data), np.int64)
    order[rank[positions] - 1] = np.arange(len(data))
    return order


def _build_lyndon_groups(
    symbols: np.ndarray, positions: np.ndarray, offsets: np.ndarray
) -> list[_LyndonGroupStep]:
    """Group the suffixes by their longest Lyndon prefix, processing each text's groups in descending order."""
    size = len(positions) + len(offsets)
    # Suffixes in unprocessed groups form a linked list, in which each context ends where the next suffix starts.
    previous, context_end = np.arange(-1, size - 1, dtype=np.int32), np.arange(
        1, size + 1, dtype=np.int32
    )
    # A group's id is its first slot. Its member list keeps stale entries for suffixes that have moved to other groups.
    group_ids = np.full(size, -1, np.int32)
    group_end, group_below, member_start, member_count = np.zeros((4, size), np.int32)
    member_buffer, write_pos = np.empty(2 * size, np.int32), 0

    def create_groups(
        members: np.ndarray,
        starts: np.ndarray,
        counts: np.ndarray,
        first_slots: np.ndarray,
    ) -> None:
        nonlocal write_pos
        member_buffer[write_pos : write_pos + len(members)] = members
        member_start[first_slots], member_count[first_slots] = (
            write_pos + starts,
            counts,
        )
        group_ids[members] = first_slots.repeat(counts)
        group_end[first_slots], group_below[first_slots + counts] = (
            first_slots + counts,
            first_slots,
        )
        write_pos += len(members)

    keys = np.sort(symbols << _POSITION_BITS | positions)
    starts, counts = find_runs(differs_from_previous(keys >> _POSITION_BITS))
    create_groups(keys & _POSITION_MASK, starts, counts, starts)

    steps, text_starts, cursors = [], offsets[:-1], offsets[1:]
    while (unfinished := cursors > text_starts).any():
        text_starts, ends = text_starts[unfinished], cursors[unfinished]
        cursors = group_below[ends].astype(np.int64)
        lengths = member_count[cursors]
        candidates = member_buffer[concat_ranges(member_start[cursors], lengths)]
        members = candidates[group_ids.take(candidates) == cursors.repeat(lengths)]

        # Consecutive members share a previous-smaller suffix, whose context is extended over the whole run.
        prev_smaller = previous.take(members)
        is_run_start = np.ones(len(members), bool)
        is_run_start[1:] = prev_smaller[1:] != members[:-1]
        starts, repeats = find_runs(is_run_start)
        prev_smaller, run_ends = prev_smaller[starts].astype(
            np.int64
        ), context_end.take(members[starts + repeats - 1])
        context_end[prev_smaller], previous[run_ends] = run_ends, prev_smaller
        slots, tiers = concat_ranges(cursors, ends - cursors), group_ids.take(
            members
        ) - concat_ranges(1 - repeats, repeats)
        steps.append(
            _LyndonGroupStep(
                members,
                slots.astype(np.int32),
                tiers.astype(np.int32),
                run_ends.repeat(repeats),
            )
        )

        # Move the extended suffixes to new groups at the top of their old group, in ascending order of repeat count.
        # Sentinels have no group and are filtered out.
        keys = (
            group_ids[prev_smaller].astype(np.int64) << _POSITION_BITS | repeats
        ) << _POSITION_BITS | prev_smaller
        keys = keys[keys >= 0]
        keys.sort()
        starts, counts = find_runs(differs_from_previous(keys >> 2 * _POSITION_BITS))
        old_groups = keys[starts] >> 2 * _POSITION_BITS
        new_ends = group_end[old_groups] - counts
        group_end[old_groups] = new_ends
        group_below[new_ends[new_ends > old_groups]] = old_groups[new_ends > old_groups]
        slot_shift = (new_ends - starts).repeat(counts)
        starts, counts = find_runs(differs_from_previous(keys >> _POSITION_BITS))
        create_groups(
            keys & _POSITION_MASK, starts, counts, starts + slot_shift[starts]
        )
    return steps
