"""A word-to-token-ids dictionary, stored as a minimal acyclic finite-state transducer (FST) in a memory-mapped file.

Arcs are labelled with bytes and emit ids as soon as the prefix read so far determines them. Different words then often
have the same remaining bytes and ids, and states with identical arcs are deduplicated. Words therefore share suffixes
as well as prefixes, and all workers on a machine share one copy of the file's pages.
"""

import io
import os
from collections.abc import Mapping
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleettune.llm.arrays import (
    to_binary_array,
    to_byte_buffers,
    lengths_to_offsets,
    concat_ranges,
)
from fleettune.llm.vocabulary import ID_TYPE

# Label of the end-of-word arc. This byte never occurs in UTF-8.
_END_LABEL = 0xFF

_Entry = tuple[bytes, tuple[int, ...]]


def compile_lexicon(ids_by_word: Mapping[str, tuple[int, ...]]) -> bytes:
    """Build the FST and serialise its arc keys, targets and outputs, ordered by state and label."""
    states: dict[tuple, int] = {(): 0}

    def build_state(entries: list[_Entry], depth: int, n_emitted: int) -> int:
        """Return the state reached after reading the entries' first ``depth`` bytes and emitting ``n_emitted`` ids."""
        arcs = []
        for label, group in groupby(entries, key=lambda entry: entry[0][depth]):
            group = list(group)
            common_prefix = (
                os.path.commonprefix([ids for _, ids in group])
                if group[1:]
                else group[0][1]
            )
            target = (
                0
                if label == _END_LABEL
                else build_state(group, depth + 1, len(common_prefix))
            )
            arcs.append((label, target, common_prefix[n_emitted:]))
        return states.setdefault(tuple(arcs), len(states))

    start_state = build_state(
        sorted(
            (word.encode() + bytes([_END_LABEL]), ids)
            for word, ids in ids_by_word.items()
        ),
        0,
        0,
    )
    keys = [
        state << 8 | label for arcs, state in states.items() for label, _, _ in arcs
    ]
    targets = [target for arcs in states for _, target, _ in arcs]
    outputs = [output for arcs in states for _, _, output in arcs]
    output_offsets = lengths_to_offsets(np.fromiter(map(len, outputs), np.int64))
    sections = [
        [start_state, len(keys)],
        keys,
        targets,
        output_offsets,
        [token for output in outputs for token in output],
    ]
    buffer = io.BytesIO()
    np.save(
        buffer, np.concatenate([np.array(section, ID_TYPE) for section in sections])
    )
    return buffer.getvalue()


class Lexicon:
    """A memory-mapped reader for a compiled lexicon file."""

    def __init__(self, path: str):
        self.content = np.load(path, mmap_mode="r")
        self._start, n_arcs = self.content[:2].tolist()
        sections = np.split(
            np.asarray(self.content[2:]), [n_arcs, 2 * n_arcs, 3 * n_arcs + 1]
        )
        self._keys, self._targets, self._output_offsets, self._outputs = sections

    @property
    def state_count(self) -> int:
        """The number of states. States are numbered in post-order, so the start state is the last."""
        return self._start + 1

    def look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, or null if it is not in the lexicon. Traversal is vectorised across words."""
        data, offsets = to_byte_buffers(words)
        if not (len(self._keys) and len(data)):
            return pa.nulls(len(words), pa.binary())
        is_found = np.zeros(len(words), bool)
        emitting_rows = []
        emitting_arcs = []
        active_rows = np.arange(len(words))
        positions = offsets[:-1]
        states = np.full(len(words), self._start, ID_TYPE)
        while len(active_rows):
            at_end = positions == offsets[active_rows + 1]
            keys = states << 8 | np.where(
                at_end, _END_LABEL, data.take(positions, mode="clip")
            )
            arcs = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
            has_arc = self._keys[arcs] == keys
            has_output = has_arc & (
                self._output_offsets[arcs + 1] > self._output_offsets[arcs]
            )
            emitting_rows.append(active_rows[has_output])
            emitting_arcs.append(arcs[has_output])
            is_found[active_rows[has_arc & at_end]] = True
            has_next = has_arc & ~at_end
            active_rows = active_rows[has_next]
            positions = positions[has_next] + 1
            states = self._targets[arcs[has_next]]

        emitting_rows = np.concatenate(emitting_rows)
        arcs = np.concatenate(emitting_arcs)[np.argsort(emitting_rows, kind="stable")]
        starts = self._output_offsets[arcs].astype(np.int64)
        lengths = self._output_offsets[arcs + 1] - starts
        word_offsets = lengths_to_offsets(lengths)[
            lengths_to_offsets(np.bincount(emitting_rows, minlength=len(words)))
        ]
        return pc.if_else(
            is_found,
            to_binary_array(
                self._outputs[concat_ranges(starts, lengths)], word_offsets
            ),
            None,
        )
