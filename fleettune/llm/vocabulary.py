"""A byte-level BPE vocabulary with end-of-word suffixes, loaded from a ``tokenizers`` JSON file.

Token id sequences are stored as binary values of little-endian uint32, the format that training jobs read.
"""

import heapq
import json
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from fleettune.llm.arrays import (
    to_binary_array,
    to_byte_buffers,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)

ID_TYPE = np.dtype("<u4")
# Words up to this many bytes use the vectorized merge. It is quadratic in word length, so longer words use a heap.
SHORT_WORD_BYTES = 48

# The only supported tokenizer configuration: normalizers, pre-tokenizer steps, model and added tokens.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_SPLIT_CONFIG = {"type": "Split", "behavior": "Removed", "invert": True}
_BYTE_LEVEL_CONFIG = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": False,
}
_MODEL_CONFIG = {
    "type": "BPE",
    "dropout": None,
    "continuing_subword_prefix": None,
    "ignore_merges": False,
}
_ADDED_TOKEN_CONFIG = {"single_word": False, "normalized": False}
# Latin, basic Cyrillic, common punctuation, kana and the first Han block. Strings of these are unchanged by NFC, and
# their case and character class are stable across Unicode versions, so they can be pre-tokenized in Python.
# Everything else falls back to the tokenizers library.
STABLE_CHARACTER_RANGES = (
    "\0-\u024f\u0400-\u045f\u2010-\u2027\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5"
)


class Vocabulary:
    """Pre-tokenizes text, encodes words as token ids and decodes ids, matching the ``tokenizers`` library."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_bytes())
        _check_supported(config)
        model = config["model"]
        vocab = config["model"]["vocab"]
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (vocab | self._special_ids).items()
        }
        self._spellings = pa.array(
            [id_to_token[token_id] for token_id in range(len(id_to_token))]
        )

        suffixes = ("", model["end_of_word_suffix"] or "")
        self._inner_ids, self._final_ids = np.array(
            [
                [vocab[char + suffix] for char in _bytes_to_unicode()]
                for suffix in suffixes
            ]
        )
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in model["merges"]],
            dtype="int64",
        )
        self._merged_ids = np.array(
            [vocab[left + right] for left, right in model["merges"]], np.int64
        )

        special_pattern = (
            "|".join(
                map(regex.escape, sorted(self._special_ids, key=len, reverse=True))
            )
            or r"[^\s\S]"
        )
        self._specials = regex.compile(f"({special_pattern})")
        self._unsettled = f"[^{STABLE_CHARACTER_RANGES}]|{special_pattern}"
        self._word_or_break = regex.compile(
            config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] + "|\n"
        )
        fallback_config = config | {
            "added_tokens": [],
            "model": model | {"vocab": {}, "merges": []},
        }
        self._library = Tokenizer.from_str(json.dumps(fallback_config))

    def split(self, chunks: pa.Array) -> pa.ListArray:
        """Split each chunk (a string with no ASCII whitespace) into normalized words. A special token is one word."""
        needs_fallback = pc.match_substring_regex(chunks, self._unsettled)
        lines = pc.binary_join(
            to_list_array(
                pc.if_else(needs_fallback, "", chunks), np.array([0, len(chunks)])
            ),
            "\n",
        )
        matches = pa.array(
            self._word_or_break.findall(lines[0].as_py().lower() + "\n"), pa.string()
        )
        is_newline = np.asarray(pc.equal(matches, "\n"))
        ends = (is_newline.nonzero()[0] - np.arange(is_newline.sum()))[: len(chunks)]
        regex_words = to_list_array(matches.filter(~is_newline), np.append(0, ends))

        fallback_words = pa.array(
            map(self._split_by_library, chunks.filter(needs_fallback).to_pylist()),
            regex_words.type,
        )
        indices = np.arange(len(chunks))
        indices[np.asarray(needs_fallback)] = len(chunks) + np.arange(
            len(fallback_words)
        )
        return pa.concat_arrays([regex_words, fallback_words]).take(indices)

    def merge(self, words: pa.Array) -> pa.Array:
        """Encode each word's bytes as token ids, merging the leftmost lowest-ranked pair until no merge applies."""
        data, offsets = to_byte_buffers(words)
        starts, lengths = offsets[:-1], np.diff(offsets)
        ids = self._inner_ids[data]
        ids[offsets[1:] - 1] = self._final_ids[data[offsets[1:] - 1]]
        for token, token_id in self._special_ids.items():
            is_token = np.asarray(pc.equal(words, token))
            ids[starts[is_token]], lengths[is_token] = token_id, 1

        counts = self._merge_short(ids, starts, lengths)
        for word_idx in (lengths > SHORT_WORD_BYTES).nonzero()[0]:
            merged = self._merge_long(
                ids[offsets[word_idx] : offsets[word_idx + 1]].tolist()
            )
            ids[starts[word_idx] : starts[word_idx] + len(merged)], counts[word_idx] = (
                merged,
                len(merged),
            )
        return to_binary_array(
            ids[concat_ranges(starts, counts)].astype(ID_TYPE),
            lengths_to_offsets(counts),
        )

    def spell(self, sequences: pa.Array) -> pa.Array:
        """Decode each id sequence into space-separated tokens, skipping unknown ids."""
        data, offsets = to_byte_buffers(sequences)
        ids = data.view(ID_TYPE)
        offsets = offsets // ID_TYPE.itemsize
        if not (in_vocab := ids < len(self._spellings)).all():
            ids = ids[in_vocab]
            offsets = lengths_to_offsets(in_vocab)[offsets]
        return pc.binary_join(to_list_array(self._spellings.take(ids), offsets), " ")

    def _split_by_library(self, chunk: str) -> list[str]:
        words = []
        for part in self._specials.split(chunk):
            if part in self._special_ids:
                words.append(part)
            else:
                normalized = self._library.normalizer.normalize_str(part)
                words += [
                    normalized[start:end]
                    for _, (start, end) in self._library.pre_tokenizer.pre_tokenize_str(
                        normalized
                    )
                ]
        return words

    def _merge_short(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Apply merges in place and return the new lengths. Each pass merges one pair per word of the current width."""
        counts = lengths.copy()
        max_width = min(lengths.max(initial=0), SHORT_WORD_BYTES)
        words = np.empty(0, np.int64)
        id_matrix = np.empty((0, max_width), np.int64)
        for width in range(max_width, 1, -1):
            new_words = (lengths == width).nonzero()[0]
            columns = np.arange(width)
            words = np.append(words, new_words)
            id_matrix = np.vstack([id_matrix, ids[starts[new_words, None] + columns]])
            pairs = id_matrix[:, :-1] << 32 | id_matrix[:, 1:]
            ranks = self._pairs.get_indexer(pairs.ravel()).reshape(pairs.shape)
            # Unmergeable pairs have rank -1, which becomes the maximum value when viewed as unsigned.
            best_pos = ranks.view(np.uint64).argmin(axis=1)
            best_rank = ranks[np.arange(len(words)), best_pos]
            done = best_rank < 0
            ids[starts[words[done], None] + columns], counts[words[done]] = (
                id_matrix[done],
                width,
            )

            words = words[~done]
            id_matrix = id_matrix[~done]
            best_pos = best_pos[~done]
            id_matrix = np.where(
                columns[:-1] < best_pos[:, None], id_matrix[:, :-1], id_matrix[:, 1:]
            )
            id_matrix[np.arange(len(words)), best_pos] = self._merged_ids[
                best_rank[~done]
            ]
        ids[starts[words]], counts[words] = id_matrix.ravel(), 1
        return counts

    def _merge_long(self, ids: list[int | None]) -> list[int]:
        size, heap = len(ids), []
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))

        def push_pair(left: int) -> None:
            if (
                left >= 0
                and next_pos[left] < size
                and (pair := ids[left] << 32 | ids[next_pos[left]]) in self._pairs
            ):
                heapq.heappush(
                    heap,
                    (self._pairs.get_loc(pair), left, ids[left], ids[next_pos[left]]),
                )

        for position in range(size):
            push_pair(position)
        while heap:
            rank, left, left_id, right_id = heapq.heappop(heap)
            if (
                ids[left] == left_id
                and (right := next_pos[left]) < size
                and ids[right] == right_id
            ):
                ids[left], ids[right] = int(self._merged_ids[rank]), None
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_pair(prev_pos[left])
                push_pair(left)
        return [token_id for token_id in ids if token_id is not None]


def _bytes_to_unicode() -> list[str]:
    """Return each byte's vocabulary character: itself if printable and not a space, else the next from U+0100 on."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


def _check_supported(config: dict) -> None:
    steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    checks = [
        (_MODEL_CONFIG, config["model"]),
        *zip((_SPLIT_CONFIG, _BYTE_LEVEL_CONFIG), steps),
    ]
    checks += [(_ADDED_TOKEN_CONFIG, token) for token in config["added_tokens"]]
    if (
        (config["normalizer"] or {}).get("normalizers") != _NORMALIZERS
        or len(steps) != 2
        or config["decoder"]
        or any(
            actual.get(name) != value
            for expected, actual in checks
            for name, value in expected.items()
        )
    ):
        raise ValueError(
            "Only lower-casing, byte-level BPE that splits words by a pattern and has no decoder is supported"
        )
