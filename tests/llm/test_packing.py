import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleettune.llm import queries
from fleettune.llm.bpe import load_codec, unpack_ids
from fleettune.llm.packing import (
    PackingConfig,
    DocumentSegment,
    assemble_sequences,
    assign_to_sequences,
    pack_documents,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    create_documents_df,
    random_text,
    with_extra_columns,
)
from tests.support import collect_sorted_rows, create_df, read_table_rows


def brute_force_pack(
    lengths: list[int], packing: PackingConfig
) -> list[DocumentSegment]:
    sequences = [[] for _ in range(math.ceil(sum(lengths) / packing.capacity))]
    pending = [
        (-length, doc_idx, 0) for doc_idx, length in enumerate(lengths) if length
    ]
    segments = []
    while pending:
        pending.remove(longest := min(pending))
        remaining, doc_idx, start = -longest[0], *longest[1:]
        sequence_sizes = [
            (sum(segment_lengths), seq_idx)
            for seq_idx, segment_lengths in enumerate(sequences)
        ]
        candidates = [
            (sum(map(packing.cost, sequences[seq_idx])), seq_idx)
            for size, seq_idx in sequence_sizes
            if size + remaining <= packing.capacity
        ]
        _, seq_idx = min(candidates or sequence_sizes)
        length = min(remaining, packing.capacity - sum(sequences[seq_idx]))
        segments.append(
            DocumentSegment(doc_idx, start, length, seq_idx, sum(sequences[seq_idx]))
        )
        sequences[seq_idx].append(length)
        if length < remaining:
            pending.append((length - remaining, doc_idx, start + length))
    return segments


def tokenize_documents(texts: dict) -> dict:
    encodings = Tokenizer.from_file(queries.tokenizer_path()).encode_batch(
        [text or "" for text in texts.values()]
    )
    return {
        doc_id: np.array([*encoding.ids, 1], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }


def assert_valid_packing(segments: list, ids_by_doc: dict, capacity: int) -> Counter:
    """Assert that each token is in exactly one segment and sequences have no gaps. Return the sequence sizes."""
    packed_tokens = Counter()
    sequence_sizes = Counter()
    for segment in sorted(segments, key=lambda segment: segment.start):
        assert (segment.start, segment.doc_tokens) == (
            packed_tokens[segment.doc_id],
            len(ids_by_doc[segment.doc_id]),
        )
        assert segment.ids_crc32 == zlib.crc32(
            ids_by_doc[segment.doc_id][segment.start : segment.start + segment.length]
        )
        packed_tokens[segment.doc_id] += segment.length
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert (
            segment.offset == sequence_sizes[segment.sequence_id] and segment.length > 0
        )
        sequence_sizes[segment.sequence_id] += segment.length
    assert packed_tokens == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert max(sequence_sizes.values()) <= capacity
    return sequence_sizes


@pytest.mark.parametrize("seed", range(5))
def test_heap_based_assignment_matches_brute_force(seed):
    rng = random.Random(seed)
    packing = PackingConfig(1, capacity=64, attention_weight=1 / 16)
    lengths = [int(rng.lognormvariate(2.5, 1.2)) for _ in range(40 * seed)]
    assert assign_to_sequences(lengths, packing) == brute_force_pack(lengths, packing)


def test_costs_are_more_balanced_than_sequential_packing():
    rng = random.Random(1)
    packing = PackingConfig(1, attention_weight=1 / 512)
    lengths = [rng.choice([20, 40, 80, 900]) for _ in range(3000)]
    balanced_costs = Counter()
    sequential_costs = Counter()
    for segment in (segments := assign_to_sequences(lengths, packing)):
        balanced_costs[segment.sequence] += packing.cost(segment.length)
    for length, end_offset in zip(lengths, np.cumsum(lengths)):
        sequential_costs[end_offset // packing.capacity] += packing.cost(length)
    assert np.std([*balanced_costs.values()]) < np.std([*sequential_costs.values()]) / 2
    assert len(segments) < 1.2 * len(lengths)


def test_edge_case_rows_are_fully_packed_across_multiple_pools(spark):
    texts = {
        None: "no id",
        -1: None,
        -2: "",
        -3: random_text(1, 20_000),
        **{n: random_text(n, n % 60) for n in range(400)},
    }
    corpus_df = with_extra_columns(
        create_df(spark, DOCUMENTS_SCHEMA, texts.items()),
        "ids",
        "length",
        "sequence_id",
    )
    segments_df = pack_documents(
        corpus_df,
        load_codec(spark, queries.tokenizer_path()),
        PackingConfig(1, 128, pool_bytes=8000),
    )
    assert_valid_packing(
        queries.with_checksums(segments_df).collect(), tokenize_documents(texts), 128
    )
    assert collect_sorted_rows(segments_df) == collect_sorted_rows(
        segments_df.select("*")
    )


@pytest.mark.parametrize(("copies", "filling"), [(2, [(2, 0)]), (7, [(4, 0), (3, 2)])])
def test_duplicate_rows_are_packed_and_padded_unless_length_is_power_of_two(
    spark, copies, filling
):
    packing = PackingConfig(1, capacity=8, attention_weight=0.5)
    token_ids = tokenize_documents({1: "again"})[1].tolist()
    docs_df = create_df(spark, DOCUMENTS_SCHEMA, [(1, "again")] * copies)
    sequences_df = assemble_sequences(
        pack_documents(docs_df, load_codec(spark, queries.tokenizer_path()), packing),
        packing,
    )
    assert collect_sorted_rows(
        sequences_df.select("sequence_id", unpack_ids("ids"), "lengths", "cost")
    ) == [
        (sequence_id, token_ids * count + [1] * padding, [2] * count, 4 * count)
        for sequence_id, (count, padding) in enumerate(filling)
    ]


def test_empty_input_returns_no_segments(spark):
    assert (
        collect_sorted_rows(
            pack_documents(
                create_documents_df(spark, []),
                load_codec(spark, queries.tokenizer_path()),
                PackingConfig(1),
            )
        )
        == []
    )


def test_sample_corpus_is_packed_with_minimal_padding(spark, small_dir):
    ids_by_doc = tokenize_documents(
        {row["doc_id"]: row["text"] for row in read_table_rows(small_dir, "documents")}
    )
    sequence_sizes = assert_valid_packing(
        queries.packed_pieces(spark, small_dir).collect(), ids_by_doc, 2048
    )
    assert sequence_sizes.total() > 0.995 * 2048 * len(sequence_sizes)
