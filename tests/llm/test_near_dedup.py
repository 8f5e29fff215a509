import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from fleettune.llm import near_dedup, queries
from fleettune.llm.arrays import splitmix64, lengths_to_offsets
from fleettune.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from fleettune.llm.superminhash import compute_shingle_sets, compute_signatures
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    create_documents_df,
    least_reachable,
    random_text,
    with_extra_columns,
    words,
)
from tests.support import assert_matches_sql, collect_sorted_rows, create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ONE ",
    "one two",
    "one\ftwo\r",
    "É a b c d",
    "é a b c d",
    "a\xa0b",
    "a b",
    "a\0",
    "a",
]


def build_shingles(text: str | None, width: int) -> set:
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_dedup(texts: list, width: int) -> list[tuple]:
    shingle_sets = [build_shingles(text, width) for text in texts]
    pairs = itertools.combinations(enumerate(shingle_sets), 2)
    edges = [
        (a, b)
        for (a, left), (b, right) in pairs
        if left and 100 * len(left & right) >= 80 * len(left | right)
    ]
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in least_reachable(range(len(shingle_sets)), edges).items()
    ]


def replace_random_words(
    tokens: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    edit_positions = set(rng.sample(range(len(tokens)), num_edits))
    return [
        f"x{rng.random()}" if i in edit_positions else word
        for i, word in enumerate(tokens)
    ]


def reference_signature(elements: np.ndarray, size: int) -> list[int]:
    """Compute the SuperMinHash signature from its definition, without early termination."""
    signature = [2**64 - 1] * size
    for element in elements.tolist():
        permutation = list(range(size))
        seeds = [
            (element + 0x9E3779B97F4A7C15 * (rank + 1)) % 2**64 for rank in range(size)
        ]
        for rank, random_bits in enumerate(
            splitmix64(np.array(seeds, np.uint64)).tolist()
        ):
            swap_index = rank + ((random_bits >> 32) * (size - rank) >> 32)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], rank << 32 | random_bits % 2**32
            )
    return signature


@pytest.mark.parametrize("width", [1, 4, 5])
def test_shingle_hashing_preserves_intersection_sizes(width):
    texts = [
        *EDGE_CASE_TEXTS,
        "la " * 50,
        "w" * 999,
        "w" * 1000,
        random_text(1, 300),
        random_text(1, 200),
        "",
        None,
    ]
    hashes, offsets = compute_shingle_sets(pa.array(texts), width)
    hashed_sets = [
        set(doc_hashes.tolist()) for doc_hashes in np.split(hashes, offsets[1:-1])
    ]
    exact_sets = [build_shingles(text, width) for text in texts]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in exact_sets for b in exact_sets
    ]


def test_early_termination_does_not_change_signatures():
    sizes = np.array([0, 1, 2, 9, 0, 40, 400])
    elements = np.random.default_rng(1).integers(
        2**64, size=sizes.sum(), dtype=np.uint64
    )
    offsets = lengths_to_offsets(sizes)
    assert compute_signatures(elements, offsets, 32).tolist() == [
        reference_signature(set_elements, 32)
        for set_elements in np.split(elements, offsets[1:-1])
    ]


def test_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = np.random.default_rng(2).integers(2**64, size=(600, 40), dtype=np.uint64)
    left_signatures, right_signatures = (
        compute_signatures(subsets.ravel(), np.arange(601) * 30, 160)
        for subsets in (elements[:, :30], elements[:, 10:])
    )
    estimates = (left_signatures == right_signatures).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.5 * 0.5 / 160


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(4), SimilarityConfig(5, probes=2, block_shingles=1500)],
    ids=["whole", "tiled"],
)
def test_groups_match_brute_force(spark, similarity):
    rng = random.Random(3)
    edit_chain = [words(2, 200)]
    for _ in range(15):
        edit_chain.append(replace_random_words(edit_chain[-1], 3, rng))
    dense_cluster = [
        replace_random_words(words(3, 100), rng.randint(0, 4), rng) for _ in range(150)
    ]
    boilerplate_docs = [
        words(4, 60) + words(100 + n, rng.randint(3, 20)) for n in range(60)
    ]
    # Nested sets of 100, 80 and 63 shingles: one pair is exactly at the Jaccard threshold and the next is just below.
    nested_docs = [words(5, size + similarity.words - 1) for size in (100, 80, 63)]
    long_docs = [words(6, 60_000), words(6, 59_000)]
    texts = [
        *map(
            " ".join,
            edit_chain + dense_cluster + boilerplate_docs + nested_docs + long_docs,
        ),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    assert collect_sorted_rows(
        find_near_duplicate_groups(create_documents_df(spark, texts), similarity)
    ) == brute_force_dedup(texts, similarity.words)


def test_pages_sharing_only_a_template_are_separated_without_extra_passes(
    spark, monkeypatch
):
    row_counts, original_fn = [], near_dedup._seats

    def record_row_count(pending, *args, **kwargs):
        row_counts.append((result_df := original_fn(pending, *args, **kwargs)).count())
        return result_df

    monkeypatch.setattr(near_dedup, "_seats", record_row_count)
    template = random_text(1, 40)
    texts = [
        f"{template} {random_text(n // 2 if n < 20 else n, 8)} {n}"
        for n in range(10, 3000)
    ]
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, texts), SimilarityConfig(probes=4)
    )
    assert collect_sorted_rows(
        groups_df.filter("NOT kept"), "doc_id", "component_id"
    ) == [(n + 1, n) for n in range(0, 10, 2)]
    assert len(row_counts) == 2 and row_counts[1] < row_counts[0] / 100


def test_handles_null_and_duplicate_ids_and_column_name_collisions(spark):
    text_a = random_text(1, 50)
    text_b = random_text(2, 50)
    rows = [
        (1, text_a),
        (1, text_a),
        (2, text_a),
        (2, text_b),
        (3, text_b),
        (None, text_a),
        (4, None),
        (4, None),
    ]
    documents_df = with_extra_columns(
        create_df(spark, DOCUMENTS_SCHEMA, rows),
        "kept",
        "root",
        "row",
        "_position",
        "a.b",
    )
    assert collect_sorted_rows(
        find_near_duplicate_groups(documents_df), "doc_id", "component_id", "kept"
    ) == [
        (None, None, True),
        *[(1, 1, True)] * 2,
        *[(2, 1, False)] * 2,
        (3, 1, False),
        *[(4, 4, True)] * 2,
    ]
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text", "kept") == [
        (None, text_a, "clutter"),
        (1, text_a, "clutter"),
        (4, None, "clutter"),
    ]


def test_empty_input_returns_no_groups(spark):
    assert (
        collect_sorted_rows(find_near_duplicate_groups(create_documents_df(spark, [])))
        == []
    )


def test_matches_reference_sql_on_sample_corpus(spark, small_dir):
    assert_matches_sql(
        queries.near_duplicates(spark, small_dir), queries.near_duplicates, small_dir
    )
