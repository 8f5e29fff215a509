import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleettune.llm import queries
from fleettune.llm.arrays import lengths_to_offsets
from fleettune.llm.substring_dedup import remove_duplicate_spans, with_duplicate_spans
from fleettune.llm.suffix_array import build_suffix_arrays
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    create_documents_df,
    random_text,
    with_extra_columns,
)
from tests.support import collect_sorted_rows, create_df, read_table_rows


def brute_force_duplicate_spans(
    texts: list, window: int
) -> list[list[tuple[int, int]]]:
    seen, spans_per_text = set(), []
    for text in texts:
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        spans_per_text.append(
            [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        )
    return spans_per_text


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(b"\0aab\xff"), max_size=60).map(bytes) | st.binary(),
        max_size=5,
    )
)
def test_suffix_arrays_match_naive_sort(texts):
    offsets = lengths_to_offsets(np.array([len(text) for text in texts], int))
    expected = [
        base + pos
        for text, base in zip(texts, offsets)
        for _, pos in sorted((text[pos:], pos) for pos in range(len(text)))
    ]
    assert (
        build_suffix_arrays(np.frombuffer(b"".join(texts), np.uint8), offsets).tolist()
        == expected
    )


@pytest.mark.parametrize(("window", "shard_bytes"), [(100, 16384), (100, 300), (7, 60)])
def test_duplicate_spans_match_brute_force(spark, window, shard_bytes):
    rng = random.Random(1)
    footer = random_text(1, 60)
    line = random_text(2, 30)
    texts = [
        *[
            f"{random_text(100 + n, rng.randint(0, 30))}{footer[rng.randint(0, 99) :]}{random_text(300 + n, 9)}"
            for n in range(90)
        ],
        *[f"{n}{line[:length]}{n}" for n, length in enumerate([99, 99, 100, 100, 101])],
        *["".join(rng.choices("éè", [40, 1], k=400)) for _ in range(4)],
        *["a" * length for length in (99, 100, 101, 30_000)],
        # A passage split across adjacent documents must not count as an occurrence of the full passage.
        *[random_text(3, 20)[:60], random_text(3, 20)[60:], random_text(3, 20)],
        *[
            "abc" * 500,
            random_text(4, 40) * 3,
            random_text(5, 25_000),
            random_text(5, 25_000)[1000:],
            None,
            "",
            footer,
            footer,
        ],
    ]
    spans_df = with_duplicate_spans(
        create_documents_df(spark, texts).repartition(3), window, shard_bytes
    )
    assert [
        spans for _, spans in collect_sorted_rows(spans_df, "doc_id", "repeats")
    ] == brute_force_duplicate_spans(texts, window)


def test_span_removal_handles_null_and_duplicate_ids_and_column_name_collisions(spark):
    shared_text = random_text(1, 40)
    # The characters before the shared text differ in their first UTF-8 byte; those after it differ in their last.
    first_text = f"é{shared_text}語"
    later_text = f"<ũ{shared_text}誠>"
    rows = [
        (1, first_text),
        (1, first_text),
        (2, later_text),
        (2, "short"),
        (None, shared_text),
        (3, None),
        (4, ""),
    ]
    input_df = with_extra_columns(
        create_df(spark, DOCUMENTS_SCHEMA, rows),
        "repeats",
        "row",
        "doc",
        "spans",
        "a.b",
    )
    deduplicated_df = remove_duplicate_spans(input_df)
    assert deduplicated_df.columns == input_df.columns
    expected = [
        (None, ""),
        (1, first_text),
        (1, first_text),
        (2, "<ũ誠>"),
        (2, "short"),
        (3, None),
        (4, ""),
    ]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text", "repeats") == [
        (*row, "clutter") for row in expected
    ]


def test_empty_input_returns_no_duplicate_spans(spark):
    assert (
        collect_sorted_rows(with_duplicate_spans(create_documents_df(spark, []))) == []
    )


def test_sample_corpus_report_matches_brute_force(spark, tiny_dir):
    rows = sorted(read_table_rows(tiny_dir, "documents"), key=lambda row: row["doc_id"])
    expected = []
    for row, spans in zip(
        rows, brute_force_duplicate_spans([row["text"] for row in rows], 100)
    ):
        deduplicated = bytearray(data := row["text"].encode())
        for start, end in reversed(spans):
            del deduplicated[start:end]
        expected.append(
            (
                row["doc_id"],
                len(data),
                len(data) - len(deduplicated),
                len(spans),
                hashlib.sha256(deduplicated).hexdigest(),
            )
        )
    assert collect_sorted_rows(queries.repeated_passages(spark, tiny_dir)) == expected


def test_handles_large_texts_with_periodic_or_interleaved_duplicates(spark):
    line = random_text(1, 30)
    interleaved_text = "".join(f"{line}{n:05d}|{n:05d}" for n in range(20_000))
    deduplicated = dict(
        collect_sorted_rows(
            remove_duplicate_spans(
                create_documents_df(
                    spark, ["a" * 5_000_000, "ha " * 1_000_000, interleaved_text]
                )
            )
        )
    )
    assert (deduplicated[0], deduplicated[1]) == ("a", "ha ")
    assert (
        deduplicated[2].startswith(line)
        and re.sub("[0-9]", "", deduplicated[2]) == line + "|" * 20_000
    )
