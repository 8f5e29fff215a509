import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import SparkFiles
from tokenizers import Tokenizer

from fleettune.llm import bpe, queries
from fleettune.llm.lexicon import Lexicon, compile_lexicon
from fleettune.llm.vocabulary import STABLE_CHARACTER_RANGES
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    create_documents_df,
    random_text,
    with_extra_columns,
    words,
)
from tests.support import collect_sorted_rows, create_df, read_table_rows

EDGE_CASE_TEXTS = [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "<|startoftext|>",
    "'S",
    "'ll",
    "İ",
    "ΟΔΟΣ",
    "é",
    "́",
    "　",
    " ",
    "\x1c",
]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(queries.tokenizer_path())


@pytest.fixture(scope="module")
def codec(spark) -> bpe.Codec:
    return bpe.load_codec(spark, queries.tokenizer_path())


def unpack_token_ids(packed_ids: pa.Array) -> list:
    return [
        None if ids is None else np.frombuffer(ids, "<u4").tolist()
        for ids in packed_ids.to_pylist()
    ]


def reference_token_ids(tokenizer: Tokenizer, texts: list) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def create_mmap_lexicon(tmp_path, entries: dict) -> Lexicon:
    (tmp_path / "lexicon.npy").write_bytes(compile_lexicon(entries))
    return Lexicon(str(tmp_path / "lexicon.npy"))


@settings(deadline=None, database=None)
@given(
    texts=st.lists(
        st.none() | st.lists(st.text() | st.sampled_from(EDGE_CASE_TEXTS)).map("".join),
        min_size=1,
    )
)
def test_encode_matches_reference_for_arbitrary_text(codec, library, texts):
    assert unpack_token_ids(
        codec.encode(pa.array(texts, pa.string()))
    ) == reference_token_ids(library, texts)


def test_pretokenization_matches_reference_for_all_stable_characters(codec, library):
    stable_chars = re.findall(
        f"[{STABLE_CHARACTER_RANGES}]", "".join(map(chr, range(0xD800)))
    )
    texts = [f"a{char}b 1{char}{char}.{char}" for char in stable_chars]
    assert unpack_token_ids(codec.encode(pa.array(texts))) == reference_token_ids(
        library, texts
    )


def test_merges_match_reference_for_any_word_length(codec, library):
    texts = [
        (pattern * 3000)[:length]
        for pattern in ("a", "!", "語", "".join(words(1, 99)))
        for length in (1, 2, 47, 48, 49, 3000)
    ]
    assert unpack_token_ids(codec.encode(pa.array(texts))) == reference_token_ids(
        library, texts
    )


def test_lexicon_lookup_matches_only_compiled_words(codec, tmp_path):
    candidates = sorted(
        {
            word[:length]
            for word in [*words(2, 500), "naïve", "語学"]
            for length in range(1, 10)
        }
    )
    entries = dict(
        zip(
            candidates[::2],
            unpack_token_ids(codec.vocabulary.merge(pa.array(candidates[::2]))),
        )
    )
    lexicon = create_mmap_lexicon(
        tmp_path, {word: tuple(ids) for word, ids in entries.items()}
    )
    assert isinstance(lexicon.content, np.memmap)
    assert unpack_token_ids(lexicon.look_up(pa.array(candidates))) == [
        entries.get(word) for word in candidates
    ]


def test_lexicon_shares_suffix_states(tmp_path):
    suffixes = {"": (), "ed": (7,), "ing": (8,)}
    entries = {
        stem + suffix: (stem_id, *ids)
        for stem_id, stem in enumerate(["walk", "talk"])
        for suffix, ids in suffixes.items()
    }
    # States: start (1), stems (4), after "e", "i" and "in" (3), before the end of a suffixed word (1), and final (1).
    assert create_mmap_lexicon(tmp_path, entries).state_count == 10


def test_lexicon_contains_most_frequent_words(spark, codec):
    corpus_df = create_documents_df(
        spark,
        [
            "Five five FIVE, four four",
            "five five four four three three three tie tie tie once",
            None,
        ],
    )
    lexicon = Lexicon(
        SparkFiles.get(bpe.with_lexicon(codec, corpus_df, max_words=3).lexicon_file)
    )
    assert lexicon.look_up(
        pa.array(["five", "four", "three", "tie", "once"])
    ).is_valid().to_pylist() == [1, 1, 0, 0, 0]


def test_encodes_and_decodes_edge_case_rows(spark, codec, library):
    rows = [
        (None, "No id"),
        (1, None),
        (2, ""),
        (3, "".join(EDGE_CASE_TEXTS)),
        (3, "".join(EDGE_CASE_TEXTS)),
        (4, random_text(3, 50_000)),
    ]
    corpus_df = with_extra_columns(
        create_df(spark, DOCUMENTS_SCHEMA, rows), "ids", "word", "count"
    )
    encoded_df = bpe.encode(corpus_df, bpe.with_lexicon(codec, corpus_df))
    expected = list(
        zip(
            [doc_id for doc_id, _ in rows],
            reference_token_ids(library, [text for _, text in rows]),
        )
    )
    assert (
        collect_sorted_rows(encoded_df.select("doc_id", bpe.unpack_ids("ids")))
        == expected
    )
    assert collect_sorted_rows(bpe.decode(encoded_df, codec)) == [
        (doc_id, library.decode(ids, skip_special_tokens=False))
        for doc_id, ids in expected
    ]


def test_null_and_unknown_ids_decode_to_empty_string(spark, codec):
    encoded_df = create_df(
        spark,
        "doc_id bigint, ids binary",
        [(1, None), (2, np.array([10**6, 0], "<u4").tobytes())],
    )
    assert collect_sorted_rows(bpe.decode(encoded_df, codec)) == [(1, ""), (2, "!")]


def test_empty_corpus_produces_usable_codec(spark, codec, library):
    empty_lexicon_codec = bpe.with_lexicon(codec, create_documents_df(spark, []))
    assert (
        collect_sorted_rows(
            bpe.encode(create_documents_df(spark, []), empty_lexicon_codec)
        )
        == []
    )
    assert unpack_token_ids(
        empty_lexicon_codec.encode(pa.array(["some text"]))
    ) == reference_token_ids(library, ["some text"])


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="supported"):
        bpe.load_codec(spark, queries.tokenizer_path("byte_bpe_50k.json"))


def test_token_digests_match_reference_on_sample_corpus(spark, small_dir, library):
    rows = read_table_rows(small_dir, "documents")
    expected = []
    for row, ids in zip(
        rows, reference_token_ids(library, [row["text"] for row in rows])
    ):
        payloads = (
            np.array(ids, "<u4").tobytes(),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *[hashlib.sha256(payload).hexdigest() for payload in payloads],
            )
        )
    assert collect_sorted_rows(queries.token_digests(spark, small_dir)) == sorted(
        expected
    )
