import pytest
from pyspark.sql import functions as F

from fleettune.llm import fingerprints
from fleettune.llm.fingerprints import (
    sketch_to_hex,
    containment,
    downsample_sketch,
    sketch_from_hex,
    merge_sketches,
    jaccard_similarity,
    compute_sketch,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    create_documents_df,
    random_text,
    with_extra_columns,
    words,
)
from tests.support import collect_sorted_rows, create_df, physical_plan


def evaluate_columns(spark, *columns) -> tuple:
    return tuple(spark.range(1).select(*columns).first())


def build_sketch(tokens: list[str], scale: int = fingerprints.SCALE):
    return compute_sketch(F.lit(" ".join(tokens)), scale)


def test_sketch_contains_all_hashes_below_threshold(spark):
    tokens = words(1, 4004) * 2
    all_hashes, scaled, downsampled = evaluate_columns(
        spark,
        build_sketch(tokens, 1),
        build_sketch(tokens, 8),
        downsample_sketch(build_sketch(tokens, 2), 8),
    )
    assert len(all_hashes) == len(
        {tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)}
    )
    assert (
        scaled
        == downsampled
        == [value for value in sorted(all_hashes) if value < 2**60]
    )
    assert len(scaled) == pytest.approx(len(all_hashes) / 8, rel=0.15)


def test_merged_sketches_equal_full_text_sketch(spark):
    tokens = words(2, 900)
    full_sketch, merged_sketch = evaluate_columns(
        spark,
        build_sketch(tokens),
        merge_sketches(build_sketch(tokens[:504]), build_sketch(tokens[500:])),
    )
    assert full_sketch == merged_sketch


def test_containment_in_much_longer_text(spark):
    document = words(3, 60_000)
    contained = document[700:1000]
    half_contained = document[9000:9600] + words(4, 600)
    unrelated = words(5, 300)
    estimates = evaluate_columns(
        spark,
        *[
            containment(build_sketch(passage), build_sketch(document))
            for passage in (contained, half_contained, unrelated, [])
        ],
    )
    assert estimates == (1.0, pytest.approx(0.5, abs=0.12), 0.0, None)


def test_estimates_jaccard_similarity(spark):
    tokens = words(6, 6000)
    empty_sketch = build_sketch([])
    pairs = [
        (build_sketch(tokens[:4000]), build_sketch(tokens[2000:])),
        (empty_sketch, empty_sketch),
        (empty_sketch, build_sketch(tokens)),
    ]
    assert evaluate_columns(spark, *[jaccard_similarity(*pair) for pair in pairs]) == (
        pytest.approx(1 / 3, abs=0.05),
        1.0,
        0.0,
    )


def test_sketches_edge_case_texts_without_python_udfs(spark):
    texts = [
        None,
        "",
        " \n",
        "Two  WORDS\n",
        "two words",
        "two",
        random_text(7, 100),
        random_text(7, 100),
    ]
    df = with_extra_columns(
        create_documents_df(spark, texts).repartition(2), "sketch"
    ).withColumn("sketch", compute_sketch("text", scale=1))
    df = df.select("doc_id", "sketch", sketch_from_hex(sketch_to_hex("sketch")))
    _, sketches, round_tripped = zip(*collect_sorted_rows(df))
    assert [len(sketch) for sketch in sketches] == [0, 0, 0, 1, 1, 1, 96, 96]
    assert (
        sketches[3] == sketches[4] != sketches[5]
        and sketches[6] == sketches[7]
        and sketches == round_tripped
    )
    assert "Python" not in physical_plan(df)


def test_containment_in_corpus(spark):
    def create_sketches_df(rows):
        return with_extra_columns(
            create_df(spark, DOCUMENTS_SCHEMA, rows), "hash", "known"
        ).withColumn("sketch", compute_sketch("text", scale=1))

    corpus_df = create_sketches_df(
        [(1, "a b c d e f"), (2, "c d e f g"), (2, "c d e f g"), (3, None)]
    )
    query_df = create_sketches_df(
        [
            (None, "a b c d e"),
            (1, "a b c d e f g h"),
            (1, "a b c d e"),
            (2, "x"),
            (3, None),
        ]
    )
    assert collect_sorted_rows(
        fingerprints.containment_in_corpus(query_df, corpus_df)
    ) == [(None, 1, 1.0), (1, 4, 0.75), (2, 1, 0.0), (3, 0, None)]
    assert (
        collect_sorted_rows(
            fingerprints.containment_in_corpus(create_sketches_df([]), corpus_df)
        )
        == []
    )
