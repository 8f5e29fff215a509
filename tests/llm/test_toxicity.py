import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleettune.llm import queries
from fleettune.llm.arrays import lengths_to_offsets
from fleettune.llm.logistic import fit_logistic, sigmoid
from fleettune.llm.toxicity import TrainingConfig, toxicity_score, train_toxicity
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    create_documents_df,
    random_text,
    with_extra_columns,
)
from tests.support import collect_sorted_rows, create_df, read_table_rows

EXAMPLES_SCHEMA = "text string, toxic int"
# These insults are synthetic test data.
INSULTS = ["grumblewart", "snörkface", "xqzblat"]


def make_labelled_examples(seeds: range) -> list[tuple[str, int]]:
    return [
        (
            f"{random_text(n, 30)} {INSULTS[n % 3] if n % 5 == 0 else ''} {random_text(-n, 9)}",
            int(n % 5 == 0),
        )
        for n in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *make_labelled_examples(range(400)),
        (None, 0),
        ("", 0),
        (INSULTS[0], None),
        (INSULTS[0], 7),
        *make_labelled_examples(range(10)),
    ]
    return train_toxicity(
        with_extra_columns(create_df(spark, EXAMPLES_SCHEMA, rows), "lot", "bucket"),
        TrainingConfig(sample_values=2000),
    )


def test_logistic_regression_converges():
    rng = np.random.default_rng(1)
    features = rng.random((300, 12)) < 0.2
    scales = rng.normal(size=12)
    labels = (rng.random(300) < sigmoid(features @ scales)).astype(int)
    weights, bias = fit_logistic(
        features.nonzero()[1],
        lengths_to_offsets(features.sum(axis=1)),
        labels,
        scales,
        0.5,
    )
    residuals = sigmoid(features * scales @ weights + bias) - labels
    assert np.abs((features * scales).T @ residuals + 0.5 * weights).max() < 0.05


def test_model_trained_on_sample_classifies_unseen_texts(model):
    texts, labels = zip(*make_labelled_examples(range(1000, 1200)))
    assert (model.probabilities(pa.array(texts)).to_numpy() >= 0.3).tolist() == list(
        labels
    )


def test_score_is_independent_of_other_texts_in_batch(model):
    texts = ["grumble", "wart", None, "", "x", "GRUMBLEWART", "snö", "rkface"]
    individual_scores = [
        model.probabilities(pa.array([text], pa.string()))[0].as_py() for text in texts
    ]
    assert model.probabilities(pa.array(texts)).to_pylist() == individual_scores


def test_edge_case_rows_are_scored_without_truncation(spark, model):
    long_text = " ".join(
        random.Random(1).choices(random_text(1, 30).split(), k=200_000)
    )
    rows = [
        (None, None),
        (1, ""),
        (2, long_text),
        (3, f"{long_text} {INSULTS[1].upper()}"),
        (4, INSULTS[0]),
        (4, INSULTS[0]),
    ]
    score_col = toxicity_score(spark, F.col("text"), model)
    scores = collect_sorted_rows(
        with_extra_columns(
            create_df(spark, DOCUMENTS_SCHEMA, rows), "score"
        ).withColumn("score", score_col),
        "doc_id",
        "score",
    )
    assert [score >= 0.3 for _, score in scores] == [
        False,
        False,
        False,
        True,
        True,
        True,
    ]
    assert 0 < scores[0][1] == scores[1][1]
    assert collect_sorted_rows(create_documents_df(spark, []).select(score_col)) == []


@pytest.mark.parametrize(
    ("labels", "toxic"), [([], False), ([0] * 20, False), ([1] * 20, True)]
)
def test_empty_or_single_class_training_set_gives_constant_score(spark, labels, toxic):
    trained_model = train_toxicity(
        create_df(
            spark,
            EXAMPLES_SCHEMA,
            [(random_text(n, 9), label) for n, label in enumerate(labels)],
        )
    )
    [score] = set(
        trained_model.probabilities(pa.array([random_text(1, 9), ""])).to_pylist()
    )
    assert (score >= 0.3) == toxic


def test_held_out_labels_are_predicted_without_leaking_into_training(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.1")
    labels = read_table_rows(data_dir, "labels")
    held_out_labels = {
        row["doc_id"]: row["toxic"]
        for row in labels
        if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    }
    # Flip the held-out labels so that any leakage into training would change the scores.
    flipped_labels = [
        row | {"toxic": 1 - row["toxic"]} if row["doc_id"] in held_out_labels else row
        for row in labels
    ]
    pq.write_table(
        pa.Table.from_pylist(
            flipped_labels, pq.read_schema(f"{data_dir}/labels.parquet")
        ),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")

    scores = collect_sorted_rows(queries.toxicity_scores(spark, str(tmp_path)))
    assert scores == collect_sorted_rows(queries.toxicity_scores(spark, data_dir))
    outcomes = [
        (held_out_labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in scores
        if held_out and doc_id in held_out_labels
    ]
    assert len(outcomes) == len(held_out_labels)
    assert outcomes.count((1, 1)) > 9 * (
        outcomes.count((0, 1)) + outcomes.count((1, 0))
    )
