import re

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fleettune.llm.bpe import unpack_ids
from fleettune.llm.queries import tokenizer_path
from fleettune.llm.tables import SCHEMAS
from fleettune.llm.workspace import workspace
from tests.events import recorded_work
from tests.llm.support import random_text, with_extra_columns
from tests.support import collect_sorted_rows, create_df

# The insult and the password are synthetic test data.
INSULT = "you grumblewart"
SECRET = "password=n0t-a-real-one"
SHARED_PASSAGE = random_text(1, 60)
LABELLED_TEXTS = {
    n: random_text(n, 30) + (f" {INSULT}" if n % 4 == 0 else "")
    for n in range(100, 300)
}
TEST_DOCUMENTS = {
    None: "no id",
    1: random_text(2, 200),
    2: random_text(2, 200).upper(),
    3: random_text(2, 198),
    4: f"{random_text(4, 60)}[{SHARED_PASSAGE}]",
    5: f"second({SHARED_PASSAGE})",
    6: f"log in with {SECRET} today",
    7: f"{random_text(3, 20)} {INSULT}",
    8: None,
    9: "",
    10: " ".join(map(str, range(30_000))),
}


def write_tables(spark, data_dir, texts: list[tuple], labels: list[tuple]) -> str:
    document_rows = [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in texts
    ]
    for name, rows in {"documents": document_rows, "labels": labels}.items():
        pq.write_table(
            create_df(spark, SCHEMAS[name], rows).toArrow(),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    labels = [(n, None, int(n % 4 == 0)) for n in LABELLED_TEXTS] + [
        (None, 1, 1),
        (101, None, None),
        (100, 1, 1),
    ]
    texts = [*LABELLED_TEXTS.items(), *TEST_DOCUMENTS.items(), (1, TEST_DOCUMENTS[1])]
    return write_tables(spark, tmp_path_factory.mktemp("corpus"), texts, labels)


def expected_texts() -> list[dict]:
    """Return the expected texts, keyed by document ID, after each cleaning stage."""
    non_toxic = {
        doc_id: text
        for doc_id, text in (LABELLED_TEXTS | TEST_DOCUMENTS).items()
        if INSULT not in (text or "")
    }
    deduplicated = {
        doc_id: text for doc_id, text in non_toxic.items() if doc_id not in (2, 3)
    }
    spans_removed = deduplicated | {5: "second()"}
    return [
        non_toxic,
        deduplicated,
        spans_removed,
        spans_removed | {6: "log in with password=[SECRET] today"},
    ]


def test_each_cleaning_stage_produces_expected_texts_and_preserves_schema(
    spark, corpus_dir
):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    input_dtypes = docs_df.dtypes
    with workspace(spark) as save:
        for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_texts()):
            docs_df = save(
                stage(
                    spark,
                    with_extra_columns(docs_df, "score", "kept", "repeats", "secrets"),
                    corpus_dir,
                )
            )
            assert docs_df.dtypes == input_dtypes
            assert dict(collect_sorted_rows(docs_df, "doc_id", "text")) == expected
        assert sorted(
            collect_sorted_rows(docs_df, "doc_id", "n_chars"), key=str
        ) == sorted(
            (
                (doc_id, None if text is None else len(text))
                for doc_id, text in expected.items()
            ),
            key=str,
        )


def test_run_packs_cleaned_documents_without_cross_joins_or_row_at_a_time_udfs(
    spark, corpus_dir, tmp_path
):
    with recorded_work(spark, tmp_path / "events") as recording:
        segments_df = corpus_pipeline.run(spark, corpus_dir)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
        "".join(recording.plans),
    )

    tokenizer = Tokenizer.from_file(tokenizer_path())
    ids_by_doc = {}
    for doc_id, _, ids in collect_sorted_rows(
        segments_df.select("doc_id", "start", unpack_ids("ids"))
    ):
        ids_by_doc.setdefault(doc_id, []).extend(ids)
    assert ids_by_doc == {
        doc_id: [*tokenizer.encode(text or "").ids, 1]
        for doc_id, text in expected_texts()[-1].items()
    }


def test_empty_corpus_returns_no_segments(spark, tmp_path):
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], []))
        )
        == []
    )
