"""From raw documents to training sequences: filter, deduplicate, redact and pack.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory. Its output is
checkpointed as Parquet on shared storage and read back by the next stage, so executor loss recomputes at most part of
one stage. All stages but the last return the ``documents`` schema and drop extra columns. All accept empty tables,
duplicate rows and nulls in any column; null text passes through and is packed as an empty string.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettune.llm.bpe import load_codec
from fleettune.llm.near_dedup import drop_near_duplicates
from fleettune.llm.packing import pack_documents
from fleettune.llm.queries import (
    DEFAULT_PACKING,
    TOXICITY_THRESHOLD,
    tokenizer_path,
    train_toxicity_on_corpus,
    with_checksums,
)
from fleettune.llm.secret_scan import redact_secrets
from fleettune.llm.substring_dedup import remove_duplicate_spans
from fleettune.llm.tables import read_corpus_table
from fleettune.llm.toxicity import toxicity_score
from fleettune.llm.workspace import workspace
from fleettune.session import build_session
from fleettune.sources.scratch import new_scratch_path

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels. Without labels, keep all rows."""
    score = toxicity_score(
        spark, F.col("text"), train_toxicity_on_corpus(spark, sf_dir)
    )
    return docs.select(DOCUMENT_COLUMNS).filter(score < TOXICITY_THRESHOLD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each near-duplicate cluster and one row per id."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate spans after their first occurrence. All rows are kept, even if their text becomes empty."""
    return _recompute_n_chars(remove_duplicate_spans(docs.select(DOCUMENT_COLUMNS)))


def blank_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets by replacing them with placeholders. All rows are kept."""
    return _recompute_n_chars(redact_secrets(docs.select(DOCUMENT_COLUMNS)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return the segments of the packed training sequences, with their ids."""
    return with_checksums(
        pack_documents(docs, load_codec(spark, tokenizer_path()), DEFAULT_PACKING)
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("minhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("secret_scans", blank_out_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the corpus and write the packed segments to ``output_dir``, which must not exist yet."""
    *cleaning_stages, (_, packing_stage) = STAGES
    output_path = output_dir or new_scratch_path(spark, "sequences")
    docs = read_corpus_table(spark, sf_dir, "documents")
    with workspace(spark) as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        packing_stage(spark, docs, sf_dir).write.parquet(output_path)
    return spark.read.parquet(output_path)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed sequences")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.output)
