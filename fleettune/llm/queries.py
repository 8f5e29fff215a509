"""Queries that run the corpus operators on a directory of tables.

Texts and token ids are reported as digests to keep the output small.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettune.llm import bpe, warc
from fleettune.llm.embedding_dedup import SearchConfig, cluster_embeddings
from fleettune.llm.near_dedup import SimilarityConfig, find_near_duplicate_groups
from fleettune.llm.packing import PackingConfig, pack_documents
from fleettune.llm.secret_scan import SECRET_PATTERNS, ScanRules, with_secrets
from fleettune.llm.substring_dedup import (
    WINDOW_BYTES,
    bytes_outside_spans,
    with_duplicate_spans,
)
from fleettune.llm.tables import read_corpus_table
from fleettune.llm.toxicity import ToxicityModel, toxicity_score, train_toxicity
from fleettune.operators.joins import join_aggregate
from fleettune.sources.scratch import new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
DEFAULT_PACKING = PackingConfig(end_id=1, capacity=2048)
TOXICITY_THRESHOLD = 0.3


def tokenizer_path(name: str = WORD_TOKENIZER, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents whose labels are held out for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def train_toxicity_on_corpus(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled training split. A document is toxic if any of its labels is positive."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~is_held_out() & F.col("toxic").isin(0, 1)
    )
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return train_toxicity(join_aggregate(documents, labels, ["doc_id"]))


def embedding_duplicates(
    spark: SparkSession, data_dir: str, cosine: float = 0.95
) -> DataFrame:
    """Return each vector's near-duplicate count, cluster and keep flag."""
    return cluster_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), SearchConfig(cosine)
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the pattern-based findings.

    An assignment's span runs from the start of its name to the end of its value.
    """
    pattern_kinds = [rule.kind for rule in SECRET_PATTERNS]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return with_secrets(
        read_corpus_table(spark, data_dir, "documents"), ScanRules(whole_matches=True)
    ).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pattern_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, words: int = 4, percent: int = 80
) -> DataFrame:
    """Return each document's shingle count, near-duplicate group and keep flag."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"),
        SimilarityConfig(words, percent),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return one row per packed piece."""
    codec = bpe.load_codec(spark, tokenizer_path(folder=tokenizer_dir))
    return with_checksums(
        pack_documents(
            read_corpus_table(spark, data_dir, "documents"), codec, DEFAULT_PACKING
        )
    ).drop("ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of each packed piece's token ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    codec = bpe.with_lexicon(
        bpe.load_codec(spark, tokenizer_path(folder=tokenizer_dir)), documents
    )
    return bpe.encode(documents, codec, decode_again=True).select(
        "doc_id",
        bpe.token_count("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return each document's toxicity score, predicted label and whether it was held out from training."""
    score = toxicity_score(
        spark, F.col("text"), train_toxicity_on_corpus(spark, data_dir)
    )
    documents = read_corpus_table(spark, data_dir, "documents")
    scored = documents.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = WINDOW_BYTES
) -> DataFrame:
    """Return each document's duplicate byte and span counts, and a digest of the bytes left after deduplication."""
    removed_bytes = F.aggregate(
        "repeats",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return with_duplicate_spans(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"), window
    ).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("repeats").cast("bigint").alias("n_spans"),
        F.sha2(bytes_outside_spans("text", "repeats"), 256).alias("kept_sha256"),
    )


def archived_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    captured_at: str = "2025-04-01T00:00:00Z",
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and return each record's metadata."""
    pages = read_corpus_table(spark, data_dir, "pages")
    files = warc.write_archives(
        pages, output_dir or new_scratch_path(spark, "archives"), captured_at
    )
    # The files were just written, so a gap means storage corruption. Fail rather than treat it as a missing page.
    corruption_error = F.raise_error(
        F.concat_ws(" ", F.lit("Damaged archive:"), "path", "offset", "reason")
    )
    record_type = (
        F.when(warc.is_gap(), corruption_error)
        .otherwise(F.col("record_type"))
        .alias("record_type")
    )
    return warc.read_archives(files).select(
        "page_id", "payload_bytes", "payload_digest", record_type, "refers_to"
    )
