"""FracMinHash (scaled MinHash) document sketches, implemented with built-in Spark functions only.

A sketch retains every shingle hash in the lowest ``1 / scale`` of the hash range. Whether a shingle is retained depends
only on that shingle, not on the rest of the document. The sketch of a union is therefore the union of the sketches, and
containment can be estimated for texts of very different sizes, such as a paragraph in a book. A fixed-size sketch of
the book would hold none of the paragraph's shingles.

A sketch is an array of hashes in ascending order. A text with ``n`` shingles yields about ``n / scale`` hashes, so the
sketch of a very short text may be empty.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettune.functions import ColumnOrName, as_column
from fleettune.functions.text import unicode_lower
from fleettune.llm.columns import bind_once
from fleettune.operators.joins import skew_aware_join

SCALE = 8
SHINGLE_WORDS = 5

_HASH_RANGE = 2**63
_HASH_DIGITS = 16


def compute_sketch(
    text: ColumnOrName, scale: int = SCALE, words: int = SHINGLE_WORDS
) -> Column:
    """Compute the sketch of a text from shingles of ``words`` lowercased, whitespace-separated tokens.

    A text with fewer tokens forms a single shingle. A null or empty text gives an empty sketch. The result is a
    row-level column expression, so it can be applied to any DataFrame.
    """

    def hash_shingles(token_array: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(token_array) - words + 1, F.lit(1))
        )
        shingle_hashes = F.transform(
            starts,
            lambda start: F.shiftrightunsigned(
                F.xxhash64(F.slice(token_array, start, words)), 1
            ),
        )
        return F.when(F.size(token_array) > 0, shingle_hashes).otherwise(F.array())

    tokens = F.array_remove(
        F.split(unicode_lower(F.coalesce(as_column(text), F.lit(""))), r"\s+"), ""
    )
    return F.sort_array(
        F.array_distinct(downsample_sketch(bind_once(tokens, hash_shingles), scale))
    )


def downsample_sketch(sketch: ColumnOrName, scale: int) -> Column:
    """Downsample a sketch to a larger scale. Sketches are only comparable at the same scale."""
    if scale < 1:
        raise ValueError(f"The scale must be at least 1, not {scale}")
    return F.filter(sketch, lambda value: value <= (_HASH_RANGE - 1) // scale)


def merge_sketches(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the sketch of the union of two texts' shingles."""
    return F.sort_array(F.array_union(left, right))


def containment(query: ColumnOrName, reference: ColumnOrName) -> Column:
    """Estimate the fraction of the query's shingles found in the reference. Null if the query sketch is empty."""
    return F.try_divide(F.size(F.array_intersect(query, reference)), F.size(query))


def jaccard_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate the Jaccard similarity, from 0 to 1. Identical sketches score 1, even when both are empty."""
    union_size = F.size(F.array_union(left, right))
    return F.when(union_size == 0, 1.0).otherwise(
        F.size(F.array_intersect(left, right)) / union_size
    )


def sketch_to_hex(sketch: ColumnOrName) -> Column:
    """Serialise a sketch to a string with 16 hexadecimal digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(sketch, lambda value: F.lpad(F.hex(value), _HASH_DIGITS, "0")),
            "",
        )
    )


def sketch_from_hex(fingerprint: ColumnOrName) -> Column:
    """Parse a sketch serialised by ``sketch_to_hex``."""
    hex_hashes = F.regexp_extract_all(fingerprint, F.lit(f".{{{_HASH_DIGITS}}}"), 0)
    return F.transform(hex_hashes, lambda value: F.conv(value, 16, 10).cast("bigint"))


def containment_in_corpus(documents: DataFrame, corpus: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_hashes`` and the ``containment`` of each document in the corpus as a whole.

    Both inputs need a ``sketch`` column. The merged corpus sketch is a table with one row per hash, so it scales to any
    size. Documents with the same id are merged, as are those with a null id. A null or empty sketch gives a null
    containment. Other columns are ignored.
    """
    corpus_hashes = (
        corpus.select(F.explode("sketch").alias("hash"))
        .distinct()
        .withColumn("known", F.lit(True))
    )
    document_hashes = documents.select(
        "doc_id", F.explode_outer("sketch").alias("hash")
    ).distinct()
    by_document = skew_aware_join(
        document_hashes, corpus_hashes, ["hash"], "left"
    ).groupBy("doc_id")
    return by_document.agg(
        F.count("hash").alias("n_hashes"),
        F.try_divide(F.count("known"), F.count("hash")).alias("containment"),
    )
