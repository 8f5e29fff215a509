"""BPE encoding and decoding of a corpus, with the token ids of frequent words precomputed in a lexicon.

Token ids match those of the ``tokenizers`` library without added special tokens, truncation or padding. As in that
library, a special token that appears literally in the text maps to its own id. Ids are stored in a binary column of
little-endian unsigned 32-bit integers, so Spark can count, slice and hash them without unpacking.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache, partial
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettune.functions import ColumnOrName, as_column
from fleettune.llm.arrays import to_binary_array, to_byte_buffers
from fleettune.llm.lexicon import Lexicon, compile_lexicon
from fleettune.llm.tasks import (
    Batches,
    Columns,
    map_partitions,
    rebatch_by_size,
    distribute_file,
)
from fleettune.llm.vocabulary import ID_TYPE, SHORT_WORD_BYTES, Vocabulary
from fleettune.llm.workspace import workspace

MAX_LEXICON_WORDS = 2**17
# Each distinct word is encoded once per batch, so batches are larger here than elsewhere.
SLICE_BYTES = 8 * 1024 * 1024

_vocabulary = lru_cache(maxsize=2)(Vocabulary)
_lexicon = lru_cache(maxsize=2)(Lexicon)


@dataclass(frozen=True)
class Codec:
    """A vocabulary and an optional lexicon, referenced by the ``SparkFiles`` names of their distributed files."""

    vocabulary_file: str
    lexicon_file: str | None = None

    @property
    def vocabulary(self) -> Vocabulary:
        """The vocabulary, loaded once per process."""
        return _vocabulary(SparkFiles.get(self.vocabulary_file))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, falling back to BPE merges for words that are not in the lexicon."""
        chunks, chunk_offsets = _dictionary_encode(_split_on_whitespace(texts))
        words, word_offsets = _dictionary_encode(
            self.vocabulary.split(chunks.dictionary)
        )
        if self.lexicon_file:
            ids = _lexicon(SparkFiles.get(self.lexicon_file)).look_up(words.dictionary)
            is_missing = ids.is_null()
            ids = pc.replace_with_mask(
                ids,
                is_missing,
                self.vocabulary.merge(words.dictionary.filter(is_missing)),
            )
        else:
            ids = self.vocabulary.merge(words.dictionary)
        return _concat_parts(
            _concat_parts(ids.take(words.indices), word_offsets).take(chunks.indices),
            chunk_offsets,
        )


def load_codec(spark: SparkSession, tokenizer_path: str) -> Codec:
    """Load a codec without a lexicon. The tokenizer file only needs to exist on the driver."""
    codec = Codec(
        distribute_file(spark, "tokenizer.json", Path(tokenizer_path).read_bytes())
    )
    # Fail fast on the driver if the file is unsupported, rather than in every task.
    codec.encode(pa.array([""]))
    return codec


def with_lexicon(
    codec: Codec, documents: DataFrame, max_words: int = MAX_LEXICON_WORDS
) -> Codec:
    """Return the codec with a lexicon of the most frequent words in the ``text`` column. Token ids are unaffected.

    At most ``max_words`` short words are collected. Words that occur only once are excluded, as are all words in a
    frequency tie that would exceed the limit.
    """
    spark = documents.sparkSession
    with workspace(spark) as stage:
        counts = count_words(documents, codec).filter(
            F.octet_length("word") <= SHORT_WORD_BYTES
        )
        counts = stage(counts.filter(F.col("count") > 1))
        histogram = (
            counts.groupBy("count")
            .agg(F.count("*").alias("words"))
            .orderBy(F.desc("count"))
            .take(max_words)
        )
        running_totals = accumulate(bucket["words"] for bucket in histogram)
        top_counts = [
            bucket["count"]
            for bucket, total in zip(histogram, running_totals)
            if total <= max_words
        ]
        frequent_words = (
            counts.filter(
                F.col("count") >= top_counts[-1] if top_counts else F.lit(False)
            )
            .select("word")
            .toArrow()
        )
    words = frequent_words["word"].combine_chunks()
    ids = (
        tuple(np.frombuffer(packed, ID_TYPE).tolist())
        for packed in codec.vocabulary.merge(words).to_pylist()
    )
    lexicon = compile_lexicon(dict(zip(words.to_pylist(), ids)))
    return replace(codec, lexicon_file=distribute_file(spark, "lexicon.npy", lexicon))


def count_words(documents: DataFrame, codec: Codec) -> DataFrame:
    """Return ``word`` and ``count`` for every normalized word in ``text``."""
    partial_counts = map_partitions(
        documents.select("text"),
        partial(_count_words_in_batches, codec=codec),
        "word string, count bigint",
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def encode(documents: DataFrame, codec: Codec, decode_again: bool = False) -> DataFrame:
    """Encode the full ``text``, returning ``doc_id``, ``ids`` and, with ``decode_again``, the round-trip ``decoded``.

    Rows are encoded independently, without a shuffle, so duplicates are preserved and ``doc_id`` may be null. Null or
    empty text produces no tokens. Other columns are ignored.
    """
    ddl = "doc_id bigint, ids binary" + (", decoded string" if decode_again else "")
    return map_partitions(
        documents.select("doc_id", "text"),
        partial(_encode_batches, codec=codec, spell=decode_again),
        ddl,
    )


def decode(encoded: DataFrame, codec: Codec) -> DataFrame:
    """Decode ``ids``, returning ``doc_id`` and ``decoded``. Null ``ids`` decode to an empty string.

    The vocabulary has no decoder, so all tokens, including special ones, are joined with spaces, as in ``tokenizers``.
    """
    return map_partitions(
        encoded.select("doc_id", "ids"),
        partial(_decode_batches, codec=codec),
        "doc_id bigint, decoded string",
    )


def token_count(ids: ColumnOrName) -> Column:
    """Return the number of tokens in a binary column of packed ids."""
    return (F.octet_length(ids) / ID_TYPE.itemsize).cast("bigint")


def unpack_ids(ids: ColumnOrName) -> Column:
    """Unpack a binary column of token ids into an array of integers."""
    hex_ids = F.regexp_replace(F.hex(as_column(ids)), "(..)(..)(..)(..)", "$4$3$2$1 ")
    return F.transform(
        F.array_remove(F.split(hex_ids, " "), ""),
        lambda hex_id: F.conv(hex_id, 16, 10).cast("bigint"),
    )


def _split_on_whitespace(texts: pa.Array) -> pa.ListArray:
    """Split texts on ASCII whitespace. Words never span it, so the chunks can be encoded independently."""
    return pc.ascii_split_whitespace(texts.fill_null(""))


def _dictionary_encode(lists: pa.ListArray) -> tuple[pa.DictionaryArray, np.ndarray]:
    return lists.flatten().dictionary_encode(), lists.offsets.to_numpy()


def _concat_parts(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    data, part_offsets = to_byte_buffers(parts)
    return to_binary_array(data, part_offsets[offsets])


def _count_words_in_batches(batches: Batches, codec: Codec) -> Iterator[Columns]:
    for batch in rebatch_by_size(batches, "text", SLICE_BYTES):
        chunks, counts = (
            _split_on_whitespace(batch["text"]).flatten().value_counts().flatten()
        )
        words, offsets = _dictionary_encode(codec.vocabulary.split(chunks))
        yield words.dictionary, np.bincount(
            words.indices, counts.to_numpy().repeat(np.diff(offsets))
        ).astype(np.int64)


def _encode_batches(batches: Batches, codec: Codec, spell: bool) -> Iterator[Columns]:
    for batch in rebatch_by_size(batches, "text", SLICE_BYTES):
        encoded = pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": codec.encode(batch["text"])}
        )
        for sub_batch in rebatch_by_size([encoded], "ids"):
            yield (
                [*sub_batch.columns, codec.vocabulary.spell(sub_batch["ids"])]
                if spell
                else sub_batch.columns
            )


def _decode_batches(batches: Batches, codec: Codec) -> Iterator[Columns]:
    for batch in rebatch_by_size(batches, "ids"):
        yield batch["doc_id"], codec.vocabulary.spell(batch["ids"])
