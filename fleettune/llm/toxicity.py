"""Toxicity scoring with a linear model over naive Bayes-weighted character n-grams (Wang and Manning, 2012).

An n-gram's feature value is its log-count ratio, which measures how much more likely it is in toxic than in clean text.
Logistic regression then needs only small weights for discriminative n-grams and can learn from few labels. Features use
presence rather than frequency, so a single insult is not diluted in a long text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettune.llm.arrays import (
    to_byte_buffers,
    differs_from_previous,
    to_list_array,
    lengths_to_offsets,
    row_indices,
    row_sums,
)
from fleettune.llm.logistic import fit_logistic, sigmoid
from fleettune.llm.tasks import (
    Batches,
    Columns,
    map_partitions,
    map_texts,
    rebatch_by_size,
)
from fleettune.llm.workspace import workspace
from fleettune.sources.scratch import Stage

NGRAM_SIZES = range(3, 7)
HASH_BITS = 22
# Chi-squared critical value (p = 0.0001) for the association between an n-gram and the label.
SIGNIFICANCE_THRESHOLD = 15.14

_NUM_BUCKETS = 2**HASH_BITS
# Bucket for n-grams that would cross a text boundary. It is never selected as a feature.
_SENTINEL_BUCKET = _NUM_BUCKETS - 1


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    N-grams are counted over all labelled texts, and the ``max_features`` most associated with the label are selected.
    The regression is fitted in a single process, on whole texts with about ``sample_values`` nonzero feature values in
    total. Larger training sets are downsampled by text hash.
    """

    max_features: int = 2**15
    smoothing: float = 4.0
    penalty: float = 3.0
    sample_values: int = 5_000_000


@dataclass(frozen=True)
class NgramFeatures:
    """The hash buckets of the selected n-grams and their log-count ratios."""

    buckets: np.ndarray
    ratios: np.ndarray

    @cached_property
    def _numbers(self) -> np.ndarray:
        bucket_to_index = np.full(
            _NUM_BUCKETS, -1, np.min_scalar_type(-len(self.buckets) - 1)
        )
        bucket_to_index[self.buckets] = np.arange(len(self.buckets))
        return bucket_to_index

    def present_in(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the features present in each text, along with per-text offsets."""
        code_points, offsets = _normalize_code_points(texts)
        keys = []
        for buckets in _hash_ngrams(code_points, offsets):
            indices = self._numbers.take(buckets)
            hits = (indices >= 0).nonzero()[0]
            keys.append(
                row_indices(np.diff(np.searchsorted(hits, offsets))) << HASH_BITS
                | indices[hits]
            )
        rows, indices = _decode_distinct_keys(keys)
        return indices, lengths_to_offsets(np.bincount(rows, minlength=len(texts)))


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with one weight per feature. Its size is bounded by ``TrainingConfig.max_features``."""

    features: NgramFeatures
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        indices, offsets = self.features.present_in(texts)
        return pa.array(
            sigmoid(
                row_sums((self.weights * self.features.ratios)[indices], offsets)
                + self.bias
            )
        )


def train_toxicity(
    examples_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the ``text`` and ``toxic`` (1 or 0) columns. Rows with a null or any other label are skipped.

    Null text is treated as empty. Duplicate rows each count towards the ratios but are deduplicated for the regression.
    Unless both classes are present, no features are selected and all texts get the same score: roughly the fraction of
    toxic examples, or 0 if there are no examples.
    """
    toxic = F.col("toxic").cast("int")
    labelled_df = examples_df.filter(toxic.isin(0, 1)).select(
        "text", toxic.alias("toxic"), F.xxhash64("text").alias("lot")
    )
    with workspace(examples_df.sparkSession) as stage:
        examples_df = stage(labelled_df)
        features = _select_features(examples_df, config, stage)
        features_df = stage(
            map_partitions(
                examples_df,
                partial(_extract_features, features=features),
                "lot bigint, toxic int, present array<int>",
            )
        )
        total_values = features_df.agg(F.sum(F.size("present") + 1)).first()[0] or 1
        # Duplicate texts share a sampling hash ("lot"), so deduplicate them to keep the sample size bounded.
        sample = (
            features_df.filter(
                F.pmod("lot", F.lit(total_values)) < config.sample_values
            )
            .distinct()
            .toArrow()
        )
    if not len(sample):
        return ToxicityModel(features, np.zeros(len(features.buckets)), -np.inf)
    sample = sample.sort_by([("lot", "ascending"), ("toxic", "ascending")])
    feature_lists = sample["present"].combine_chunks()
    labels = sample["toxic"].to_numpy()
    indices = feature_lists.flatten().to_numpy().astype(np.int64)
    offsets = feature_lists.offsets.to_numpy()
    return ToxicityModel(
        features,
        *fit_logistic(indices, offsets, labels, features.ratios, config.penalty),
    )


def toxicity_score(spark: SparkSession, text: Column, model: ToxicityModel) -> Column:
    """Return the probability that the whole text is toxic. Null or empty text is scored as having no features.

    The score depends only on the text and needs no shuffle, so it can be added to any DataFrame.
    """
    return map_texts(spark, text, model.probabilities, "double")


def _select_features(
    examples_df: DataFrame, config: TrainingConfig, stage: Stage
) -> NgramFeatures:
    partial_counts_df = map_partitions(
        examples_df.select("text", "toxic"),
        _count_buckets_by_label,
        "bucket int, clean int, toxic int",
    )
    counts_df = stage(
        partial_counts_df.groupBy("bucket").agg(
            F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
        )
    )
    total_clean, total_toxic = counts_df.agg(F.sum("clean"), F.sum("toxic")).first()
    if not (total_clean and total_toxic):
        return NgramFeatures(np.empty(0, np.int32), np.empty(0))

    clean = F.col("clean")
    toxic = F.col("toxic")
    toxic_rate = total_toxic / (total_toxic + total_clean)
    chi_squared = (toxic - toxic_rate * (toxic + clean)) ** 2 / (
        toxic_rate * (1 - toxic_rate) * (toxic + clean)
    )
    # Rescale the counts to balanced classes before smoothing, which shrinks a rare n-gram's log ratio towards 0.
    ratio = F.log(
        (toxic / (2 * toxic_rate) + config.smoothing)
        / (clean / (2 - 2 * toxic_rate) + config.smoothing)
    )
    selected_df = (
        counts_df.filter(chi_squared >= SIGNIFICANCE_THRESHOLD)
        .orderBy(chi_squared.desc(), "bucket")
        .limit(config.max_features)
    )
    return NgramFeatures(
        *map(
            np.asarray,
            selected_df.select("bucket", ratio).toArrow().sort_by("bucket").columns,
        )
    )


def _normalize_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return code points and offsets of the lowercased, space-padded texts, mapping control characters to spaces."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts.fill_null("")), "", " "
    )
    code_points = np.frombuffer(
        str(to_byte_buffers(padded)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    return np.maximum(code_points, ord(" ")), lengths_to_offsets(
        pc.utf8_length(padded).to_numpy()
    )


def _hash_ngrams(code_points: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """For each n-gram size, yield the hash bucket of the n-gram starting at each position."""
    hashes = np.zeros(len(code_points), np.uint32)
    for size in range(1, max(NGRAM_SIZES) + 1):
        shifted = code_points[size - 1 :]
        hashes[: len(shifted)] += shifted
        hashes *= 0x9E3779B1
        hashes ^= hashes >> 15
        if size in NGRAM_SIZES:
            buckets = hashes >> 32 - HASH_BITS
            buckets[np.maximum(offsets[1:, None] - np.arange(1, size), 0)] = (
                _SENTINEL_BUCKET
            )
            yield buckets


def _decode_distinct_keys(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate the packed keys and unpack each into a row index and a bucket or feature index."""
    merged = np.concatenate(keys)
    merged.sort()
    distinct = merged[differs_from_previous(merged)]
    return distinct >> HASH_BITS, distinct & _NUM_BUCKETS - 1


def _count_buckets_by_label(batches: Batches) -> Iterator[Columns]:
    """Yield each bucket's document frequency among the partition's clean and toxic texts."""
    counts = np.zeros((_NUM_BUCKETS, 2), np.int32)
    for batch in rebatch_by_size(batches, "text", 2**17):
        code_points, offsets = _normalize_code_points(batch["text"])
        rows = row_indices(np.diff(offsets)) << HASH_BITS
        rows, buckets = _decode_distinct_keys(
            [rows | buckets for buckets in _hash_ngrams(code_points, offsets)]
        )
        np.add.at(
            counts.reshape(-1),
            2 * buckets + batch["toxic"].to_numpy()[rows],
            np.int32(1),
        )
    seen_buckets = (
        counts[:_SENTINEL_BUCKET, 0] | counts[:_SENTINEL_BUCKET, 1]
    ).nonzero()[0]
    yield seen_buckets, counts[seen_buckets, 0], counts[seen_buckets, 1]


def _extract_features(batches: Batches, features: NgramFeatures) -> Iterator[Columns]:
    for batch in rebatch_by_size(batches, "text"):
        indices, offsets = features.present_in(batch["text"])
        yield batch["lot"], batch["toxic"], to_list_array(
            indices.astype(np.int32), offsets
        )
