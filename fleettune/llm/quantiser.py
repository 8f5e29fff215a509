"""Inverted file index with product-quantised residuals (IVF-PQ; Jégou et al., 2011) for unit vectors.

The coarse quantiser is an inverted multi-index over the two halves of a vector (Babenko and Lempitsky, 2012). A
thousand centroids per half yield a million inverted lists, so a small sample can train an index for a billion vectors.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

SUBSPACE_DIM = 8
CODEBOOK_SIZE = 256
KMEANS_ITERATIONS = 8
# Number of synthetic pairs used to calibrate the probe count.
CALIBRATION_PAIRS = 4096


@dataclass(frozen=True)
class Quantiser:
    """Coarse centroids for each vector half, codebooks for each residual subspace, and the number of lists to probe.

    Each row of ``hubs`` is the centroid of an extra inverted list. These lists have ids -1, -2, ... and are never
    probed.
    """

    centres: np.ndarray
    hubs: np.ndarray
    codewords: np.ndarray
    probes: int

    @property
    def width(self) -> int:
        """The number of indexed dimensions."""
        return 2 * self.centres.shape[2]

    def nearest_lists(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return the ids of the ``k`` nearest inverted lists for each vector, nearest first."""
        num_centroids = self.centres.shape[1]
        distances = _compute_codeword_distances(vectors, self.centres)
        order = np.argsort(distances, axis=1, kind="stable")[:, :k]
        (first_ids, second_ids), (first_distances, second_distances) = (
            order,
            np.take_along_axis(distances, order, axis=1),
        )
        # Prune by rank: the list whose halves rank i-th and j-th has at least i * j - 1 closer lists.
        ranks = np.arange(1, len(first_ids) + 1)
        i, j = (np.outer(ranks, ranks) <= k).nonzero()
        nearest = np.argsort(
            first_distances[i] + second_distances[j], axis=0, kind="stable"
        )[:k]
        return np.take_along_axis(
            first_ids[i] * num_centroids + second_ids[j], nearest, axis=0
        ).T

    def residuals(self, vectors: np.ndarray, lists: np.ndarray | int) -> np.ndarray:
        """Subtract the centroids of the given inverted lists from the vectors."""
        lists = np.atleast_1d(lists)
        first_ids, second_ids = np.divmod(np.maximum(lists, 0), self.centres.shape[1])
        centroids = np.hstack([self.centres[0, first_ids], self.centres[1, second_ids]])
        centroids[lists < 0] = pad_or_truncate(self.hubs, self.width)[
            -1 - lists[lists < 0]
        ]
        return vectors - centroids

    def encode(self, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each residual's PQ code (one byte per subspace) and its L2 reconstruction error."""
        subspaces = zip(
            _split_into_subspaces(residuals, len(self.codewords)), self.codewords
        )
        codes = np.column_stack(
            [
                _find_nearest_centroids(subvectors, codebook)
                for subvectors, codebook in subspaces
            ]
        )
        decoded = self.codewords[np.arange(len(self.codewords)), codes].reshape(
            residuals.shape
        )
        return codes.astype(np.uint8), np.linalg.norm(residuals - decoded, axis=1)

    def squared_distances(self, residuals: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Compute squared distances from PQ codes (rows) to exact residuals (columns) using lookup tables."""
        lookup_tables = _compute_codeword_distances(residuals, self.codewords)
        distances = np.zeros((len(codes), len(residuals)), np.float32)
        for table, code in zip(lookup_tables, codes.T):
            distances += table[code]
        return distances


def fit_quantiser(
    sample: np.ndarray, lists: int, cosine: float, recall: float
) -> Quantiser:
    """Fit about ``lists`` inverted lists, with the fewest probes that reach ``recall`` at similarity ``cosine``."""
    rng = np.random.default_rng(0)
    num_centroids = min(math.ceil(math.sqrt(lists)), math.ceil(len(sample) / 8))
    coarse = Quantiser(
        _train_codebooks(sample, 2, num_centroids, rng),
        hubs=sample[:0],
        codewords=np.empty(0),
        probes=1,
    )
    residuals = coarse.residuals(sample, coarse.nearest_lists(sample, 1)[:, 0])
    codebooks = _train_codebooks(
        residuals[: 32 * CODEBOOK_SIZE],
        sample.shape[1] // SUBSPACE_DIM,
        CODEBOOK_SIZE,
        rng,
    )
    return replace(
        coarse,
        codewords=codebooks,
        probes=_estimate_num_probes(coarse, sample, cosine, recall, rng),
    )


def pad_or_truncate(unit_vectors: np.ndarray, width: int) -> np.ndarray:
    """Zero-pad or truncate the vectors to the index width. Neither operation increases pairwise distances."""
    return np.pad(
        unit_vectors[:, :width], [(0, 0), (0, max(0, width - unit_vectors.shape[1]))]
    ).astype(np.float32)


def _estimate_num_probes(
    coarse: Quantiser, sample: np.ndarray, cosine: float, recall: float, rng
) -> int:
    """Estimate the number of probes needed to reach ``recall`` on synthetic pairs.

    Each pair is a sample vector and a copy perturbed to exactly the ``cosine`` threshold, in a direction that follows
    the sample's variation.
    """
    queries, left, right = sample[
        rng.integers(len(sample), size=(3, CALIBRATION_PAIRS))
    ]
    noise = left - right + rng.normal(scale=1e-6, size=queries.shape).astype(np.float32)
    noise -= queries * np.sum(noise * queries, axis=1, keepdims=True)
    noise *= math.sqrt(1 - cosine**2) / np.linalg.norm(noise, axis=1, keepdims=True)
    target_lists = coarse.nearest_lists(cosine * queries + noise, 1)
    lists = coarse.centres.shape[1] ** 2
    probes = 1
    while probes < lists:
        probes = min(2 * probes, lists)
        recall_at_k = np.cumsum(
            np.mean(coarse.nearest_lists(queries, probes) == target_lists, axis=0)
        )
        if recall_at_k[-1] >= recall:
            return int(np.searchsorted(recall_at_k, recall)) + 1
    return lists


def _train_codebooks(
    vectors: np.ndarray, num_subspaces: int, codebook_size: int, rng
) -> np.ndarray:
    """Train one k-means codebook per equal-width subspace."""
    codebooks = []
    for points in _split_into_subspaces(vectors, num_subspaces):
        centroids = rng.permutation(points)[:codebook_size]
        for _ in range(KMEANS_ITERATIONS):
            assignments = _find_nearest_centroids(points, centroids)
            counts = np.bincount(assignments, minlength=len(centroids))[:, None]
            sums = np.column_stack(
                [
                    np.bincount(assignments, column, len(centroids))
                    for column in points.T
                ]
            )
            centroids = np.where(
                counts, sums / np.maximum(counts, 1), centroids
            ).astype(np.float32)
        codebooks.append(centroids)
    return np.stack(codebooks)


def _split_into_subspaces(vectors: np.ndarray, num_subspaces: int) -> np.ndarray:
    return np.ascontiguousarray(
        vectors.reshape(len(vectors), num_subspaces, -1).swapaxes(0, 1)
    )


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(points @ centroids.T - np.sum(centroids**2, axis=1) / 2, axis=1)


def _compute_codeword_distances(
    vectors: np.ndarray, codebooks: np.ndarray
) -> np.ndarray:
    """Return squared distances with shape (subspaces, codewords, vectors)."""
    subvectors = _split_into_subspaces(vectors, len(codebooks))
    distances = -2 * codebooks @ subvectors.swapaxes(1, 2)
    distances += np.sum(codebooks**2, axis=2)[:, :, None]
    distances += np.sum(subvectors**2, axis=2)[:, None, :]
    return distances
