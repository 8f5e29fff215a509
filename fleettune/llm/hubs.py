"""Detection of hubs: the centroids of very large, dense clusters of unit vectors.

Any two vectors within half the threshold angle of a hub are guaranteed to match, so hub members need no pairwise
comparison. A vector more than 1.5 times the threshold angle from the hub cannot match any member. Only vectors between
these two bounds have to be compared with the members.
"""

import math

import numpy as np

MAX_HUBS = 64

# Number of sample vectors tried as candidate centroids, and number of sample vectors they are compared against.
_TRIED, _COMPARED = 1024, 8192
_MIN_SUPPORT = 16
# Exceeds the rounding error of a computed angle.
_ANGLE_TOLERANCE = 1e-6


def find_hubs(sample: np.ndarray, min_fraction: float, threshold: float) -> np.ndarray:
    """Find centroids that each cover at least ``min_fraction`` of the sample. Members of different hubs never match."""
    sample, threshold_angle, hubs = sample[:_COMPARED], math.acos(threshold), sample[:0]
    is_match = sample[:_TRIED] @ sample.T >= threshold
    min_members = max(_MIN_SUPPORT, min_fraction * len(sample))
    for candidate in (is_match.sum(axis=1) >= min_members).nonzero()[0]:
        centroid = sample[is_match[candidate]].mean(axis=0, keepdims=True)
        centroid /= np.linalg.norm(centroid)
        is_separated = (
            _pairwise_angles(hubs, centroid) > 2 * threshold_angle + _ANGLE_TOLERANCE
        ).all()
        if (
            is_separated
            and len(hubs) < MAX_HUBS
            and assign_to_hubs(sample, centroid, threshold)[0].sum() >= min_members
        ):
            hubs = np.vstack([hubs, centroid])
    return hubs


def assign_to_hubs(
    vectors: np.ndarray, hubs: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return two (vector, hub) masks: whether the vector is a hub member, and whether it could match a member."""
    angles = _pairwise_angles(
        vectors, hubs if hubs.shape[1] == vectors.shape[1] else vectors[:0]
    )
    return angles < math.acos(
        threshold
    ) / 2 - _ANGLE_TOLERANCE, angles <= 1.5 * math.acos(threshold)


def _pairwise_angles(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(left @ right.T, -1, 1))
