"""k-means (Lloyd's algorithm) initialized from existing cluster assignments.

MLlib's k-means chooses its own initial centroids. Starting from a reasonable assignment makes the clusters
deterministic and guarantees a result that is no worse than that assignment.
"""

import json
import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettune.functions.numeric import zero_if_null
from fleettune.sources.scratch import materialize

# The centroids are sent to every task, so their total number of coordinates is capped.
MAX_CENTROID_VALUES = 100_000

Centroids = dict[int, dict[str, float]]


def refine_clusters(points_df: DataFrame, tolerance: float = 1e-3) -> DataFrame:
    """Reassign points to their nearest centroid until no centroid moves by more than ``tolerance``.

    ``points_df`` must have ``features``, a non-empty map from name to value where missing features are 0, and an
    initial ``cluster_no``. The result has the final ``cluster_no`` and the ``distance`` to that cluster's centroid;
    no other centroid is closer by more than twice the tolerance. Each iteration runs one aggregation, and only the
    centroids are collected to the driver.
    """
    points_df = materialize(points_df)
    assigned_df, centroids = points_df, _compute_centroids(points_df)
    max_shift = math.inf if centroids else 0.0
    while max_shift > tolerance:
        assigned_df = points_df.withColumn("cluster_no", _nearest_centroid(centroids))
        new_centroids = _compute_centroids(assigned_df)
        max_shift = max(
            _centroid_shift(centroids[cluster], centroid)
            for cluster, centroid in new_centroids.items()
        )
        centroids = new_centroids
    return assigned_df.withColumn(
        "distance",
        _euclidean_distance(_centroids_to_column(centroids)[F.col("cluster_no")]),
    )


def _compute_centroids(assigned_df: DataFrame) -> Centroids:
    features_df = assigned_df.select(
        "cluster_no", F.posexplode("features").alias("position", "name", "value")
    )
    sums_df = features_df.groupBy("cluster_no", "name").agg(
        F.sum("value"), F.count_if(F.col("position") == 0)
    )
    sum_rows = sums_df.limit(MAX_CENTROID_VALUES + 1).collect()
    if len(sum_rows) > MAX_CENTROID_VALUES:
        raise ValueError(
            f"The centres would have more than {MAX_CENTROID_VALUES} coordinates"
        )

    totals = defaultdict(dict)
    sizes = defaultdict(int)
    for cluster, name, total, point_count in sum_rows:
        totals[cluster][name] = total
        sizes[cluster] += point_count
    return {
        cluster: {name: total / size for name, total in totals[cluster].items()}
        for cluster, size in sizes.items()
    }


def _centroid_shift(old: dict[str, float], new: dict[str, float]) -> float:
    return math.hypot(
        *[old.get(name, 0.0) - new.get(name, 0.0) for name in old.keys() | new.keys()]
    )


def _centroids_to_column(centroids: Centroids) -> Column:
    entries_json = json.dumps(
        [{"key": cluster, "value": centroid} for cluster, centroid in centroids.items()]
    )
    return F.map_from_entries(
        F.from_json(
            F.lit(entries_json), "array<struct<key: int, value: map<string, double>>>"
        )
    )


def _euclidean_distance(centroid: Column) -> Column:
    diffs = F.map_values(
        F.map_zip_with(
            "features",
            centroid,
            lambda _, x, mean: zero_if_null(x) - zero_if_null(mean),
        )
    )
    return F.sqrt(F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff))


def _nearest_centroid(centroids: Centroids) -> Column:
    def to_distance_struct(entry: Column) -> Column:
        return F.struct(
            _euclidean_distance(entry.value).alias("distance"),
            entry.key.alias("cluster_no"),
        )

    return F.array_min(
        F.transform(F.map_entries(_centroids_to_column(centroids)), to_distance_struct)
    ).cluster_no
