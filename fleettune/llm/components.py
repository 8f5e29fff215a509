"""Distributed connected components, using union-find within tasks and pointer jumping across tasks."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettune.llm.tasks import prepare_workers
from fleettune.operators.joins import skew_aware_join
from fleettune.sources.scratch import Stage

EDGES_PER_TASK = 1_000_000


def connected_components(
    links: DataFrame, stage: Stage, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, where the root is the smallest node in its component.

    ``links`` is an edge list with two non-null id columns. Each task reduces its partition of the edges to star graphs.
    Each iteration then repoints every edge to its root's root and repartitions by node, until the stars are disjoint.
    This converges in a logarithmic number of iterations. A node has at most one edge from each task and edges are never
    partitioned by root, so a giant component does not cause skew.
    """
    prepare_workers(links.sparkSession)
    links = stage(links.toDF("node", "root"))
    num_tasks = max(1, math.ceil(links.count() / links_per_task))

    def build_stars(edges: DataFrame, *partition_cols: str) -> DataFrame:
        buckets = edges.withColumn(
            "share", F.pmod(F.xxhash64(*partition_cols), F.lit(num_tasks))
        ).groupBy("share")
        return stage(buckets.applyInArrow(_reduce_to_stars, "node bigint, root bigint"))

    stars = build_stars(links, "node", "root")
    while num_tasks > 1 and _has_overlapping_stars(stars):
        parents = stars.groupBy("node").agg(F.min("root")).toDF("root", "above")
        with_parents = skew_aware_join(stars, parents, ["root"], "left")
        stars = build_stars(
            with_parents.select("node", F.coalesce("above", "root").alias("root")),
            "node",
        )
    return stars


def union_pairs(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorized union-find on node pairs. ``parent`` and the result map each node to the smallest in its set."""
    parent = parent.copy()
    while True:
        left, right = parent[left], parent[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return parent
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := parent[parent], parent):
            parent = compressed


def _reduce_to_stars(links: pa.Table) -> pa.Table:
    nodes, node_indices = np.unique(
        np.stack([links["node"], links["root"]]), return_inverse=True
    )
    roots = nodes[union_pairs(np.arange(len(nodes)), *node_indices.reshape(2, -1))]
    return pa.table({"node": nodes, "root": roots}).filter(nodes != roots)


def _has_overlapping_stars(stars: DataFrame) -> bool:
    """Return whether any node has multiple roots, or is both a child and a root."""
    occurrences = stars.select("node").union(stars.select("root").distinct())
    return not occurrences.groupBy("node").count().filter(F.col("count") > 1).isEmpty()
