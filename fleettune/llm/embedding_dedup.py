"""Near-duplicate clustering of embeddings, using an IVF-PQ index for candidates and exact cosine for verification.

Each vector is stored in one inverted list as a product-quantised code, and probes its nearest lists as a query. A pair
is only evaluated in the higher-numbered of its two lists, so it is counted once. Lists are split into tiles of bounded
size, and each tile returns a neighbour count and a component root per vector instead of emitting pairs.

Identical vectors are deduplicated before indexing. A very large cluster of nearly identical vectors gets a dedicated
list around a *hub* (its centroid). Hub members are guaranteed to match each other, so they are not used as queries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettune.llm.arrays import (
    to_binary_array,
    to_byte_buffers,
    to_list_array,
    lengths_to_offsets,
)
from fleettune.llm.components import connected_components, union_pairs
from fleettune.llm.hubs import assign_to_hubs, find_hubs
from fleettune.llm.quantiser import (
    SUBSPACE_DIM,
    Quantiser,
    fit_quantiser,
    pad_or_truncate,
)
from fleettune.llm.tasks import Batches, Columns, map_partitions
from fleettune.llm.tiles import count_blocks, replicate_to_tiles
from fleettune.llm.workspace import workspace
from fleettune.operators.joins import join_aggregate
from fleettune.sources.scratch import Stage, materialize

# Batch size for encoding vectors and comparing queries.
_BLOCK_ROWS = 256
# Exceeds the rounding error of a single-precision squared distance.
_COSINE_TOLERANCE = 1e-4

_LINK_COUNT_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("point", "n_links", "vec_id", "root")]
)


@dataclass(frozen=True)
class SearchConfig:
    """Cosine similarity threshold and index settings for the near-duplicate search.

    The index is trained on a sample of at most ``sample_values`` vector elements, then populated with every vector. It
    probes enough lists to reach ``recall`` for pairs exactly at the threshold; recall is higher for closer pairs.
    ``list_size`` and ``hub_size`` (in vectors) and ``block_values`` (elements per tile side) control partitioning.
    """

    cosine: float = 0.95
    recall: float = 0.999
    sample_values: int = 2**22
    list_size: int = 1024
    hub_size: int = 4096
    block_values: int = 2**20

    def __post_init__(self):
        if not (0 < self.cosine <= 1 and 0 < self.recall <= 1):
            raise ValueError(
                f"The cosine and the recall must be above 0 and at most 1: {self}"
            )


def cluster_embeddings(
    embeddings: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Cluster rows of ``vec_id`` and ``embedding`` into connected components of near duplicates.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row. ``n_links`` is the number of
    other rows whose double-precision cosine similarity to it meets the threshold. ``component_id`` is the minimum id in
    the component, and that vector is marked ``kept``.

    Null, empty and zero vectors, and vectors with a null or non-finite element, match nothing. Vectors of different
    dimensions never match. A row with a null id matches nothing and is kept, with a null ``component_id``. Rows with
    the same id count as separate vectors but belong to one component. Other columns are ignored, and empty input gives
    empty output.
    """
    input_df = embeddings.select(F.col("vec_id").cast("bigint"), "embedding")
    is_valid = F.coalesce(
        F.col("vec_id").isNotNull() & _is_normalizable(F.col("embedding")), F.lit(False)
    )
    with workspace(embeddings.sparkSession) as save:
        vectors = input_df.filter(is_valid).withColumn(
            "digest", _hash_vector(F.col("embedding"))
        )
        points = vectors.groupBy("digest", "embedding").agg(
            F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")
        )
        points = save(points.withColumn("point", F.monotonically_increasing_id()))
        representatives = points.select(
            "digest", "point", "copies", F.col("vec_id").alias("first")
        )
        id_to_point = save(
            vectors.drop("embedding").join(representatives, "digest").drop("digest")
        )

        tile_counts = save(
            _count_links(
                points.drop("digest"), _fit_quantiser(points, config), config, save
            )
        )
        edges = (
            tile_counts.select("vec_id", "root")
            .union(id_to_point.select("vec_id", "first"))
            .filter("vec_id <> root")
        )
        components = connected_components(edges, save).toDF("vec_id", "root")
        point_counts = save(
            tile_counts.groupBy("point").agg(F.sum("n_links").alias("others"))
        )

        n_links = F.col("copies") - 1 + F.coalesce("others", F.lit(0))
        link_counts = id_to_point.join(point_counts, "point", "left").select(
            "vec_id", n_links.alias("n_links")
        )
        clustered = link_counts.union(
            input_df.filter(~is_valid).select("vec_id", F.lit(0))
        ).join(components, "vec_id", "left")
        component_id = F.coalesce("root", "vec_id").alias("component_id")
        return materialize(
            clustered.select(
                "vec_id", "n_links", component_id, F.col("root").isNull().alias("kept")
            )
        )


def _is_normalizable(vector: Column) -> Column:
    # Spark orders NaN above infinity, so the upper bound also rejects NaN.
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    return (
        (max_abs > 0)
        & (max_abs < math.inf)
        & (F.size(F.array_compact(vector)) == F.size(vector))
    )


def _hash_vector(vector: Column) -> Column:
    return F.concat_ws(
        " ", F.hex(F.xxhash64(vector)), F.hex(F.xxhash64(F.size(vector), vector))
    )


def _fit_quantiser(points: DataFrame, config: SearchConfig) -> Quantiser:
    """Fit a quantiser on a sample of the vectors that have the most common dimension."""
    dim_counts = points.groupBy(F.size("embedding").alias("width")).count()
    dim, count = dim_counts.orderBy(F.desc("count"), "width").first() or (1, 0)
    sample_size = max(1, config.sample_values // dim)
    sample_key = F.xxhash64("embedding")
    sampled_df = points.filter(
        (F.size("embedding") == dim)
        & (F.pmod(sample_key, F.lit(max(count, 1))) < sample_size)
    )
    vectors = (
        sampled_df.orderBy(sample_key)
        .limit(sample_size)
        .select("embedding")
        .toArrow()["embedding"]
        .combine_chunks()
    )
    sample = _l2_normalize(vectors) if len(vectors) else np.eye(1, dim)
    hubs = find_hubs(sample, config.hub_size / max(count, 1), config.cosine)
    non_hub_sample = sample[~assign_to_hubs(sample, hubs, config.cosine)[0].any(axis=1)]
    n_lists = max(
        1, math.ceil(count * len(non_hub_sample) / len(sample) / config.list_size)
    )
    training_vectors = pad_or_truncate(
        non_hub_sample if len(non_hub_sample) else sample,
        math.ceil(dim / SUBSPACE_DIM) * SUBSPACE_DIM,
    )
    return replace(
        fit_quantiser(training_vectors, n_lists, config.cosine, config.recall),
        hubs=hubs,
    )


def _count_links(
    points: DataFrame, quantiser: Quantiser, config: SearchConfig, save: Stage
) -> DataFrame:
    """Return the number of matching rows and a local component root for each matched point in each tile or hub."""
    quantiser_bc = points.sparkSession.sparkContext.broadcast(quantiser)
    schema = f"{points.schema.toDDL()}, home bigint, visits array<bigint>, code binary, error float"
    encoded = save(
        map_partitions(
            points,
            lambda batches: _quantise_batches(
                batches, quantiser_bc.value, config.cosine
            ),
            schema,
        )
    )
    assignments = encoded.withColumns(
        {"list": F.explode("visits"), "width": F.size("embedding")}
    ).drop("visits")

    is_query = F.col("home") >= 0
    is_member = F.col("list") == F.col("home")
    list_stats = assignments.groupBy("list", "width").agg(
        count_blocks(
            F.sum(F.when(is_query, F.col("width"))), config.block_values
        ).alias("left_blocks"),
        count_blocks(
            F.sum(F.when(is_member, F.col("width"))), config.block_values
        ).alias("right_blocks"),
        (F.bool_or(is_query) & F.bool_or(is_member)).alias("has_pairs"),
    )
    assignments = join_aggregate(
        assignments, list_stats.filter("has_pairs"), ["list", "width"]
    )
    tiles = replicate_to_tiles(
        assignments, "list", "point", is_query, is_member
    ).groupBy("list", "width", "left_block", "right_block")
    tile_counts = tiles.applyInArrow(
        lambda tile: _count_tile_links(tile, quantiser_bc.value, config.cosine),
        ", ".join(f"{name} bigint" for name in _LINK_COUNT_SCHEMA.names),
    )

    # One row per hub, so this is small enough to broadcast.
    hub_stats = (
        encoded.filter(~is_query)
        .groupBy("home")
        .agg(F.sum("copies").alias("members"), F.min("vec_id").alias("root"))
    )
    hub_counts = encoded.join(F.broadcast(hub_stats), "home").withColumn(
        "n_links", F.col("members") - F.col("copies")
    )
    return tile_counts.union(hub_counts.select(_LINK_COUNT_SCHEMA.names))


def _l2_normalize(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalise equal-length vectors in double precision. Pre-scaling by a power of two avoids overflow."""
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _quantise_batches(
    batches: Batches, quantiser: Quantiser, threshold: float
) -> Iterator[Columns]:
    for input_batch in batches:
        dims = pc.list_value_length(input_batch["embedding"])
        for dim in dims.unique():
            for batch in pa.table(input_batch.filter(pc.equal(dims, dim))).to_batches(
                _BLOCK_ROWS
            ):
                unit_vectors = _l2_normalize(batch["embedding"])
                primary_lists, assigned_lists = _assign_inverted_lists(
                    unit_vectors, quantiser, threshold
                )
                codes, errors = quantiser.encode(
                    quantiser.residuals(
                        pad_or_truncate(unit_vectors, quantiser.width), primary_lists
                    )
                )
                packed_codes = to_binary_array(
                    codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1]
                )
                yield *batch.columns, primary_lists, assigned_lists, packed_codes, errors


def _assign_inverted_lists(
    unit_vectors: np.ndarray, quantiser: Quantiser, threshold: float
) -> tuple[np.ndarray, pa.ListArray]:
    """Return each vector's primary inverted list and all the lists it is replicated to."""
    probed_lists = quantiser.nearest_lists(
        pad_or_truncate(unit_vectors, quantiser.width), quantiser.probes
    )
    is_hub_member, is_hub_candidate = assign_to_hubs(
        unit_vectors, quantiser.hubs, threshold
    )
    hub_lists = np.broadcast_to(
        -1 - np.arange(is_hub_member.shape[1]), is_hub_member.shape
    )
    primary_lists = probed_lists[:, 0].copy()
    in_hub = is_hub_member.any(axis=1)
    primary_lists[in_hub] = hub_lists[is_hub_member]
    is_assigned = np.hstack(
        [(probed_lists >= primary_lists[:, None]) & ~in_hub[:, None], is_hub_candidate]
    )
    return primary_lists, to_list_array(
        np.hstack([probed_lists, hub_lists])[is_assigned],
        lengths_to_offsets(is_assigned.sum(axis=1)),
    )


def _count_tile_links(
    tile: pa.Table, quantiser: Quantiser, threshold: float
) -> pa.Table:
    point_ids, vec_ids, copies, primary_lists, errors = map(
        np.asarray, tile.select(["point", "vec_id", "copies", "home", "error"])
    )
    unit_vectors = _l2_normalize(tile["embedding"].combine_chunks())
    list_id = tile["list"][0].as_py()
    all_queries, members = (
        tile[side].to_numpy().nonzero()[0] for side in ("is_left", "is_right")
    )
    codes = to_byte_buffers(tile["code"].combine_chunks())[0].reshape(len(tile), -1)[
        members
    ]
    # By the triangle inequality, every true match is within this bound of the member's code, so quantisation loses none.
    max_sq_distance = (
        math.sqrt(2 - 2 * threshold) + errors[members, None]
    ) ** 2 + _COSINE_TOLERANCE

    n_links, parent = np.zeros(len(tile), np.int64), np.arange(len(tile))
    for start in range(0, len(all_queries), _BLOCK_ROWS):
        queries = all_queries[start : start + _BLOCK_ROWS]
        residuals = quantiser.residuals(
            pad_or_truncate(unit_vectors[queries], quantiser.width), list_id
        )
        is_candidate = quantiser.squared_distances(residuals, codes) <= max_sq_distance
        is_candidate &= (primary_lists[queries] != list_id) | (
            point_ids[queries] < point_ids[members, None]
        )

        member_mask = is_candidate.any(axis=1)
        query_mask = is_candidate.any(axis=0)
        left = members[member_mask]
        right = queries[query_mask]
        is_match = is_candidate[member_mask][:, query_mask] & (
            unit_vectors[left] @ unit_vectors[right].T >= threshold
        )
        n_links[left] += is_match @ copies[right]
        n_links[right] += copies[left] @ is_match
        rows, columns = is_match.nonzero()
        parent = union_pairs(parent, left[rows], right[columns])
    return pa.table(
        [
            column[n_links > 0]
            for column in (point_ids, n_links, vec_ids, vec_ids[parent])
        ],
        schema=_LINK_COUNT_SCHEMA,
    )
