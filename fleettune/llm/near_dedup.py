"""Near-duplicate document clustering with SuperMinHash signatures, LSH banding, exact verification and union-find.

Documents whose signatures agree in a band share a *bucket*. The pairs within a bucket are never materialised. Buckets
with the same leader group are merged into a *cell*, and each member's text is shuffled to that cell once. Within a
cell, selected members (the *probes*) are compared with every document that shares a bucket with them and is not yet in
their group. In most cells every member is a probe.

A skewed cell is split into tiles, and only a few hundred of its members are sampled as probes. This merges a million
copies of one page in about a million comparisons. The other members are then re-bucketed by their rarest shingles
(prefix filtering), which separates pages that only share a template. The remainder is processed iteratively, with many
more probes each iteration, until no bucket contains an uncompared pair of documents from different groups. No step
skips a candidate pair that could change the clustering.
"""

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettune.llm.arrays import (
    differs_from_previous,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    is_duplicated,
    row_sums,
    find_runs,
)
from fleettune.llm.components import connected_components, union_pairs
from fleettune.llm.superminhash import (
    compute_band_keys,
    compute_shingle_sets,
    compute_signatures,
)
from fleettune.llm.tasks import Batches, Columns, map_partitions, rebatch_by_size
from fleettune.llm.tiles import count_blocks, replicate_to_tiles
from fleettune.llm.workspace import workspace
from fleettune.operators.joins import join_aggregate, skew_aware_join
from fleettune.operators.ranking import first_per_group
from fleettune.sources.scratch import Stage, materialize

PROBE_GROWTH = 16

_SKETCH_SCHEMA = (
    "doc_id bigint, n_shingles bigint, digest binary, buckets array<bigint>"
)
_MEMBERSHIP_COLUMNS = ["doc_id", "root", "bands", "is_left", "is_right"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Two documents are near duplicates if their sets of ``words``-word shingles have a Jaccard similarity of at least
    ``percent``. With 32 bands of 5 values, the false negative rate for a pair at exactly 80% is about three in a
    million. ``probes`` (per cell, in the first iteration) and ``block_shingles`` (per tile side) only affect
    performance.
    """

    words: int = 5
    percent: int = 80
    bands: int = 32
    band_size: int = 5
    probes: int = 256
    block_shingles: int = 250_000

    def __post_init__(self):
        if not (
            self.words >= 1
            and 0 < self.percent <= 100
            and 1 <= self.bands <= 64
            and self.probes >= 1
        ):
            raise ValueError(
                f"Need at least one word and probe, a percentage above 0, and 1 to 64 bands: {self}"
            )


def find_near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster rows of ``doc_id`` and ``text`` into connected components of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row. Text is split on ASCII
    whitespace, and only A to Z are lowercased. ``component_id`` is the minimum id in the component, and that document
    is marked ``kept``.

    Null, empty and whitespace-only texts match nothing. A row with a null id matches nothing and is kept, with a null
    ``component_id``. Rows with the same id each produce an output row, but are treated as one document that can match
    through any of their texts. Other columns are ignored, and empty input gives empty output.
    """
    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    with workspace(documents.sparkSession) as save:
        sketches = save(
            map_partitions(
                texts, partial(_compute_sketches, similarity=similarity), _SKETCH_SCHEMA
            )
        )
        shingle_counts = sketches.select("doc_id", "n_shingles")
        has_id = F.col("doc_id").isNotNull()
        components = _cluster_documents(
            sketches.filter(has_id & (F.col("n_shingles") > 0)), texts, similarity, save
        )
        clustered = (
            shingle_counts.filter(has_id)
            .join(components, "doc_id", "left")
            .unionByName(shingle_counts.filter(~has_id), True)
        )
        component_id = F.coalesce("root", "doc_id").alias("component_id")
        return materialize(
            clustered.select(
                "doc_id",
                "n_shingles",
                component_id,
                F.col("root").isNull().alias("kept"),
            )
        )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group, preserving all columns.

    Rows with the same id are deduplicated, using the text hash as the tiebreaker. All rows with a null id are kept.
    """
    duplicate_ids = (
        find_near_duplicate_groups(documents, similarity)
        .filter(~F.col("kept"))
        .select("doc_id")
    )
    keyed_rows = documents.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", F.struct("*").alias("row")
    )
    unique_rows = first_per_group(
        keyed_rows, ["doc_id"], [F.desc(F.xxhash64("row.text"))]
    )
    deduplicated = unique_rows.join(duplicate_ids, "doc_id", "left_anti").select(
        "row.*"
    )
    return deduplicated.union(documents.filter(F.col("doc_id").isNull()))


def _cluster_documents(
    sketches: DataFrame, texts: DataFrame, similarity: SimilarityConfig, save: Stage
) -> DataFrame:
    """Return ``(doc_id, root)`` for every document that is not the root (minimum id) of its group."""
    # Deduplicate identical shingle sets so that only one representative of each is compared.
    representatives = save(first_per_group(sketches, ["digest"], ["doc_id"]))
    exact_matches = sketches.select("digest", "doc_id").join(
        representatives.selectExpr("digest", "doc_id AS root"), "digest"
    )
    components = exact_matches.filter(F.col("doc_id") != F.col("root")).select(
        "doc_id", "root"
    )

    all_bands_mask = F.lit(-1).cast("bigint")
    pending = representatives.withColumns(
        {
            "n_shared": F.col("n_shingles"),
            "root": F.col("doc_id"),
            "bands": all_bands_mask,
        }
    )
    memberships = save(_seats(pending, _find_min_doc_per_bucket, similarity.percent))
    texts = save(
        join_aggregate(
            texts, memberships.select("doc_id").distinct(), ["doc_id"], "left_semi"
        ).distinct()
    )
    for iteration in itertools.count():
        cells = save(
            _plan_cell_blocks(
                memberships,
                similarity.probes * PROBE_GROWTH**iteration,
                similarity.block_shingles,
            )
        )
        is_probe = _is_outside_leader_group() & (
            F.pmod(F.xxhash64("doc_id", F.lit(iteration)), "one_in") == 0
        )
        memberships = memberships.join(cells, "cell").withColumn("is_probe", is_probe)
        edges = components.union(
            _verify_candidate_pairs(memberships, texts, similarity)
        )
        components = connected_components(edges, save).toDF("doc_id", "root")
        if cells.filter("one_in > 1").isEmpty():
            return components

        unprobed = memberships.filter("one_in > 1 AND NOT is_probe")
        if iteration == 0:
            texts = save(texts.join(unprobed, "doc_id", "left_semi"))
            pending = _bucket_by_prefix_filter(texts, similarity, save).withColumn(
                "bands", all_bands_mask
            )
        else:
            remaining_bands = unprobed.groupBy("doc_id").agg(
                F.bit_or("bands").alias("bands")
            )
            pending = pending.drop("root", "bands").join(remaining_bands, "doc_id")
        pending = save(
            pending.join(components, "doc_id", "left").withColumn(
                "root", F.coalesce("root", "doc_id")
            )
        )
        memberships = save(
            _seats(pending, _find_largest_group_per_bucket, similarity.percent)
        )


def _seats(
    pending: DataFrame, leaders_of: Callable[[DataFrame], DataFrame], percent: int
) -> DataFrame:
    """Assign documents to cells, returning one row per document and cell with a bitmask of the matching bands.

    A bucket's leader is its largest group, whose root is used as the cell id. Buckets with a single group are skipped.
    A document also skips a bucket if it has too few shared shingles to match even the bucket's smallest member.
    """
    band_bit = F.expr("shiftleft(1L, int(pmod(bucket, 64)))")
    members = pending.withColumn("bucket", F.explode("buckets")).filter(
        band_bit.bitwiseAND(F.col("bands")) != 0
    )
    is_candidate = _meets_jaccard_threshold(
        F.col("n_shared"), F.col("n_shingles") + F.col("smallest"), percent
    )
    grouped = (
        skew_aware_join(members, leaders_of(members), ["bucket"])
        .filter(is_candidate)
        .groupBy("cell", "doc_id", "root")
    )
    return grouped.agg(
        F.bit_or(band_bit).alias("bands"), F.max("n_shingles").alias("n_shingles")
    )


def _find_largest_group_per_bucket(members: DataFrame) -> DataFrame:
    group_stats = members.groupBy("bucket", "root").agg(
        F.count("*").alias("count"), F.min("n_shingles").alias("smallest")
    )
    leader = F.min(F.struct(-F.col("count"), "root"))["root"].alias("cell")
    buckets = group_stats.groupBy("bucket").agg(
        leader, F.min("smallest").alias("smallest"), F.count("*").alias("groups")
    )
    return buckets.filter("groups > 1")


def _find_min_doc_per_bucket(members: DataFrame) -> DataFrame:
    """Find bucket leaders while all groups are singletons. Uses one narrow aggregation, as it scans the full corpus."""
    buckets = members.groupBy("bucket").agg(
        F.min("root").alias("cell"), F.max("root").alias("last")
    )
    return buckets.filter("cell < last").withColumn("smallest", F.lit(1))


def _meets_jaccard_threshold(intersection_size, total_size, percent: int):
    """Check the Jaccard threshold, given two sets' intersection size and summed sizes as columns or NumPy arrays."""
    return 100 * intersection_size >= percent * (total_size - intersection_size)


def _is_outside_leader_group() -> Column:
    return F.col("root") != F.col("cell")


def _plan_cell_blocks(
    memberships: DataFrame, probes: int, block_shingles: int
) -> DataFrame:
    """Compute each cell's block counts and its probe sampling interval (``one_in``) outside the leader group."""
    sampling_interval = count_blocks(F.count_if(_is_outside_leader_group()), probes)
    probe_shingles = (
        F.sum(F.when(_is_outside_leader_group(), F.col("n_shingles")))
        / sampling_interval
    )
    return memberships.groupBy("cell").agg(
        sampling_interval.alias("one_in"),
        count_blocks(probe_shingles, block_shingles).alias("left_blocks"),
        count_blocks(F.sum("n_shingles"), block_shingles).alias("right_blocks"),
    )


def _bucket_by_prefix_filter(
    texts: DataFrame, similarity: SimilarityConfig, save: Stage
) -> DataFrame:
    """Return candidate documents with their rarest shingles as ``buckets``, so every matching pair shares a bucket.

    Each shingle set is sorted by ascending document frequency. A matching pair can differ in at most a fixed fraction
    of either set, so its rarest common shingle is at most one position past that fraction in both. Shingles that occur
    only once sort first and form no bucket. The rest are counted in ``n_shared``, an upper bound on any intersection.
    """
    schema = "doc_id bigint, variant bigint, n_shingles bigint, shingles array<bigint>"
    variants = texts.withColumn("variant", F.xxhash64("text"))
    shingle_sets = save(
        map_partitions(
            variants, partial(_compute_shingle_batches, words=similarity.words), schema
        )
    )
    shingles = shingle_sets.withColumn("shingle", F.explode("shingles")).drop(
        "shingles"
    )
    shared_shingles = skew_aware_join(
        shingles, shingles.groupBy("shingle").count().filter("count > 1"), ["shingle"]
    )

    n_shingles = F.col("n_shingles")
    n_shared = F.count("*")
    slack = n_shared - F.ceil(n_shingles * similarity.percent / 100)
    by_frequency = F.sort_array(F.collect_list(F.struct("count", "shingle")))["shingle"]
    prefixes = shared_shingles.groupBy("doc_id", "variant", n_shingles).agg(
        n_shared.alias("n_shared"),
        F.when(slack >= 0, F.slice(by_frequency, 1, slack + 1)).alias("buckets"),
    )
    return prefixes.dropna().drop("variant")


def _verify_candidate_pairs(
    memberships: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    tiled = replicate_to_tiles(
        memberships.join(texts, "doc_id"),
        "cell",
        "doc_id",
        on_left=F.col("is_probe"),
        on_right=F.lit(True),
    )
    tiled = tiled.select("tile", *_MEMBERSHIP_COLUMNS, "text")
    find_edges = partial(_find_edges_in_tiles, similarity=similarity)
    return map_partitions(
        tiled.repartition("tile").sortWithinPartitions("tile", "doc_id"),
        find_edges,
        "a bigint, b bigint",
    )


def _compute_shingle_batches(batches: Batches, words: int) -> Iterator[Columns]:
    for batch in rebatch_by_size(batches, "text"):
        shingles, offsets = compute_shingle_sets(batch["text"], words)
        yield batch["doc_id"], batch["variant"], np.diff(offsets), to_list_array(
            shingles.view(np.int64), offsets
        )


def _compute_sketches(
    batches: Batches, similarity: SimilarityConfig
) -> Iterator[Columns]:
    for batch in rebatch_by_size(batches, "text"):
        shingles, offsets = compute_shingle_sets(batch["text"], similarity.words)
        digests = [
            xxhash.xxh3_128_digest(shingle_set)
            for shingle_set in np.split(shingles, offsets[1:-1])
        ]
        band_keys = compute_band_keys(
            compute_signatures(
                shingles, offsets, similarity.bands * similarity.band_size
            ),
            similarity.bands,
        )
        buckets = to_list_array(
            band_keys.view(np.int64).ravel(),
            np.arange(len(band_keys) + 1) * similarity.bands,
        )
        yield batch["doc_id"], np.diff(offsets), digests, buckets


def _find_edges_in_tiles(
    batches: Batches, similarity: SimilarityConfig
) -> Iterator[Columns]:
    """Compare each tile's probes with the documents in their buckets, and yield only edges that merge two groups."""
    for batch in rebatch_by_size(batches, "text", group="tile"):
        shingles, offsets = compute_shingle_sets(batch["text"], similarity.words)
        doc_ids, roots, bands, is_probe, is_member = map(
            np.asarray, batch.select(_MEMBERSHIP_COLUMNS).columns
        )
        sizes = np.diff(offsets)
        root_rows = np.arange(len(batch))
        tile_ids = batch["tile"].to_numpy().view(np.uint64)
        # The number of a set's shingles that occur elsewhere in the tile is an upper bound on any intersection.
        n_shared = row_sums(is_duplicated(shingles ^ tile_ids.repeat(sizes)), offsets)
        for start, count in zip(*find_runs(differs_from_previous(tile_ids))):
            tile = slice(start, start + count)
            _, first_index, group_index = np.unique(
                roots[tile], return_index=True, return_inverse=True
            )
            parent = first_index[group_index]
            is_probed = np.zeros(count, bool)
            for probe in is_probe[tile].nonzero()[0]:
                row = start + probe
                max_overlap = np.minimum(n_shared[tile], n_shared[row])
                can_meet_threshold = _meets_jaccard_threshold(
                    max_overlap, sizes[tile] + sizes[row], similarity.percent
                )
                is_candidate = (bands[tile] & bands[row] != 0) & can_meet_threshold
                needs_comparison = (
                    is_member[tile]
                    & (parent != parent[probe])
                    & ~(is_probed & is_member[row])
                )
                is_probed[probe] = True
                if sizes[row] and len(
                    candidates := (is_candidate & needs_comparison).nonzero()[0]
                ):
                    matches = candidates[
                        _check_exact_similarity(
                            shingles,
                            offsets,
                            row,
                            start + candidates,
                            similarity.percent,
                        )
                    ]
                    parent = union_pairs(parent, matches, np.full_like(matches, probe))
            root_rows[tile] = start + parent
        is_merged = roots != roots[root_rows]
        yield doc_ids[is_merged], doc_ids[root_rows[is_merged]]


def _check_exact_similarity(
    shingles: np.ndarray,
    offsets: np.ndarray,
    row: int,
    candidates: np.ndarray,
    percent: int,
) -> np.ndarray:
    """Return a mask of the candidates whose exact Jaccard similarity to ``row`` meets the threshold."""
    row_shingles = shingles[offsets[row] : offsets[row + 1]]
    sizes = offsets[candidates + 1] - offsets[candidates]
    candidate_shingles = shingles[concat_ranges(offsets[candidates], sizes)]
    overlap = row_sums(
        row_shingles.take(
            np.searchsorted(row_shingles, candidate_shingles), mode="clip"
        )
        == candidate_shingles,
        lengths_to_offsets(sizes),
    )
    return _meets_jaccard_threshold(overlap, len(row_shingles) + sizes, percent)
