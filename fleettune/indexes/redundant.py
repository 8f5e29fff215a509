"""Detection of redundant indexes, i.e. those covered by another index on the same table.

B covers A if A's key list equals or is a prefix of B's, and B stores every column of A. Identical indexes are
deduplicated into one *signature* (``shape_id``). Covering indexes with the same columns are found by an equi-join.
The rest are found by blocking: a signature is compared only with those that start with its keys, have more columns,
and contain its ``NARROWING_COLUMNS`` least frequent columns. No other pairs are generated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettune.indexes.catalog import (
    enforces_constraint,
    is_valid,
    key_list,
    key_prefixes,
)
from fleettune.operators.joins import hint_shuffle_join, skew_aware_join
from fleettune.sources.schemas import INDEX_KEY, TABLE_KEY
from fleettune.sources.scratch import materialize

NARROWING_COLUMNS = 3

_SIGNATURE_KEY = [*TABLE_KEY, "keys", "columns"]
_PREFIX_KEY = [*TABLE_KEY, "keys"]
_BLOCKING_KEY = [*_PREFIX_KEY, "trail"]


def redundant_indexes(indexes: DataFrame) -> DataFrame:
    """Return non-constraint secondary indexes covered by another index, with the lowest ``covered_by_index_id``.

    Among duplicate indexes the oldest is kept, unless one of them enforces a constraint. Dropping every returned
    index therefore never removes an access path.
    """
    btree_indexes = indexes.filter(
        is_valid() & F.col("index_type").isin("CLUSTERED", "NONCLUSTERED")
    )
    keyed_indexes = btree_indexes.withColumns(
        {"keys": key_list(), "columns": F.sort_array("index_columns.column_id")}
    )
    keyed_indexes = keyed_indexes.filter(F.size("keys") > 0)
    signatures = materialize(
        keyed_indexes.groupBy(*_SIGNATURE_KEY).agg(
            F.min("index_id").alias("shape_id"),
            F.min(F.when(enforces_constraint(), F.col("index_id"))).alias(
                "constraint_id"
            ),
        )
    )

    duplicate_of_id = F.when(
        F.col("shape_id") < F.col("index_id"), F.col("shape_id")
    ).otherwise(F.col("constraint_id"))
    droppable_indexes = keyed_indexes.filter(
        (F.col("index_type") == "NONCLUSTERED") & ~enforces_constraint()
    )
    coverage = signatures.join(
        hint_shuffle_join(find_min_covering_ids(signatures)),
        [*TABLE_KEY, "shape_id"],
        "left",
    )
    report = droppable_indexes.join(hint_shuffle_join(coverage), _SIGNATURE_KEY).select(
        *INDEX_KEY,
        "table_name",
        "index_name",
        "size_bytes",
        F.least(duplicate_of_id, "cover_id").alias("covered_by_index_id"),
    )
    return report.filter(F.col("covered_by_index_id").isNotNull())


def find_min_covering_ids(signatures: DataFrame) -> DataFrame:
    """For each covered signature, return the lowest ``shape_id`` that covers it as ``cover_id``.

    Each signature has ``keys`` and sorted, distinct ``columns``. Both the ``(keys, columns)`` pair and ``shape_id``
    must be unique within a table.
    """
    proper_prefixes = _explode_key_prefixes(signatures).filter(F.col("longer_keys"))
    same_column_covers = proper_prefixes.groupBy(
        *_PREFIX_KEY, F.col("offered").alias("columns")
    ).agg(F.min("cover_id").alias("cover_id"))
    superset_covers = generate_candidate_pairs(signatures).filter(
        F.size(F.array_except("columns", "offered")) == 0
    )
    covers = skew_aware_join(
        signatures, hint_shuffle_join(same_column_covers), _SIGNATURE_KEY
    ).unionByName(superset_covers, allowMissingColumns=True)
    return covers.groupBy(*TABLE_KEY, "shape_id").agg(
        F.min("cover_id").alias("cover_id")
    )


def generate_candidate_pairs(signatures: DataFrame) -> DataFrame:
    """Pair each signature with wider ones that start with its keys and contain its least frequent columns.

    Those columns, ordered by frequency, form the ``trail`` part of the blocking key. A candidate's ``trail`` is
    extended one column at a time and pruned at each step to the prefixes used by a narrower signature.
    """
    candidates = _explode_key_prefixes(signatures)
    column_frequencies = candidates.select(
        *_PREFIX_KEY,
        F.size("offered").alias("width"),
        F.explode("offered").alias("column_id"),
    )
    column_frequencies = column_frequencies.groupBy(*_PREFIX_KEY, "column_id").agg(
        F.count("*").alias("count"), F.max("width").alias("widest")
    )
    signature_columns = signatures.withColumn("column_id", F.explode("columns"))
    with_frequencies = skew_aware_join(
        signature_columns,
        hint_shuffle_join(column_frequencies),
        [*_PREFIX_KEY, "column_id"],
    )
    # Pad by repetition when a signature has fewer than NARROWING_COLUMNS columns.
    columns_by_frequency = F.flatten(
        F.array_repeat(
            F.sort_array(F.collect_list(F.struct("count", "column_id")))["column_id"],
            NARROWING_COLUMNS,
        )
    )
    probes = with_frequencies.groupBy(*_SIGNATURE_KEY, "shape_id").agg(
        F.slice(columns_by_frequency, 1, NARROWING_COLUMNS).alias("trail"),
        F.min("widest").alias("widest"),
    )
    probes = materialize(probes.filter(F.size("columns") < F.col("widest")))

    candidates = candidates.withColumn("trail", F.array().cast("array<bigint>"))
    for prefix_length in range(1, NARROWING_COLUMNS + 1):
        blocking_prefixes = probes.groupBy(
            *_PREFIX_KEY, F.slice("trail", 1, prefix_length).alias("trail")
        ).agg(F.min(F.size("columns")).alias("least"))
        extended_candidates = candidates.withColumn(
            "trail",
            F.explode(
                F.transform(
                    "offered", lambda column_id: F.array_append("trail", column_id)
                )
            ),
        )
        candidates = skew_aware_join(
            extended_candidates, hint_shuffle_join(blocking_prefixes), _BLOCKING_KEY
        )
        candidates = candidates.filter(F.size("offered") > F.col("least")).drop("least")
    return probes.join(hint_shuffle_join(candidates), _BLOCKING_KEY).filter(
        F.size("offered") > F.size("columns")
    )


def _explode_key_prefixes(signatures: DataFrame) -> DataFrame:
    """Explode each signature into one row per prefix of its key list."""
    return signatures.select(
        "*", F.explode(key_prefixes("keys")).alias("prefix")
    ).select(
        *TABLE_KEY,
        F.col("prefix").alias("keys"),
        (F.size("prefix") < F.size(signatures["keys"])).alias("longer_keys"),
        F.col("columns").alias("offered"),
        F.col("shape_id").alias("cover_id"),
    )
