"""Joins that handle skewed and null join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettune.sources.scratch import materialize

# An aggregate is broadcast only if its JSON-serialized size is at most this many bytes.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
# Otherwise, the HOT_KEYS most frequent keys are each salted with SALT_VALUES values.
HOT_KEYS = 512
SALT_VALUES = 512


def join_aggregate(
    rows: DataFrame,
    agg_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Join rows to an aggregate that has one row per key; ``how`` is inner, left, left_semi or left_anti.

    By default, Spark shuffles all the rows before it finds that the aggregate is small, and it cannot split a skewed
    key when one side comes directly from an aggregation. The aggregate is therefore materialized and measured first:
    a small one is broadcast, and a large one is joined with the hot keys salted.
    """
    agg_df = materialize(agg_df)
    size_bytes = (
        agg_df.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    if size_bytes <= broadcast_limit:
        return rows.join(F.broadcast(agg_df), list(on), how)
    return _salted_join(rows, agg_df, list(on), how)


def skew_aware_join(
    rows: DataFrame, agg_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a similarly large DataFrame produced directly by an aggregation or window on the join key.

    Adaptive query execution (AQE) splits a skewed key only if both sides were shuffled for the join itself. Adding
    the key's hash to the join keys forces that shuffle.
    """
    left_df, right_df = (df.withColumn("_hash", F.hash(*on)) for df in (rows, agg_df))
    return left_df.join(right_df, [*on, "_hash"], how).drop("_hash")


def hint_shuffle_join(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join to prevent a broadcast. Apply to one side when both sides grow with the input.

    Spark estimates size from compressed files and counts an array as one element, so it greatly underestimates
    catalogs with column lists. A sort-merge join can spill, and AQE still splits its skewed keys.
    """
    return rows.hint("merge")


def filter_to_group_max(rows: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Keep the rows with their group's maximum value of ``column``, such as each server's latest snapshot."""
    max_df = rows.groupBy(*by).agg(F.max(column).alias(column))
    return join_aggregate(rows, max_df, [*by, column], "left_semi").select(
        *rows.columns
    )


def null_safe_semi_join(rows: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Keep the rows that match a row of ``lookup_df`` on all of its columns, using null-safe equality."""
    keys_df = lookup_df.distinct().toDF(
        *[f"_wanted_{name}" for name in lookup_df.columns]
    )
    return rows.join(
        keys_df,
        [
            F.col(name).eqNullSafe(F.col(f"_wanted_{name}"))
            for name in lookup_df.columns
        ],
        "left_semi",
    )


def not_in(rows: DataFrame, other_df: DataFrame, column: str) -> DataFrame:
    """Apply SQL's ``column NOT IN (SELECT column FROM other_df)``, with three-valued logic.

    Any null in ``other_df`` makes the result empty, and a row with a null value is kept only if ``other_df`` is
    empty. Spark's built-in ``NOT IN`` always broadcasts the subquery; this version shuffles it and sends only a
    single flag to every task.
    """
    values_df = other_df.select(column).distinct()
    has_null = values_df.agg(F.bool_or(F.col(column).isNull())).scalar()
    passes_null_check = F.when(F.col(column).isNull(), has_null.isNull()).otherwise(
        ~has_null.eqNullSafe(True)
    )
    return (
        rows.filter(passes_null_check)
        .join(values_df, column, "left_anti")
        .select(*rows.columns)
    )


def _salted_join(
    rows: DataFrame, agg_df: DataFrame, on: list[str], how: str
) -> DataFrame:
    top_keys_df = (
        rows.groupBy(*on)
        .agg(F.count("*").alias("_hot"))
        .orderBy(F.desc("_hot"))
        .limit(HOT_KEYS)
    )
    hot_keys_df = F.broadcast(materialize(top_keys_df))
    num_salts = F.when(F.col("_hot").isNull(), 1).otherwise(SALT_VALUES)
    # The salt is a deterministic function of the row, so a retried task sends it to the same partition.
    salted_df = rows.join(hot_keys_df, on, "left").withColumn(
        "_salt", F.pmod(F.hash(*rows.columns), num_salts)
    )
    exploded_df = agg_df.join(hot_keys_df, on, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_hot")
        .join(exploded_df.drop("_hot"), [*on, "_salt"], how)
        .drop("_salt")
    )
