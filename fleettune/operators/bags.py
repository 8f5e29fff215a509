"""Bag (multiset) operations on DataFrames: row order is ignored, duplicates count, and equality is null-safe."""

from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from fleettune.functions import ColumnOrName
from fleettune.functions.numeric import decimal_sum

_CHECKSUM_SEEDS = (1, 2)
# By default, to_json truncates timestamps to milliseconds.
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def bag_counts(
    before_df: DataFrame, after_df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Count how often each distinct row over ``columns`` (default: the shared columns) occurs on each side.

    Each side is scanned once, and duplicates are aggregated map-side before a single shuffle.
    """
    columns = list(columns or _shared_columns(before_df, after_df))

    def tag_side(df: DataFrame, is_before: bool) -> DataFrame:
        return df.select(*columns, F.lit(is_before).alias("_is_before"))

    combined_df = tag_side(before_df, True).unionByName(tag_side(after_df, False))
    return combined_df.groupBy(*columns).agg(
        F.count_if("_is_before").alias("before_count"),
        F.count_if(~F.col("_is_before")).alias("after_count"),
    )


def bag_difference(
    before_df: DataFrame, after_df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the ``bag_counts`` rows whose counts differ, with the ``side`` that has more. Empty for equal bags."""
    return filter_count_mismatches(bag_counts(before_df, after_df, columns))


def rows_changed(before_df: DataFrame, after_df: DataFrame) -> int:
    """Count the rows on either side that have no match on the other, including duplicates."""
    count_diff = F.abs(F.col("before_count") - F.col("after_count"))
    return bag_counts(before_df, after_df).agg(F.sum(count_diff)).first()[0] or 0


def checksums_match(before_df: DataFrame, after_df: DataFrame) -> bool:
    """Return whether both sides have the same row count and the same sums of two 64-bit row hashes.

    The checksum covers every value in the shared columns, but each task emits only three numbers. A false positive
    requires both sums to collide.
    """
    columns = _shared_columns(before_df, after_df)

    def compute_checksum(df: DataFrame) -> DataFrame:
        # xxhash64 ignores nulls and the boundaries of nested values, so encode both explicitly.
        inputs = []
        for name in columns:
            is_nested = isinstance(
                df.schema[name].dataType, ArrayType | MapType | StructType
            )
            inputs += [
                F.isnull(name),
                (
                    F.to_json(name, _MICROSECOND_TIMESTAMP_OPTIONS)
                    if is_nested
                    else F.col(name)
                ),
            ]
        return df.agg(
            F.count("*"),
            *[
                decimal_sum(F.xxhash64(F.lit(seed), *inputs))
                for seed in _CHECKSUM_SEEDS
            ],
        )

    before_checksum, after_checksum = (
        compute_checksum(before_df).union(compute_checksum(after_df)).collect()
    )
    return before_checksum == after_checksum


def filter_count_mismatches(counts_df: DataFrame) -> DataFrame:
    """Keep the rows whose counts differ and add ``side``, the side with the higher count."""
    count_diff = F.col("before_count") - F.col("after_count")
    return counts_df.filter(count_diff != 0).withColumn(
        "side", F.when(count_diff > 0, "before").otherwise("after")
    )


def deduplicate_by_key(
    df: DataFrame, key: Sequence[str], *columns: ColumnOrName
) -> DataFrame:
    """Return one row per key with the given columns. Rows that share a key must be exact duplicates.

    A plain DISTINCT over the required columns deduplicates in a hash aggregate before the shuffle, whereas picking
    one row per key would need a sort.
    """
    return df.select(*key, *columns).distinct()


def _shared_columns(before_df: DataFrame, after_df: DataFrame) -> list[str]:
    columns = [name for name in before_df.columns if name in after_df.columns]
    if not columns:
        raise ValueError(
            f"Nothing to compare: {before_df.columns} and {after_df.columns} share no column"
        )
    return columns
