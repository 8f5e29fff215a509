"""Bitmap layouts: the set of row ids for each value of a low-cardinality column.

A bitmap is stored as its non-zero 64-bit words, one per row. This supports any 64-bit id, wastes no space on
sparse ids, and distributes even the most frequent value's bitmap across the cluster.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettune.operators.joins import join_aggregate

_POSITION_BITS = 6


def build_bitmap(df: DataFrame, column: str, row_id_col: str) -> DataFrame:
    """Build a bitmap index with columns ``column``, ``word_no`` and ``bits``.

    Bit b is set if row ``64 * word_no + b`` has the value. Null is indexed like any other value.
    """
    bit_position = F.col(row_id_col).bitwiseAND(2**_POSITION_BITS - 1).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)
    return df.groupBy(
        column, F.shiftright(row_id_col, _POSITION_BITS).alias("word_no")
    ).agg(F.bit_or(bit_mask).alias("bits"))


def count_by_value(bitmap: DataFrame, column: str) -> DataFrame:
    """Return the ``row_count`` for each value."""
    return bitmap.groupBy(column).agg(F.sum(F.bit_count("bits")).alias("row_count"))


def count_value_pairs(
    first_bitmap: DataFrame,
    first_column: str,
    second_bitmap: DataFrame,
    second_column: str,
) -> DataFrame:
    """Return the ``row_count`` of each co-occurring value pair, with the first value's total as ``first_count``.

    Join fan-out is bounded: the join key is the word number, and at most 64 values of a column can set a bit in
    the same word.
    """
    intersection_count = F.bit_count(F.col("bits").bitwiseAND(F.col("other_bits")))
    pair_counts = (
        first_bitmap.join(
            second_bitmap.withColumnRenamed("bits", "other_bits"), "word_no"
        )
        .filter(intersection_count > 0)
        .groupBy(first_column, second_column)
        .agg(F.sum(intersection_count).alias("row_count"))
    )
    # Wrap the key in a struct to make the join null-safe.
    join_key = F.struct(first_column).alias("_value")
    totals = count_by_value(first_bitmap, first_column).select(
        join_key, F.col("row_count").alias("first_count")
    )
    return join_aggregate(pair_counts.select("*", join_key), totals, ["_value"]).drop(
        "_value"
    )
