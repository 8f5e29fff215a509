"""Range filters for data skipping: prune the scan of a sorted table to the values in a batch of rows.

A join alone scans the whole table. A few literal ranges are pushed down to Parquet, which then skips files, row groups
and pages. With multiple ranges, a late-arriving row adds its own small range instead of everything since its time.

Spark does not push down filters on TIMESTAMP_NTZ columns, so tables are sorted by ``floor_epoch_seconds`` instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

MAX_RANGES = 32
# Values are first reduced to the min and max within each of this many equal-width bins.
_NUM_BINS = 4096


def compute_value_ranges(rows: DataFrame, column: str) -> list[tuple]:
    """Return at most ``MAX_RANGES`` inclusive ranges that cover every value of a numeric or date column.

    Ranges are split at the widest gaps. Nulls are ignored.
    """
    numeric_value = (
        F.unix_date(column)
        if rows.schema[column].dataType == DateType()
        else F.col(column)
    )
    values_df = rows.select(
        F.col(column).alias("value"), numeric_value.cast("double").alias("place")
    ).dropna()
    min_value, max_value = values_df.agg(F.min("place"), F.max("place")).first()
    if min_value is None:
        return []
    bin_index = F.floor(
        (F.col("place") - min_value) / (max_value - min_value or 1) * _NUM_BINS
    ).alias("part")
    bins = sorted(
        values_df.groupBy(bin_index)
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
        .collect()
    )
    gaps = sorted((bins[i].part - bins[i - 1].part, i) for i in range(1, len(bins)))
    splits = sorted(i for width, i in gaps[1 - MAX_RANGES :] if width > 1)
    return [
        (bins[start].low, bins[end - 1].high)
        for start, end in zip([0, *splits], [*splits, len(bins)])
    ]


def overlaps_any(start_column: str, end_column: str, ranges: Sequence[tuple]) -> Column:
    """Build a predicate for whether the closed interval from ``start_column`` to ``end_column`` overlaps any range."""
    predicate = F.lit(False)
    for low, high in ranges:
        predicate |= (F.col(end_column) >= low) & (F.col(start_column) <= high)
    return predicate


def build_range_filter(rows: DataFrame, column: str) -> Column:
    """Build a range predicate on ``column`` that matches all of its non-null values in ``rows``."""
    return overlaps_any(column, column, compute_value_ranges(rows, column))
