"""Exact and approximate histograms of column values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettune.functions import ColumnOrName, as_column
from fleettune.functions.numeric import zero_if_null, integer_divide
from fleettune.operators.ordered import (
    with_bucket_index,
    with_preceding_aggregates,
    with_slice_numbers,
)
from fleettune.profiling.columns import COLUMN_KEY, value_range
from fleettune.sources.scratch import materialize

BUCKETS = 254
FREQUENCY = "FREQUENCY"
HEIGHT_BALANCED = "HEIGHT BALANCED"


def histogram_kind(num_distinct: ColumnOrName, buckets: int = BUCKETS) -> Column:
    """Choose a frequency histogram if each distinct value can have its own bucket, otherwise a height-balanced one."""
    distinct_count = as_column(num_distinct)
    return (
        F.when(distinct_count == 0, "NONE")
        .when(distinct_count <= buckets, FREQUENCY)
        .otherwise(HEIGHT_BALANCED)
    )


def exact_histograms(counts: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Compute the non-empty histogram buckets for every column in the ``value_counts`` output, excluding nulls.

    In a height-balanced histogram, a value is assigned to the bucket of its last row. Equal values are never split,
    so a frequent value leaves gaps in the bucket numbers. ``counts`` is read several times; ``materialize`` it first.
    """
    sliced = materialize(
        with_slice_numbers(
            counts.filter(F.col("value").isNotNull()), ["value"], "slice_no"
        )
    )
    running_totals = with_preceding_aggregates(
        sliced,
        COLUMN_KEY,
        ["value"],
        F.col("slice_no"),
        rows_below=(F.sum, "row_count"),
        values_below=(F.sum, F.lit(1)),
    )
    # Safe to broadcast: there is one row per column, so the size is bounded by the table schemas.
    totals = sliced.groupBy(*COLUMN_KEY).agg(
        F.sum("row_count").alias("total_rows"),
        histogram_kind(F.count("*"), buckets).alias("kind"),
    )
    cumulative_rows = zero_if_null("rows_below") + F.col("row_count")
    height_bucket = integer_divide(cumulative_rows * buckets - 1, "total_rows")
    bucket_no = (
        F.when(F.col("kind") == FREQUENCY, zero_if_null("values_below")).otherwise(
            height_bucket
        )
        + 1
    )
    return (
        running_totals.join(F.broadcast(totals), COLUMN_KEY)
        .groupBy(*COLUMN_KEY, bucket_no.cast("int").alias("bucket_no"), "kind")
        .agg(
            *value_range(counts),
            F.sum("row_count").alias("row_count"),
            F.count("*").alias("num_distinct"),
        )
    )


def approximate_histogram(
    rows: DataFrame, column: str, buckets: int = BUCKETS, accuracy: int = 10_000
) -> DataFrame:
    """Compute an equi-height histogram of a numeric column in two scans, without shuffling its values.

    Each ``upper_bound`` has a relative rank error of at most ``1 / accuracy``, and the last is the true maximum. Each
    bucket's ``row_count`` is exact, and is 0 for a repeated bound. An empty or all-null column produces no rows.
    """
    values = rows.select(F.col(column).alias("value")).dropna()
    quantiles = F.approx_percentile(
        "value", [i / buckets for i in range(1, buckets + 1)], accuracy
    )
    # Sketch merge order is nondeterministic, so materialize the bounds before using them twice.
    bounds = materialize(
        values.agg(
            F.array_append(F.slice(quantiles, 1, buckets - 1), F.max("value")).alias(
                "bounds"
            )
        )
    )

    bucketed = with_bucket_index(values, "value", bounds, buckets, "below")
    bucket_bounds = bounds.select(F.posexplode("bounds").alias("below", "upper_bound"))
    return bucket_bounds.join(
        bucketed.groupBy("below").count(), "below", "left"
    ).select(
        (F.col("below") + 1).alias("bucket_no"),
        "upper_bound",
        zero_if_null("count").alias("row_count"),
    )
