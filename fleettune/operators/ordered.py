"""Running aggregates and lag over groups of any size.

A window function processes a whole group in one task. These operators split each group into slices that are
contiguous in sort order, evaluate the window within each slice, and pass only one or two rows per slice through a
second, small window that carries values across slice boundaries.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleettune.functions import ColumnOrName, as_column
from fleettune.functions.numeric import integer_divide
from fleettune.sources.scratch import materialize

PREVIOUS = "previous"
ROWS_PER_SLICE = 2**18
# Slices with sampled boundaries vary in size, so use many per shuffle partition, unless that would make them tiny.
SLICES_PER_PARTITION = 32
MIN_ROWS_PER_SLICE = 128

_SLICE_COLUMN = "_slice"
_POSITION_COLUMN = "_place"

# An aggregate function (F.sum, F.min or F.max) and its input column.
Measure = tuple[Callable[[ColumnOrName], Column], ColumnOrName]


def with_slice_numbers(
    rows: DataFrame, order: Sequence[ColumnOrName], column: str
) -> DataFrame:
    """Add a slice number ``column`` to pass as ``slice_expr``. ``order`` is ascending, nulls first, with few ties.

    The input is not shuffled but is scanned three times, so ``materialize`` it first. Slice boundaries are sampled
    by hash, and their number scales with the shuffle partition count rather than the data size.
    """
    num_slices = SLICES_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sample_interval = max(MIN_ROWS_PER_SLICE, rows.count() // num_slices)
    keyed_df = rows.withColumn(_POSITION_COLUMN, F.struct(*order))
    sample_df = keyed_df.filter(
        F.pmod(F.xxhash64(_POSITION_COLUMN), F.lit(sample_interval)) == 0
    )
    bounds_df = materialize(
        sample_df.agg(F.sort_array(F.collect_list(_POSITION_COLUMN)))
    )
    return with_bucket_index(
        keyed_df, _POSITION_COLUMN, bounds_df, 2 * num_slices, column
    ).drop(_POSITION_COLUMN)


def with_bucket_index(
    rows: DataFrame, value: str, bounds_df: DataFrame, most: int, column: str
) -> DataFrame:
    """Add the number of bounds below each ``value``. ``bounds_df`` holds one sorted array of up to ``most`` bounds."""
    # Binary search, with one projection per step.
    bucketed_df = rows.withColumn(column, F.lit(0))
    index = F.col(column)
    for step in (2**bit for bit in reversed(range(most.bit_length()))):
        exceeds_bound = F.get(bounds_df.scalar(), index + step - 1) < F.col(value)
        bucketed_df = bucketed_df.withColumn(
            column, F.when(exceeds_bound, index + step).otherwise(index)
        )
    return bucketed_df


def with_preceding_aggregates(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    slice_expr: Column | None = None,
    **measures: Measure,
) -> DataFrame:
    """Add one column per measure, aggregated over the preceding rows in the group, excluding the current row.

    The value is null for a group's first row. Ties in ``order`` are broken arbitrarily. As in ``with_previous_row``,
    passing ``slice_expr`` avoids an upfront sort.
    """
    if slice_expr is None:
        sliced_df = _assign_slices(rows, [*by, *order])
        order = []
    else:
        sliced_df = rows.withColumns(
            {_SLICE_COLUMN: slice_expr, _POSITION_COLUMN: F.lit(0)}
        )
    values_df = sliced_df.withColumns(
        {name: as_column(value) for name, (_, value) in measures.items()}
    )
    aggregates = {name: agg_func(name) for name, (agg_func, _) in measures.items()}

    def aggregate_preceding(df: DataFrame, window: WindowSpec) -> DataFrame:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumns(
            {name: agg.over(preceding_window) for name, agg in aggregates.items()}
        )

    # Prepend a seed row with a null position to each slice, holding the aggregates of all earlier slices.
    per_slice_df = values_df.groupBy(*by, _SLICE_COLUMN).agg(
        *[agg.alias(name) for name, agg in aggregates.items()]
    )
    seeds_df = aggregate_preceding(
        per_slice_df, Window.partitionBy(*by).orderBy(_SLICE_COLUMN)
    )
    seeded_df = values_df.unionByName(seeds_df, allowMissingColumns=True)
    slice_window = Window.partitionBy(_SLICE_COLUMN, *by).orderBy(
        F.asc_nulls_first(_POSITION_COLUMN), *order
    )
    return (
        aggregate_preceding(seeded_df, slice_window)
        .filter(F.col(_POSITION_COLUMN).isNotNull())
        .drop(_POSITION_COLUMN, _SLICE_COLUMN)
    )


def with_previous_row(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    columns: Sequence[str],
    slice_expr: Column | None = None,
) -> DataFrame:
    """Add ``previous``, a struct of the given columns from the previous row, or null for a group's first row.

    ``order`` must be unique within a group. When ordering by a counter, pass ``slice_expr`` to avoid an upfront
    sort. It must be a number that is non-decreasing in ``order``, with a bounded number of rows per value in each
    group.
    """
    if slice_expr is None:
        sliced_df = _assign_slices(rows, [*by, *order])
        order = [_POSITION_COLUMN]
    else:
        sliced_df = rows.withColumn(_SLICE_COLUMN, slice_expr)

    def lag_columns(window: WindowSpec) -> Column:
        # Lagging a struct would build it before the shuffle, so every column would be shuffled twice.
        values = [F.lag(name).over(window).alias(name) for name in columns]
        return F.when(F.lag(F.lit(True)).over(window), F.struct(*values))

    slice_window = Window.partitionBy(*by, _SLICE_COLUMN).orderBy(*order)
    lagged_df = sliced_df.withColumns(
        {
            PREVIOUS: lag_columns(slice_window),
            "_next": F.lead(_SLICE_COLUMN).over(slice_window),
        }
    )

    is_slice_start = F.col(PREVIOUS).isNull()
    boundary_df = lagged_df.filter(is_slice_start | F.col("_next").isNull())
    cross_slice_df = boundary_df.withColumn(
        "_across", lag_columns(Window.partitionBy(*by).orderBy(*order))
    )
    slice_starts_df = cross_slice_df.filter(is_slice_start).select(
        *rows.columns, F.col("_across").alias(PREVIOUS)
    )
    return (
        lagged_df.filter(~is_slice_start)
        .select(*rows.columns, PREVIOUS)
        .unionByName(slice_starts_df)
    )


def _assign_slices(rows: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Add a position that increases monotonically in ``order``, and the slice number derived from it.

    Range partition bounds are sampled and vary between runs, so positions are materialized before being read twice.
    """
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed_df = materialize(
        sorted_df.withColumn(_POSITION_COLUMN, F.monotonically_increasing_id())
    )
    return indexed_df.withColumn(
        _SLICE_COLUMN, integer_divide(_POSITION_COLUMN, ROWS_PER_SLICE)
    )
