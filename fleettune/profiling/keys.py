"""Candidate key statistics: cardinality and clustering across files."""

from collections.abc import Sequence
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettune.concurrency import run_concurrently
from fleettune.functions.numeric import zero_if_null
from fleettune.operators.bags import union_all
from fleettune.operators.ordered import PREVIOUS, with_previous_row, with_slice_numbers
from fleettune.sources.scratch import materialize

# Common lookup keys for orders.
ORDER_KEYS = (
    ("order_id",),
    ("customer_id",),
    ("order_date", "status"),
    ("customer_id", "order_date", "status"),
)


def key_statistics(
    rows: DataFrame, keys: Sequence[Sequence[str]], file: str = "file_id"
) -> DataFrame:
    """Compute row, distinct and file counts and the clustering factor per key, ignoring rows whose key is all null.

    The clustering factor is the number of consecutive same-file runs when rows are read in key order. A value near
    ``file_count`` means the table is stored in that order; near ``num_rows``, an index scan would jump between files.
    It is computed over distinct (key, file) pairs, range-partitioned across tasks.
    """
    return union_all(
        run_concurrently(
            rows.sparkSession,
            [partial(_compute_key_statistics, rows, list(key), file) for key in keys],
        )
    )


def _compute_key_statistics(rows: DataFrame, key: list[str], file: str) -> DataFrame:
    key_name = F.lit(",".join(key)).alias("key_name")
    key_file_counts = (
        rows.dropna("all", subset=key)
        .groupBy(*key, file)
        .agg(key_name, F.count("*").alias("_rows"))
    )
    nulls_last = [sort_col for name in key for sort_col in (F.isnull(name), name)]
    sliced = with_slice_numbers(
        materialize(key_file_counts), [*nulls_last, file], "_slice_no"
    )
    lagged = with_previous_row(
        sliced,
        ["key_name"],
        [*map(F.asc_nulls_last, key), file],
        [*key, file],
        F.col("_slice_no"),
    )

    def count_changes(columns: Sequence[str]) -> Column:
        return F.count_if(
            ~reduce(
                and_,
                [F.col(name).eqNullSafe(F.col(PREVIOUS)[name]) for name in columns],
            )
        )

    per_file = lagged.groupBy(file).agg(
        F.sum("_rows").alias("rows"),
        count_changes(key).alias("new_keys"),
        count_changes([file]).alias("runs"),
    )
    return per_file.select(
        key_name,
        zero_if_null(F.sum("rows")).alias("num_rows"),
        zero_if_null(F.sum("new_keys")).alias("distinct_keys"),
        F.count("*").alias("file_count"),
        zero_if_null(F.sum("runs")).alias("clustering_factor"),
    )
