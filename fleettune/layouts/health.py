"""Measure how well a stored table's files are clustered by a key.

With files sorted by minimum key, a file is *misplaced* if its minimum is below the maximum of an earlier file:
their ranges overlap, so a lookup has to open both. Fragmentation is the percentage of misplaced files.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettune.functions import ColumnOrName, as_column
from fleettune.functions.numeric import one_if_zero, false_if_null, percent
from fleettune.indexes.health import fragmentation_action
from fleettune.operators.bags import union_all
from fleettune.operators.ordered import with_preceding_aggregates

# Partition column: each directory holds one source system file, split into several part files if it is large.
SOURCE_FILE = "source_file"

FILE_ORDER = ("low_key", "high_key", "file")


@dataclass(frozen=True)
class Fragmentation:
    """A table's fragmentation, the recommended action, and the underlying ``compute_file_stats`` result."""

    percent: Decimal
    action: str
    files: DataFrame


def is_in_source_file() -> Column:
    """Return whether a row read from Parquet is still in a file mirrored from the source system."""
    return F.col("_metadata.file_path").contains(f"/{SOURCE_FILE}=")


def logical_file_path() -> Column:
    """Return a row's Parquet file path, treating all parts of a mirrored source file as one file."""
    path = F.col("_metadata.file_path")
    parent_dir = F.left(path, F.length(path) - F.length("_metadata.file_name") - 1)
    return F.when(is_in_source_file(), parent_dir).otherwise(path)


def compute_file_stats(
    rows: DataFrame, keys: Sequence[str], file: ColumnOrName
) -> DataFrame:
    """Compute ``row_count``, ``low_key``, ``high_key`` and ``misplaced`` per ``key_name`` and ``file``.

    All keys must have the same data type. Nulls are ignored, and a file with only null keys is never misplaced.
    """
    key_ranges = [
        F.struct(
            F.lit(key).alias("key_name"),
            F.min(key).alias("low_key"),
            F.max(key).alias("high_key"),
        )
        for key in keys
    ]
    file_stats = (
        rows.select(as_column(file).alias("file"), *keys)
        .groupBy("file")
        .agg(F.count("*").alias("row_count"), F.array(*key_ranges).alias("ranges"))
        .select("file", "row_count", F.inline("ranges"))
    )
    running_max_df = with_preceding_aggregates(
        file_stats, ["key_name"], FILE_ORDER, reached=(F.max, "high_key")
    )
    return running_max_df.withColumn(
        "misplaced", false_if_null(F.col("low_key") < F.col("reached"))
    ).drop("reached")


def fragmentation_pct() -> Column:
    """Aggregate file stats into the percentage of files with non-null keys that are misplaced; 0 if there are none."""
    return percent(F.count_if("misplaced"), one_if_zero(F.count("low_key")))


def layout_health(
    rows: DataFrame, keys: Sequence[str], file: str = "file_id"
) -> DataFrame:
    """Return each file's row count, key range and ``misplaced`` flag per key, along with that key's fragmentation."""
    file_stats = compute_file_stats(rows, keys, file)
    # One row per requested key, so this is small enough to broadcast.
    fragmentation_df = file_stats.groupBy("key_name").agg(
        fragmentation_pct().alias("fragmentation_pct")
    )
    return file_stats.join(F.broadcast(fragmentation_df), "key_name").select(
        "key_name",
        F.col("file").alias(file),
        "row_count",
        "low_key",
        "high_key",
        "misplaced",
        "fragmentation_pct",
    )


def measure_fragmentation(stored: DataFrame, key: str) -> Fragmentation:
    """Measure the fragmentation of a Parquet table's files on disk. Only the key column is scanned."""
    file_stats = compute_file_stats(stored, [key], logical_file_path())
    fragmentation_df = file_stats.agg(fragmentation_pct().alias("share"))
    pct, action = fragmentation_df.select(
        "share", fragmentation_action("share")
    ).first()
    return Fragmentation(pct, action, file_stats)


def lookup_cost(rows: DataFrame, key: str, file: ColumnOrName = "file_id") -> DataFrame:
    """Return one row with the mean files opened and percentage of rows read when looking up a random row's key.

    A lookup opens every file whose key range contains the value. Comparing the cost before and after a rebuild shows
    the benefit of sorting without a timed benchmark. A single sweep over the sorted values and range endpoints
    avoids a range join between values and files.
    """
    values_df = rows.select(as_column(file).alias("file"), F.col(key).alias("value"))
    file_stats = values_df.groupBy("file").agg(
        F.count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )

    def make_endpoint(bound_col: str, delta: int) -> Column:
        return F.struct(
            F.col(bound_col).alias("value"), F.lit(delta).alias("opens"), "size"
        )

    endpoints = file_stats.select(
        F.inline(F.array(make_endpoint("low", 1), make_endpoint("high", -1)))
    )
    lookups = (
        values_df.dropna()
        .groupBy("value")
        .agg(F.lit(0).alias("opens"), F.count("*").alias("searches"))
    )
    open_delta = F.col("opens")
    file_row_count = F.col("size")
    running_totals = with_preceding_aggregates(
        union_all([endpoints, lookups]).withColumn("key_name", F.lit(key)),
        ["key_name"],
        ["value", open_delta.desc()],
        open_files=(F.sum, open_delta),
        open_rows=(F.sum, open_delta * file_row_count),
    )

    def avg_per_lookup(metric_col: str) -> Column:
        return F.sum(F.col(metric_col).cast("double") * F.col("searches")) / F.sum(
            "searches"
        )

    return running_totals.select(
        F.lit(key).alias("key_name"),
        F.count_if(open_delta > 0).alias("file_count"),
        avg_per_lookup("open_files").alias("files_per_lookup"),
        (
            avg_per_lookup("open_rows")
            * 100
            / F.sum(F.when(open_delta > 0, file_row_count))
        ).alias("rows_read_pct"),
    )
