"""Tables partitioned by day, where a write rewrites only the small files in the affected partitions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettune.layouts.build import FILE_BYTES
from fleettune.layouts.maintenance import verify_rows
from fleettune.operators.bags import union_all
from fleettune.sources.files import list_input_files, read_listed_files
from fleettune.sources.scratch import staged
from fleettune.sources.store import Draft, Release

SMALL_FILE_BYTES = FILE_BYTES // 4

_DAY_COLUMN = "day"


def list_partition_files(release: Release, name: str) -> DataFrame:
    """List the table's files with their ``day`` partition value."""
    day = F.regexp_extract("path", f"/{_DAY_COLUMN}=([^/]+)/[^/]+$", 1).cast("date")
    files = list_input_files(release.read(name)).withColumn(_DAY_COLUMN, day)
    # limit(0) tells the optimizer the result is empty, so it can skip computing the other side of a join.
    return files if release.paths(name) else files.limit(0)


def read_partitions(
    release: Release, names: Sequence[str], days: DataFrame
) -> DataFrame:
    """Read only the partitions listed in the single-column ``days`` from tables that share a schema."""
    files = union_all(list_partition_files(release, name) for name in names)
    return _read_table_files(
        release,
        names[0],
        files.join(days.distinct().toDF(_DAY_COLUMN), _DAY_COLUMN, "left_semi"),
    )


def add_rows(
    draft: Draft,
    name: str,
    rows: DataFrame,
    day: str,
    small_file_bytes: int = SMALL_FILE_BYTES,
) -> None:
    """Append rows to the partitions given by their ``day`` column, compacting them with the small files there.

    All other files are left unchanged. Raises ``RowMismatchError`` if the written rows differ from the expected rows.
    """
    if rows.isEmpty():
        return
    days = (
        rows.select(F.col(day).alias(_DAY_COLUMN))
        .distinct()
        .withColumn("changed", F.lit(True))
    )
    should_compact = F.isnotnull("changed") & (F.col("length") < small_file_bytes)
    with staged(
        draft.spark, list_partition_files(draft, name).join(days, _DAY_COLUMN, "left")
    ) as files:
        merged = _read_table_files(
            draft, name, files.filter(should_compact)
        ).unionByName(rows)
        # Unlike repartition, rebalance splits a skewed day across several tasks.
        rebalanced = merged.withColumn(_DAY_COLUMN, F.col(day)).hint(
            "rebalance", _DAY_COLUMN
        )
        draft.replace(
            name, rebalanced, keep=files.filter(~should_compact), folder_by=_DAY_COLUMN
        )
    verify_rows(merged, draft.read_folders(name), f"Merging the partitions of {name}")


def move_partitions(
    draft: Draft,
    source: str,
    target: str,
    day: str,
    day_predicate: Callable[[Column], Column],
) -> None:
    """Move the partitions matching ``day_predicate`` from ``source`` to ``target`` and verify the written rows."""
    files = list_partition_files(draft, source)
    should_move = day_predicate(F.col(_DAY_COLUMN))
    rows_to_move = _read_table_files(draft, source, files.filter(should_move))
    if not rows_to_move.isEmpty():
        add_rows(draft, target, rows_to_move, day)
        empty_df = rows_to_move.limit(0).withColumn(_DAY_COLUMN, F.col(day))
        draft.replace(
            source, empty_df, keep=files.filter(~should_move), folder_by=_DAY_COLUMN
        )


def _read_table_files(release: Release, name: str, files: DataFrame) -> DataFrame:
    return read_listed_files(files, release.read_folders(name).schema)
