"""Restore the key order of a stored table by reorganizing its fragmented files or rebuilding all of them.

Both operations write a new folder into a draft, so readers see the old version until the draft is published.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettune.concurrency import run_concurrently
from fleettune.functions import ColumnOrName, as_column
from fleettune.functions.numeric import false_if_null, zero_if_null
from fleettune.indexes.health import NO_ACTION, REORGANIZE
from fleettune.layouts.build import (
    FILE_SIZE_TOLERANCE,
    FILL_FACTOR_PCT,
    rows_at_fill_factor,
    in_key_order,
    rows_per_file,
    input_size_bytes,
    estimate_task_count,
)
from fleettune.layouts.health import (
    FILE_ORDER,
    SOURCE_FILE,
    compute_file_stats,
    measure_fragmentation,
    logical_file_path,
)
from fleettune.operators.bags import checksums_match, rows_changed
from fleettune.operators.joins import join_aggregate
from fleettune.operators.ordered import with_preceding_aggregates
from fleettune.sources.files import (
    list_input_files,
    decode_metadata_path,
    read_listed_files,
)
from fleettune.sources.scratch import materialize
from fleettune.sources.store import Draft

_GAP_COLUMN = "key_gap"


class RowMismatchError(RuntimeError):
    """Raised when a rewritten table does not contain the same rows as its source."""


@dataclass(frozen=True)
class MaintenanceOutcome:
    """Fragmentation metrics and the maintenance action taken for one table."""

    key_name: str
    fragmentation_pct: Decimal
    action: str
    row_count: int
    rows_changed: int
    fragmentation_after_pct: Decimal


def mirror_source_files(
    draft: Draft, name: str, rows: DataFrame, file_col: str = "file_id"
) -> None:
    """Write an exported table partitioned by ``file_col``, reproducing its source file layout."""
    # Unlike a repartition, a rebalance splits an oversized file across several tasks.
    rebalanced_df = rows.withColumn(SOURCE_FILE, F.col(file_col)).hint(
        "rebalance", SOURCE_FILE
    )
    draft.replace(name, rebalanced_df, folder_by=SOURCE_FILE)


def maintain(draft: Draft, name: str, key: str) -> MaintenanceOutcome:
    """Measure a table's fragmentation, then reorganize or rebuild it if needed.

    Raises ``RowMismatchError`` if the result does not contain exactly the original rows, which prevents the draft
    from being published.
    """
    source_df = draft.read(name)
    before = measure_fragmentation(source_df, key)
    if before.action == NO_ACTION:
        return MaintenanceOutcome(
            key, before.percent, NO_ACTION, source_df.count(), 0, before.percent
        )

    if before.action == REORGANIZE:
        reorganize(draft, name, key, before.files, may_add_files=True)
    else:
        rebuild(draft, name, source_df, [key], logical_file_path(), allowance=math.inf)
    result_df = draft.read(name)
    # Files shared by both versions are unchanged, so exclude them from the comparison.
    old_files = list_input_files(source_df)
    new_files = list_input_files(result_df)
    removed_df = read_listed_files(
        old_files.join(new_files, "path", "left_anti"), source_df.schema
    )
    added_df = read_listed_files(
        new_files.join(old_files, "path", "left_anti"), source_df.schema
    )
    verify = partial(verify_rows, removed_df, added_df, f"{before.action} of {name}")
    _, row_count, after = run_concurrently(
        draft.spark,
        [verify, result_df.count, partial(measure_fragmentation, result_df, key)],
    )
    return MaintenanceOutcome(
        key, before.percent, before.action, row_count, 0, after.percent
    )


def verify_rows(source: DataFrame, written: DataFrame, step: str) -> None:
    """Raise ``RowMismatchError`` unless ``source`` and ``written`` contain the same rows.

    Both are fully scanned to compute checksums. The shuffle that counts changed rows runs only if the checksums differ.
    """
    if not checksums_match(source, written) and (
        changed_count := rows_changed(source, written)
    ):
        raise RowMismatchError(f"{step} lost or added {changed_count} rows")


def reorganize(
    draft: Draft,
    name: str,
    key: str,
    file_stats: DataFrame | None = None,
    may_add_files: bool = False,
) -> None:
    """Compact and re-sort a table's small or overlapping files, retaining all other files without copying them.

    A file is small if it has fewer than half the mean rows per file. No key ranges overlap afterwards. New files
    target the mean file size, capped at ``FILE_BYTES``, and the file count does not grow unless ``may_add_files`` is
    set. Pass the output of ``compute_file_stats`` as ``file_stats`` to avoid recomputing it.
    """
    table_df = draft.read(name)
    plan, max_rows_per_file = run_concurrently(
        draft.spark,
        [
            lambda: _plan_reorganization(
                compute_file_stats(table_df, [key], logical_file_path())
                if file_stats is None
                else file_stats
            ),
            partial(rows_per_file, table_df),
        ],
    )
    files_to_rewrite = plan.filter("chosen")
    target_rows = F.least(F.max("mean_rows"), F.lit(max_rows_per_file))
    target_file_count = F.ceil(F.sum("row_count") / target_rows)
    output_file_count = (
        target_file_count if may_add_files else F.least(target_file_count, F.count("*"))
    )
    gaps = files_to_rewrite.groupBy(_GAP_COLUMN).agg(
        (output_file_count - 1).alias("_spare")
    )
    (extra_file_count,) = gaps.agg(F.sum("_spare")).first()
    if extra_file_count is not None:
        rewrite_df = read_listed_files(files_to_rewrite, table_df.schema).withColumn(
            "_file", logical_file_path()
        )
        gap_lookup = files_to_rewrite.join(gaps, _GAP_COLUMN).select(
            F.col("file").alias("_file"), _GAP_COLUMN, "_spare"
        )
        with_gap_df = join_aggregate(rewrite_df, gap_lookup, ["_file"]).drop("_file")
        draft.replace(
            name,
            _repartition_by_gap(with_gap_df, key, extra_file_count),
            keep=plan.filter("NOT chosen"),
            folder_by=_GAP_COLUMN,
        )


def rebuild(
    draft: Draft,
    name: str,
    rows: DataFrame,
    keys: Sequence[str],
    file_col: ColumnOrName,
    fill_pct: int = FILL_FACTOR_PCT,
    allowance: float = FILE_SIZE_TOLERANCE,
) -> None:
    """Rewrite all rows in key order, capping each file at ``fill_pct`` percent of the largest old file's row count.

    ``file_col`` identifies each row's old file. If the new files would be oversized, the write is split by byte size
    into up to ``allowance`` times as many files.
    """
    file_row_counts = (
        rows.select(as_column(file_col).alias("file")).groupBy("file").count()
    )
    total_rows, largest_file_rows = file_row_counts.agg(
        F.sum("count"), F.max("count")
    ).first()
    max_rows_per_file = rows_at_fill_factor(largest_file_rows or 1, fill_pct)
    task_count = estimate_task_count(
        total_rows or 0, input_size_bytes(rows), max_rows_per_file, allowance
    )
    sorted_df = in_key_order(
        rows, [F.asc_nulls_last(key) for key in keys], partitions=task_count
    )
    draft.replace(name, sorted_df, maxRecordsPerFile=max_rows_per_file)


def first_key_per_file(table_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``path`` of each non-empty file and the key columns of its first row."""
    return table_df.filter(F.col("_metadata.row_index") == 0).select(
        decode_metadata_path("_metadata.file_path"), *keys
    )


def with_file_numbers(
    table_df: DataFrame,
    keys: Sequence[str],
    output_col: str,
    order: Sequence[Column] = (),
    first_keys: DataFrame | None = None,
) -> DataFrame:
    """Add each row's 1-based file number to a table sorted by a unique key (ascending by default).

    If the table was written by a store, pass the output of ``first_key_per_file`` as ``first_keys`` when available,
    so the table is scanned only once.
    """
    with_file_df = table_df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    if first_keys is None:
        first_keys = with_file_df.filter(F.col("_row") == 0).select("_file", *keys)
    else:
        # Join on the last two path segments: they uniquely identify a store's file and match in listings and URIs.
        first_keys = first_keys.select(
            F.substring_index("path", "/", -2).alias("_file"), *keys
        )
        with_file_df = with_file_df.withColumn(
            "_file", F.substring_index("_file", "/", -2)
        )
    preceding_counts = with_preceding_aggregates(
        first_keys,
        [],
        [*(order or map(F.asc_nulls_last, keys)), "_file"],
        earlier=(F.sum, F.lit(1)),
    )
    file_numbers = preceding_counts.select(
        "_file", (zero_if_null("earlier") + 1).alias(output_col)
    )
    return join_aggregate(with_file_df, file_numbers, ["_file"]).select(
        *table_df.columns, output_col
    )


def _plan_reorganization(file_stats: DataFrame) -> DataFrame:
    """Flag the files to rewrite as ``chosen`` and assign each the ID of its key-range gap between retained files.

    New files stay within their gap, so they cannot overlap a retained file.
    """
    with_next_low_df = with_preceding_aggregates(
        file_stats,
        ["key_name"],
        [F.desc(name) for name in FILE_ORDER],
        next_low=(F.min, "low_key"),
    )
    is_small = F.col("row_count") * 2 < F.col("mean_rows")
    is_overlapping = F.col("misplaced") | false_if_null(
        F.col("next_low") < F.col("high_key")
    )
    with_mean_df = with_next_low_df.withColumn(
        "mean_rows", with_next_low_df.agg(F.avg("row_count")).scalar()
    )
    flagged_df = with_mean_df.withColumn("chosen", is_small | is_overlapping)
    numbered_df = with_preceding_aggregates(
        flagged_df,
        ["key_name"],
        FILE_ORDER,
        kept_before=(F.sum, (~F.col("chosen")).cast("int")),
    )
    return materialize(
        numbered_df.select(
            "*",
            zero_if_null("kept_before").alias(_GAP_COLUMN),
            decode_metadata_path("file"),
        )
    )


def _repartition_by_gap(rows: DataFrame, key: str, extra_file_count: int) -> DataFrame:
    """Repartition rows so that a write partitioned by gap produces one file per gap plus ``extra_file_count`` more.

    Gaps that fit in one file are hash-partitioned, so each goes to a single task. The rest are range-partitioned
    together. Each range boundary adds one file, so ``extra_file_count`` determines the number of partitions.
    """
    sort_order = [F.asc(_GAP_COLUMN), F.asc_nulls_last(key)]
    extra_files_in_gap = F.col("_spare")
    single_file_df = rows.filter(extra_files_in_gap == 0).repartition(_GAP_COLUMN)
    multi_file_df = in_key_order(
        rows.filter(extra_files_in_gap > 0), sort_order, partitions=extra_file_count + 1
    )
    return (
        single_file_df.unionByName(multi_file_df)
        .drop("_spare")
        .sortWithinPartitions(*sort_order)
    )
