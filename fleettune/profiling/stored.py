"""Persistence of statistics. Saving a table's statistics overwrites its previous ones and leaves other tables intact.

The store tracks which tables have histograms and key statistics. Once requested, these are refreshed every time the
table is analyzed, so the different kinds of statistics stay consistent.
"""

from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettune.concurrency import run_concurrently
from fleettune.functions.times import TimestampLike, timestamp_literal
from fleettune.operators.bags import union_all
from fleettune.profiling.columns import column_statistics, value_counts
from fleettune.profiling.histograms import exact_histograms, histogram_kind
from fleettune.profiling.keys import key_statistics
from fleettune.profiling.tables import table_statistics
from fleettune.sources.scratch import materialize
from fleettune.sources.store import Draft, Store

TABLE_STATISTICS = "table_statistics"
COLUMN_STATISTICS = "column_statistics"
HISTOGRAMS = "histograms"
KEY_STATISTICS = "key_statistics"

# Templates for the metadata keys in ``draft.marks`` that record which optional statistics a table has.
_HAS_HISTOGRAMS = "{}_has_histograms"
_KEYS = "{}_analyzed_keys"


def save_table_statistics(
    draft: Draft, tables: Mapping[str, DataFrame], as_of: TimestampLike
) -> None:
    """Compute and store each table's row, column and file counts and size in bytes."""
    _save_statistics(draft, TABLE_STATISTICS, table_statistics(tables, as_of), tables)


def save_column_statistics(
    draft: Draft,
    tables: Mapping[str, DataFrame],
    as_of: TimestampLike,
    with_histograms: bool = False,
) -> None:
    """Compute and store exact column statistics in one scan, plus histograms if requested now or previously."""
    draft.marks.update(
        {_HAS_HISTOGRAMS.format(name): True for name in tables if with_histograms}
    )
    histogram_tables = [
        name for name in tables if _HAS_HISTOGRAMS.format(name) in draft.marks
    ]
    counts = (
        materialize(value_counts(tables)) if histogram_tables else value_counts(tables)
    )
    statistics = column_statistics(counts).withColumns(
        {
            "histogram": histogram_kind("num_distinct"),
            "last_analyzed": timestamp_literal(as_of),
        }
    )
    tasks = [partial(_save_statistics, draft, COLUMN_STATISTICS, statistics, tables)]
    if histogram_tables:
        histogram_counts = counts.filter(F.col("table_name").isin(histogram_tables))
        tasks.append(
            lambda: _save_statistics(
                draft, HISTOGRAMS, exact_histograms(histogram_counts), histogram_tables
            )
        )
    run_concurrently(draft.spark, tasks)


def analyze(
    draft: Draft,
    tables: Mapping[str, DataFrame],
    as_of: TimestampLike,
    with_histograms: bool = False,
    keys: Mapping[str, Sequence[Sequence[str]]] | None = None,
) -> None:
    """Compute and store table and column statistics, plus key statistics for ``keys`` given now or previously."""
    draft.marks.update(
        {
            _KEYS.format(name): [list(key) for key in table_keys]
            for name, table_keys in (keys or {}).items()
        }
    )
    run_concurrently(
        draft.spark,
        [
            partial(save_table_statistics, draft, tables, as_of),
            partial(save_column_statistics, draft, tables, as_of, with_histograms),
            partial(_save_key_statistics, draft, tables),
        ],
    )


def refresh_stale_statistics(
    store: Store,
    tables: Mapping[str, DataFrame],
    as_of: TimestampLike,
    change: float = 0.1,
) -> DataFrame:
    """Analyze only the tables that have no statistics or whose row count changed by more than the fraction ``change``.

    The staleness check costs one row count per table. Returns each table's ``decision`` (``NEW``, ``STALE`` or
    ``FRESH``), its previous and current row counts, and the stored row count and analysis time after the refresh.
    """
    current_counts = table_statistics(tables, as_of).select("table_name", "num_rows")
    previous_rows = F.col("previous_rows")
    is_stale = F.abs(F.col("current_rows") - previous_rows) > previous_rows * F.lit(
        Decimal(str(change))
    )
    decision = (
        F.when(previous_rows.isNull(), "NEW").when(is_stale, "STALE").otherwise("FRESH")
    )

    with store.publish() as draft:
        stored_counts = (
            _read_last_analyzed(draft)
            if COLUMN_STATISTICS in draft
            else current_counts.limit(0)
        )
        counts = stored_counts.select(
            "table_name", F.col("num_rows").alias("previous_rows")
        ).join(
            current_counts.withColumnRenamed("num_rows", "current_rows"),
            "table_name",
            "right",
        )
        decisions = materialize(counts.withColumn("decision", decision))
        # Safe to collect: at most one row per requested table.
        tables_to_refresh = (
            decisions.filter(F.col("decision") != "FRESH")
            .select("table_name")
            .collect()
        )
        if tables_to_refresh:
            analyze(draft, {name: tables[name] for (name,) in tables_to_refresh}, as_of)

    return decisions.join(
        _read_last_analyzed(draft).withColumnRenamed("num_rows", "stored_rows"),
        "table_name",
    )


def _save_key_statistics(draft: Draft, tables: Mapping[str, DataFrame]) -> None:
    def compute_for_table(name: str) -> DataFrame:
        # Exported tables record each row's source file in file_id. Other tables fall back to their own file paths.
        file_col = (
            "file_id" if "file_id" in tables[name].columns else "_metadata.file_path"
        )
        key_stats = key_statistics(
            tables[name].withColumn("file_id", F.col(file_col)),
            draft.marks[_KEYS.format(name)],
        )
        return key_stats.select(F.lit(name).alias("table_name"), "*")

    if tables_with_keys := [
        name for name in tables if draft.marks.get(_KEYS.format(name))
    ]:
        stats_dfs = run_concurrently(
            draft.spark, [partial(compute_for_table, name) for name in tables_with_keys]
        )
        _save_statistics(draft, KEY_STATISTICS, union_all(stats_dfs), tables_with_keys)


def _read_last_analyzed(draft: Draft) -> DataFrame:
    # Table statistics can be saved on their own, so only column statistics show when a table was last analyzed.
    return (
        draft.read(COLUMN_STATISTICS)
        .select("table_name", "num_rows", "last_analyzed")
        .distinct()
    )


def _save_statistics(
    draft: Draft, kind: str, statistics: DataFrame, table_names: Iterable[str]
) -> None:
    if kind in draft:
        statistics = statistics.unionByName(
            draft.read(kind).filter(~F.col("table_name").isin(*table_names))
        )
    draft.replace(kind, statistics)
