"""Refresh statistics for tables whose changes exceed the staleness threshold."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettune.functions.times import REPORTING_TIME, TimestampLike
from fleettune.operators.versions import VERSION, apply_versions
from fleettune.profiling import stored
from fleettune.sources.schemas import TABLES
from fleettune.sources.store import Draft, Release, Store
from fleettune.sources.tables import read_table, read_tables, create_records_df

MODIFICATIONS_TABLE = "table_modifications"
# Export time of the base tables, where their version history starts.
EXPORT_TIME = "2025-03-03"
COMPOSITE_KEYS = {
    "employees": [("department_id", "status")],
    "customer_orders": [
        ("order_date", "status"),
        ("customer_id", "order_date", "status"),
    ],
}

_MODIFICATION_SCHEMA = "table_name string, versions bigint, changes bigint, former_rows bigint, is_stale boolean"


def gather_stale_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: TimestampLike = REPORTING_TIME,
    change: float = 0.1,
    exported_at: TimestampLike = EXPORT_TIME,
) -> DataFrame:
    """Refresh all statistics of tables made stale by new versions; return the stored histograms and key statistics."""
    store = Store(spark, output_dir)
    tables = read_tables(spark, data_dir, COMPOSITE_KEYS)
    with store.publish() as draft:
        if MODIFICATIONS_TABLE not in draft.marks:
            stored.analyze(
                draft, tables, exported_at, with_histograms=True, keys=COMPOSITE_KEYS
            )
            draft.marks[MODIFICATIONS_TABLE] = {}
    with store.publish() as draft:
        refresh_stale_statistics(
            draft,
            tables,
            {"customer_orders": read_table(spark, data_dir, "order_versions")},
            as_of,
            change,
        )
    return _read_histogram_and_key_stats(draft).filter(
        F.col("table_name").isin(*COMPOSITE_KEYS) & (F.col("subject") != "file_id")
    )


def refresh_stale_statistics(
    draft: Draft,
    tables: Mapping[str, DataFrame],
    versions: Mapping[str, DataFrame],
    as_of: TimestampLike,
    change: float,
) -> None:
    """Record each table's changes since its last analysis, and reanalyze it if they exceed ``change`` times its rows.

    Inserts, updates and deletes all count, so a table can be stale even if its row count is unchanged. A stale table's
    current rows are stored with its statistics. Nothing is written if there are no new versions.
    """
    previous_entries = draft.marks[MODIFICATIONS_TABLE]
    version_counts = {
        name: (
            versions[name].select(VERSION).distinct().count() if name in versions else 0
        )
        for name in tables
    }
    if version_counts == {
        name: entry["versions"] for name, entry in previous_entries.items()
    }:
        return

    table_stats = draft.read(stored.TABLE_STATISTICS).filter(
        F.col("table_name").isin(*tables)
    )
    entries = {}
    for name, previous_row_count in table_stats.select(
        "table_name", "num_rows"
    ).collect():
        previous = previous_entries.get(name, {"versions": 0, "is_stale": True})
        changes = (
            version_counts[name]
            - previous["versions"]
            + (0 if previous["is_stale"] else previous["changes"])
        )
        is_stale = abs(changes) > previous_row_count * Decimal(str(change))
        entries[name] = {
            "versions": version_counts[name],
            "changes": changes,
            "former_rows": previous_row_count,
            "is_stale": is_stale,
        }
    draft.marks[MODIFICATIONS_TABLE] = entries
    records = [{"table_name": name, **entry} for name, entry in entries.items()]

    stale_names = [name for name, entry in entries.items() if entry["is_stale"]]
    snapshots = {
        name: apply_versions(tables[name], versions[name], TABLES[name].key).drop(
            VERSION
        )
        for name in stale_names
    }
    draft.replace_all(
        snapshots
        | {
            MODIFICATIONS_TABLE: create_records_df(
                draft.spark, records, _MODIFICATION_SCHEMA
            )
        }
    )
    if stale_names:
        stored.analyze(draft, {name: draft.read(name) for name in stale_names}, as_of)


def _read_histogram_and_key_stats(release: Release) -> DataFrame:
    buckets = release.read(stored.HISTOGRAMS).select(
        "table_name",
        F.col("column_name").alias("subject"),
        "bucket_no",
        "kind",
        "row_count",
        "num_distinct",
    )
    key_stats = release.read(stored.KEY_STATISTICS).select(
        "table_name", "key_name", F.lit(0), F.lit("KEY"), "num_rows", "distinct_keys"
    )
    table_stats = release.read(stored.TABLE_STATISTICS).select(
        "table_name", "last_analyzed"
    )
    return buckets.union(key_stats).join(table_stats, "table_name")
