"""Review indexes across all servers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettune.functions.numeric import false_if_null, zero_if_null
from fleettune.indexes import catalog, health, missing, unused
from fleettune.sources.exports import good_lines, filter_latest_capture
from fleettune.sources.schemas import TABLE_KEY
from fleettune.sources.store import Store
from fleettune.sources.tables import read_table
from fleettune.statements.cache import disk_heavy_statements

SCORECARD_TABLE = "index_scorecard"


def index_strategy_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write reports on existing, missing, unused and fragmented indexes and return a per-table scorecard."""
    indexes = read_table(spark, data_dir, "index_catalog")
    tables = read_table(spark, data_dir, "table_catalog")
    exports = read_table(spark, data_dir, "view_exports")
    latest_exports = filter_latest_capture(exports)

    with Store(spark, output_dir).publish() as draft:
        draft.replace_all(
            {
                SCORECARD_TABLE: _build_scorecard(
                    tables, indexes, good_lines(latest_exports, "missing_details")
                ),
                "missing_index_advice": missing.missing_index_advice(
                    partial(good_lines, exports), tables
                ),
                "index_inventory": catalog.index_inventory(indexes, tables),
                "disk_heavy_statements": disk_heavy_statements(
                    read_table(spark, data_dir, "sql_cursors")
                ),
                "scan_heavy_tables": missing.scan_heavy_tables(tables),
                "unused_indexes_by_writes": unused.unused_indexes_by_writes(
                    indexes, good_lines(latest_exports, "index_usage")
                ),
                "unused_indexes_by_io": unused.unused_indexes_by_io(indexes),
                "unused_indexes_by_size": unused.unused_indexes_by_size(indexes),
                "index_fragmentation": health.index_fragmentation(indexes),
            }
        )
    return draft.read(SCORECARD_TABLE)


def _build_scorecard(
    tables: DataFrame, indexes: DataFrame, missing_details: DataFrame
) -> DataFrame:
    index_stats = (
        indexes.filter(catalog.is_index())
        .groupBy(*TABLE_KEY)
        .agg(
            F.count("*").alias("index_count"),
            F.count_if(unused.is_never_scanned()).alias("unused_count"),
            F.sum(F.when(unused.is_never_scanned(), F.col("size_bytes"))).alias(
                "unused_bytes"
            ),
            F.count_if(health.max_fragmentation() > health.REBUILD_ABOVE_PCT).alias(
                "rebuild_count"
            ),
        )
    )
    missing_counts = missing_details.groupBy(*TABLE_KEY).agg(
        F.count_distinct("index_handle").alias("missing_count")
    )
    metrics = (
        "index_count",
        "unused_count",
        "unused_bytes",
        "rebuild_count",
        "missing_count",
    )
    return (
        tables.join(index_stats, TABLE_KEY, "left")
        .join(missing_counts, TABLE_KEY, "left")
        .select(
            *TABLE_KEY,
            "schema_name",
            "table_name",
            *[zero_if_null(metric).alias(metric) for metric in metrics],
            false_if_null(missing.is_scan_heavy()).alias("scan_heavy"),
        )
    )
