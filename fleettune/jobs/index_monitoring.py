"""Monitor index size and health across all servers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettune.indexes import health, sizes
from fleettune.sources.exports import good_lines, filter_latest_capture
from fleettune.sources.schemas import INDEX_KEY
from fleettune.sources.scratch import staged
from fleettune.sources.store import Store
from fleettune.sources.tables import read_table

WORKLIST_TABLE = "rebuild_worklist"


def index_monitoring_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write index sizes and ratios, record a health check, and return the indexes to rebuild with their sizes."""
    indexes = read_table(spark, data_dir, "index_catalog")
    tables = read_table(spark, data_dir, "table_catalog")
    segment_records = good_lines(
        filter_latest_capture(read_table(spark, data_dir, "view_exports")), "segments"
    )

    with staged(spark, segment_records) as segments, Store(
        spark, output_dir
    ).publish() as draft:
        health_results = health.record_health_sweep(draft, indexes)
        draft.replace_all(
            {
                "index_sizes": sizes.index_sizes(indexes, segments),
                "index_table_ratio": sizes.index_table_ratio(indexes, tables, segments),
                WORKLIST_TABLE: _build_worklist(health_results, indexes, segments),
            }
        )
    return draft.read(WORKLIST_TABLE)


def _build_worklist(
    health_results: DataFrame, indexes: DataFrame, segments: DataFrame
) -> DataFrame:
    to_rebuild = (
        health_results.filter(F.col("action") == health.REBUILD)
        .select(*INDEX_KEY, "pct_deleted")
        .join(indexes, INDEX_KEY)
    )
    with_sizes = sizes.with_total_bytes(
        sizes.with_total_bytes(to_rebuild, segments, "index"), segments, "table"
    )
    return with_sizes.select(
        *INDEX_KEY,
        "schema_name",
        "table_name",
        "index_name",
        "pct_deleted",
        "index_bytes",
        "table_bytes"
    )
