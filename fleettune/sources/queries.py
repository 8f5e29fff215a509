"""Telemetry ingestion and export queries that read from a directory of input tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettune.concurrency import run_concurrently
from fleettune.operators.bags import union_all
from fleettune.sources.formats import FORMATS, read_export, write_export
from fleettune.sources.ingest import ingest_load, read_stored_lines
from fleettune.sources.loads import apply_in_loads
from fleettune.sources.schemas import CURSOR_KEY
from fleettune.sources.scratch import new_scratch_path
from fleettune.sources.store import Store
from fleettune.sources.tables import read_table


def telemetry_export_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new view exports into typed tables, quarantine invalid lines, and return every stored line's outcome."""
    store = Store(spark, output_dir)
    exports = read_table(spark, data_dir, "view_exports")
    apply_in_loads(store, "export_loads", exports, ingest_load, loads=1)
    return read_stored_lines(store.current())


def export_format_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the statement cache to a new directory as CSV, JSON and Parquet, and read all three back."""
    export_dir = new_scratch_path(spark, "exports", output_dir)
    cursors = read_table(spark, data_dir, "sql_cursors").select(
        *CURSOR_KEY, "sql_text", "loaded_at", "executions", "elapsed_time"
    )
    run_concurrently(
        spark,
        [partial(write_export, cursors, f"{export_dir}/{fmt}", fmt) for fmt in FORMATS],
    )
    return union_all(
        read_export(spark, f"{export_dir}/{fmt}", fmt, cursors.schema).select(
            F.lit(fmt).alias("format"), "*"
        )
        for fmt in FORMATS
    )
