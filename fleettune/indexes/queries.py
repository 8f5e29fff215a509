"""Entry points that run index reports on a data directory. ``options`` are forwarded to the underlying report."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleettune.indexes import (
    catalog,
    column_use,
    health,
    missing,
    redundant,
    selection,
    sizes,
    unused,
)
from fleettune.sources.exports import good_lines, filter_latest_capture
from fleettune.sources.store import Store
from fleettune.sources.tables import read_table, read_tables


def index_key_columns(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List index key columns for the employee and order tables, with status and cardinality."""
    return catalog.index_key_columns(*_read_catalogs(spark, data_dir), **options)


def show_index(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List a table's indexes on every server, one row per key column, with the primary key first."""
    return catalog.table_index_keys(*_read_catalogs(spark, data_dir), **options)


def index_inventory(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List all key and included index columns for the main tables."""
    return catalog.index_inventory(*_read_catalogs(spark, data_dir), **options)


def index_definitions(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List the definition of each index in a schema."""
    return catalog.index_definitions(_read_index_catalog(spark, data_dir), **options)


def index_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each index segment's size and statistics from the latest capture, largest first."""
    return sizes.index_sizes(
        _read_index_catalog(spark, data_dir),
        _read_latest_view(spark, data_dir, "segments"),
    )


def index_table_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the index-to-table size ratio from the latest capture. A high ratio indicates over-indexing."""
    return sizes.index_table_ratio(
        *_read_catalogs(spark, data_dir), _read_latest_view(spark, data_dir, "segments")
    )


def missing_index_advice(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Report the top missing-index suggestions per capture, with their CREATE INDEX statements."""
    read_view = partial(good_lines, read_table(spark, data_dir, "view_exports"))
    return missing.missing_index_advice(
        read_view, read_table(spark, data_dir, "table_catalog"), **options
    )


def scan_heavy_tables(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find tables with frequent full scans, which may indicate a missing index."""
    return missing.scan_heavy_tables(
        read_table(spark, data_dir, "table_catalog"), **options
    )


def unindexed_filter_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find filter columns in full table scans that are not the leading key of any index."""
    cursors = read_table(spark, data_dir, "sql_cursors")
    return missing.unindexed_filter_columns(cursors, *_read_catalogs(spark, data_dir))


def join_sort_index_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find join and sort columns that are not the leading key of any index, with their statements' load metrics."""
    return column_use.join_sort_index_advice(
        read_table(spark, data_dir, "sql_cursors"), *_read_catalogs(spark, data_dir)
    )


def implicit_conversion_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find predicates that force an implicit conversion: numeric column vs. string, or text column vs. number."""
    tables = read_tables(
        spark, data_dir, ["sql_cursors", "table_catalog", "column_types"]
    )
    return column_use.implicit_conversion_scan(*tables.values())


def unused_indexes_by_writes(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Find indexes on the main tables with no reads in the latest capture, most updated first."""
    usage = _read_latest_view(spark, data_dir, "index_usage")
    return unused.unused_indexes_by_writes(
        _read_index_catalog(spark, data_dir), usage, **options
    )


def unused_indexes_by_io(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find named indexes in a schema with no reads or writes."""
    return unused.unused_indexes_by_io(_read_index_catalog(spark, data_dir), **options)


def unused_indexes_by_size(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find indexes in a schema that were never scanned, largest first."""
    return unused.unused_indexes_by_size(
        _read_index_catalog(spark, data_dir), **options
    )


def index_usage_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each monitored index was used during its monitoring period."""
    return unused.index_usage_flags(_read_index_catalog(spark, data_dir))


def monthly_index_usage(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Report each index's reads and updates between consecutive captures, flagging write-only indexes."""
    usage = good_lines(read_table(spark, data_dir, "view_exports"), "index_usage")
    return unused.monthly_index_usage(
        _read_index_catalog(spark, data_dir), usage, **options
    )


def index_fragmentation(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Report fragmentation and the recommended action for each index partition above the page threshold."""
    return health.index_fragmentation(_read_index_catalog(spark, data_dir), **options)


def index_deleted_share(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Report height, leaf counts and deleted-row percentage for analyzed indexes, regardless of status."""
    return health.index_deleted_share(_read_index_catalog(spark, data_dir), **options)


def index_health_sweep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each valid index's deleted-row percentage to the health table and return this run's rows."""
    with Store(spark, output_dir).publish() as draft:
        return health.record_health_sweep(draft, _read_index_catalog(spark, data_dir))


def maintenance_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend one maintenance action per index based on both fragmentation and deleted rows."""
    return health.maintenance_advice(_read_index_catalog(spark, data_dir))


def redundant_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find indexes that can be dropped because another index on the same table covers them."""
    return redundant.redundant_indexes(_read_index_catalog(spark, data_dir))


def workload_index_selection(spark: SparkSession, data_dir: str, **costs) -> DataFrame:
    """Select indexes to drop and create per server within a space budget. ``costs`` configures the cost model."""
    return selection.select_indexes(
        *_read_catalogs(spark, data_dir),
        partial(
            good_lines,
            filter_latest_capture(read_table(spark, data_dir, "view_exports")),
        ),
        read_table(spark, data_dir, "sql_cursors"),
        read_table(spark, data_dir, "column_types"),
        selection.CostModel(**costs),
    )


def _read_index_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "index_catalog")


def _read_catalogs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return _read_index_catalog(spark, data_dir), read_table(
        spark, data_dir, "table_catalog"
    )


def _read_latest_view(spark: SparkSession, data_dir: str, view: str) -> DataFrame:
    return good_lines(
        filter_latest_capture(read_table(spark, data_dir, "view_exports")), view
    )
