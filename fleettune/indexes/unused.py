"""Find indexes that incur storage and write costs but are never read. Usage counters differ by database engine."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleettune.functions import as_list
from fleettune.functions.numeric import zero_if_null
from fleettune.functions.text import format_size
from fleettune.indexes.catalog import MAIN_TABLES, enforces_constraint, is_index
from fleettune.sources.schemas import INDEX_KEY

# The database_id that identifies the catalog's own database in usage records.
CATALOG_DATABASE = 1

_READ_COUNTERS = ("user_seeks", "user_scans", "user_lookups")


def unused_indexes_by_writes(
    indexes: DataFrame,
    usage: DataFrame,
    table_names: Sequence[str] = MAIN_TABLES,
    database_id: int = CATALOG_DATABASE,
) -> DataFrame:
    """Return the given tables' indexes that have no reads or no record in ``usage``, most updated first."""
    table_indexes = indexes.filter(
        F.col("table_name").isin(as_list(table_names)) & is_index()
    )
    seeks, scans, lookups = (zero_if_null(counter) for counter in _READ_COUNTERS)
    return (
        table_indexes.join(
            usage.filter(F.col("database_id") == database_id), INDEX_KEY, "left"
        )
        .filter((seeks == 0) & (scans == 0) & (lookups == 0))
        .select(
            *INDEX_KEY,
            "export_id",
            "table_name",
            "index_name",
            "index_type",
            *_READ_COUNTERS,
            "user_updates",
            "last_user_seek",
            "last_user_scan",
        )
        .orderBy(
            "instance_id",
            zero_if_null("user_updates").desc(),
            "object_id",
            "index_id",
            "export_id",
        )
    )


def unused_indexes_by_io(indexes: DataFrame, schema: str = "companydb") -> DataFrame:
    """Return the named indexes in ``schema`` that have never been accessed."""
    is_unused = F.col("index_name").isNotNull() & (F.col("index_io.count_star") == 0)
    report = indexes.filter((F.col("schema_name") == schema) & is_unused).select(
        *INDEX_KEY,
        F.col("schema_name").alias("db_name"),
        "table_name",
        "index_name",
        F.col("index_io.count_star").alias("total_accesses"),
        "index_io.count_read",
        "index_io.count_write",
    )
    return report.orderBy(
        "instance_id", "table_name", "index_name", "object_id", "index_id"
    )


def unused_indexes_by_size(indexes: DataFrame, schema: str = "public") -> DataFrame:
    """Return the indexes in ``schema`` that have never been scanned, largest first."""
    unscanned = indexes.filter((F.col("schema_name") == schema) & is_never_scanned())
    return unscanned.orderBy(
        "instance_id", F.desc_nulls_first("size_bytes"), "object_id", "index_id"
    ).select(
        *INDEX_KEY,
        "schema_name",
        "table_name",
        "index_name",
        F.col("idx_scan").alias("times_used"),
        format_size("size_bytes").alias("index_size"),
    )


def is_never_scanned() -> Column:
    """Return whether the index's scan count is zero. A null count is treated as unknown, not 0."""
    return F.col("idx_scan") == 0


def index_usage_flags(indexes: DataFrame) -> DataFrame:
    """Return the monitoring state, used flag and monitoring period of each index ever monitored, unused first."""
    monitored = indexes.filter(F.col("object_usage").isNotNull())
    report = monitored.select(*INDEX_KEY, "index_name", "table_name", "object_usage.*")
    sort_keys = [F.asc_nulls_last("used"), F.asc_nulls_last("index_name")]
    return report.orderBy("instance_id", *sort_keys, "object_id", "index_id")


def usage_totals(usage: DataFrame, database_id: int = CATALOG_DATABASE) -> DataFrame:
    """Sum ``reads`` and ``updates`` since server startup per index and capture, treating nulls as 0."""
    return (
        usage.filter(F.col("database_id") == database_id)
        .groupBy(*INDEX_KEY, "captured_at")
        .agg(
            F.sum(sum(zero_if_null(counter) for counter in _READ_COUNTERS)).alias(
                "reads"
            ),
            F.sum(zero_if_null("user_updates")).alias("updates"),
        )
    )


def monthly_index_usage(
    indexes: DataFrame, usage: DataFrame, database_id: int = CATALOG_DATABASE
) -> DataFrame:
    """Return each index's read and update deltas since its previous capture.

    A counter decrease indicates a server restart, so the new totals are used as the deltas. ``drop_candidate`` flags
    an index that was written but not read, unless it enforces a constraint.
    """
    # The window runs over usage_totals, which aggregates the usage records to one row per index and capture.
    window = Window.partitionBy(*INDEX_KEY).orderBy("captured_at")
    previous = F.lag(F.struct("captured_at", "reads", "updates")).over(window)
    capture_pairs = (
        usage_totals(usage, database_id)
        .withColumn("previous", previous)
        .filter(F.col("previous").isNotNull())
    )
    was_reset = (F.col("reads") < F.col("previous.reads")) | (
        F.col("updates") < F.col("previous.updates")
    )

    def compute_delta(counter: str) -> Column:
        return F.col(counter) - F.when(was_reset, 0).otherwise(
            F.col(f"previous.{counter}")
        )

    is_write_only = (compute_delta("reads") == 0) & (compute_delta("updates") > 0)
    return capture_pairs.join(indexes, INDEX_KEY).select(
        *INDEX_KEY,
        "captured_at",
        "index_name",
        F.col("previous.captured_at").alias("previous_captured_at"),
        compute_delta("reads").alias("reads_gained"),
        compute_delta("updates").alias("updates_gained"),
        was_reset.alias("was_reset"),
        (is_write_only & is_index() & ~enforces_constraint()).alias("drop_candidate"),
    )
