"""Index size reports, computed from the storage segments of one capture per server.

Segments are matched to tables and indexes by server, schema and exact name. A partitioned object has
multiple segments.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettune.functions.numeric import (
    BYTES_PER_MB,
    bytes_to_mb,
    one_if_zero,
    zero_if_null,
    percent,
    decimal_sum,
)
from fleettune.operators.joins import join_aggregate, skew_aware_join
from fleettune.sources.schemas import INDEX_KEY, TABLE_KEY
from fleettune.sources.scratch import materialize

_SCHEMA_KEY = ["instance_id", "schema_name"]


def index_sizes(indexes: DataFrame, segments: DataFrame) -> DataFrame:
    """Return the size and statistics of each index segment, largest first."""
    sizes = segments.select(
        *_SCHEMA_KEY,
        F.col("segment_name").alias("index_name"),
        "export_id",
        (F.col("bytes") / BYTES_PER_MB).alias("size_mb"),
    )
    report = indexes.join(sizes, [*_SCHEMA_KEY, "index_name"]).select(
        *INDEX_KEY,
        "export_id",
        "table_name",
        "index_name",
        "index_type",
        "is_unique",
        "status",
        "size_mb",
        "num_rows",
        "distinct_keys",
        "clustering_factor",
        "last_analyzed",
    )
    return report.orderBy(
        "instance_id",
        F.desc_nulls_first("size_mb"),
        "object_id",
        "index_id",
        "export_id",
    )


def with_total_bytes(
    objects: DataFrame, segments: DataFrame, object_type: str
) -> DataFrame:
    """Add ``<object_type>_bytes``, the total segment size of ``<object_type>_name``, or null if it has no segments."""
    join_keys = [*_SCHEMA_KEY, f"{object_type}_name"]
    totals = _aggregate_segments(segments, object_type).select(
        *join_keys, F.col(f"{object_type}_bytes").cast("long")
    )
    return join_aggregate(objects, totals, join_keys, "left")


def index_table_ratio(
    indexes: DataFrame, tables: DataFrame, segments: DataFrame
) -> DataFrame:
    """Return index size as a percentage of table size, per table and table segment size, largest index total first.

    The result is equivalent to joining every table segment to every segment of the table's indexes, so an index is
    counted once per segment pair. To avoid that join fan-out, each side is pre-aggregated and the totals multiplied.
    """
    # Materialize because both sides read the segments, which may require parsing raw exports.
    segments = materialize(segments.select(*_SCHEMA_KEY, "segment_name", "bytes"))
    named_indexes = indexes.filter(F.col("index_name").isNotNull())
    sized_indexes = skew_aware_join(
        named_indexes,
        _aggregate_segments(segments, "index"),
        [*_SCHEMA_KEY, "index_name"],
        "left",
    )
    index_totals = sized_indexes.groupBy(*TABLE_KEY).agg(
        F.sum(F.coalesce("index_segments", F.lit(1))).alias("index_parts"),
        F.sum("index_bytes").alias("index_bytes"),
    )
    table_sizes = segments.groupBy(
        *_SCHEMA_KEY,
        F.col("segment_name").alias("table_name"),
        F.col("bytes").alias("table_bytes"),
    ).agg(F.count("*").alias("table_parts"))

    index_bytes = F.col("index_bytes") * F.col("table_parts")
    sized_tables = tables.join(table_sizes, [*_SCHEMA_KEY, "table_name"])
    report = sized_tables.join(index_totals, TABLE_KEY, "left").select(
        *TABLE_KEY,
        "table_bytes",
        "table_name",
        bytes_to_mb("table_bytes").alias("table_size_mb"),
        (zero_if_null("index_parts") * F.col("table_parts")).alias("num_indexes"),
        bytes_to_mb(index_bytes).alias("total_index_size_mb"),
        percent(index_bytes, one_if_zero("table_bytes")).alias("index_to_table_pct"),
    )
    return report.orderBy(
        "instance_id",
        F.desc_nulls_first("total_index_size_mb"),
        "object_id",
        "table_bytes",
    )


def _aggregate_segments(segments: DataFrame, object_type: str) -> DataFrame:
    return segments.groupBy(
        *_SCHEMA_KEY, F.col("segment_name").alias(f"{object_type}_name")
    ).agg(
        F.count("*").alias(f"{object_type}_segments"),
        decimal_sum("bytes").alias(f"{object_type}_bytes"),
    )
