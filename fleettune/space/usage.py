"""Table size and tablespace usage calculations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettune.functions.numeric import (
    bytes_to_mb,
    zero_if_null,
    percent,
    decimal_sum,
    widen_to_decimal,
)
from fleettune.functions.times import SECONDS_PER_DAY, epoch_seconds
from fleettune.operators.bags import union_all
from fleettune.sources.schemas import CAPTURE_KEY, TABLE_KEY

_TABLESPACE_CAPTURE_KEY = [*CAPTURE_KEY, "tablespace_name"]


def table_sizes(tables: DataFrame, schema: str = "companydb") -> DataFrame:
    """Return the data, index and total MB of a schema's tables, largest first. The total is rounded after summing."""
    report = tables.filter(F.col("schema_name") == schema).select(
        *TABLE_KEY,
        "table_name",
        bytes_to_mb("data_length").alias("data_mb"),
        bytes_to_mb("index_length").alias("index_mb"),
        bytes_to_mb(widen_to_decimal("data_length") + F.col("index_length")).alias(
            "total_mb"
        ),
        F.col("num_rows").alias("est_rows"),
    )
    return report.orderBy("instance_id", F.desc_nulls_last("total_mb"), "object_id")


def tablespace_usage(
    data_files: DataFrame, free_space: DataFrame, keep_full: bool = False
) -> DataFrame:
    """Return the total, used and free MB of each tablespace at each capture, highest utilization first.

    A completely full tablespace has no free extents, so the conventional report omits it. Set ``keep_full`` to
    include it with zero free space.
    """
    sizes = _aggregate_tablespace_bytes(data_files, free_space)
    if not keep_full:
        sizes = sizes.filter("has_extents")
    total_bytes = F.col("total_bytes")
    free_bytes = F.when(F.col("has_extents"), F.col("free_bytes")).otherwise(0)
    report = sizes.select(
        *_TABLESPACE_CAPTURE_KEY,
        bytes_to_mb(total_bytes).alias("total_mb"),
        bytes_to_mb(total_bytes - free_bytes).alias("used_mb"),
        bytes_to_mb(free_bytes).alias("free_mb"),
        percent(total_bytes - free_bytes, total_bytes).alias("pct_used"),
    )
    return report.orderBy(
        *CAPTURE_KEY, F.desc_nulls_first("pct_used"), "tablespace_name"
    )


def tablespace_growth_forecast(
    data_files: DataFrame, free_space: DataFrame, min_captures: int = 3
) -> DataFrame:
    """Estimate each tablespace's daily growth by least-squares regression, and the days until it is full at that rate.

    A slope within one byte per day of zero is treated as zero. ``days_until_full`` is null unless growth is positive.
    """
    free_bytes = zero_if_null("free_bytes")
    used_bytes = zero_if_null("total_bytes") - free_bytes
    epoch_days = epoch_seconds("captured_at").cast("double") / SECONDS_PER_DAY
    slope = F.regr_slope(used_bytes, epoch_days)
    trends = (
        _aggregate_tablespace_bytes(data_files, free_space)
        .groupBy("instance_id", "tablespace_name")
        .agg(
            F.count("*").alias("capture_count"),
            F.max_by(used_bytes, "captured_at").cast("long").alias("used_bytes"),
            F.max_by(free_bytes, "captured_at").cast("long").alias("free_bytes"),
            F.when(F.abs(slope) < 1, 0.0)
            .otherwise(slope)
            .alias("growth_bytes_per_day"),
        )
    )
    growth_rate = F.col("growth_bytes_per_day")
    return trends.filter(F.col("capture_count") >= min_captures).withColumn(
        "days_until_full", F.when(growth_rate > 0, F.col("free_bytes") / growth_rate)
    )


def _aggregate_tablespace_bytes(
    data_files: DataFrame, free_space: DataFrame
) -> DataFrame:
    """Sum the total and free bytes per capture for every tablespace that has a data file."""
    files = data_files.select(
        *_TABLESPACE_CAPTURE_KEY,
        F.col("bytes").alias("total_bytes"),
        F.lit(True).alias("is_file"),
    )
    extents = free_space.select(
        *_TABLESPACE_CAPTURE_KEY,
        F.col("bytes").alias("free_bytes"),
        F.lit(False).alias("is_file"),
    )
    sizes = (
        union_all([files, extents])
        .groupBy(*_TABLESPACE_CAPTURE_KEY)
        .agg(
            decimal_sum("total_bytes").alias("total_bytes"),
            decimal_sum("free_bytes").alias("free_bytes"),
            F.bool_or("is_file").alias("has_files"),
            F.bool_or(~F.col("is_file")).alias("has_extents"),
        )
    )
    return sizes.filter("has_files")
