"""Table-level statistics and their age."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettune.functions.numeric import zero_if_null
from fleettune.functions.times import TimestampLike, days_since, timestamp_literal
from fleettune.operators.bags import union_all
from fleettune.sources.files import list_input_files
from fleettune.sources.schemas import TABLE_KEY


def table_statistics(
    tables: Mapping[str, DataFrame], as_of: TimestampLike
) -> DataFrame:
    """Compute row, column, file and byte counts of tables read directly from Parquet. No data columns are scanned."""
    return union_all(
        list_input_files(df).select(
            F.lit(name).alias("table_name"),
            df.agg(F.count("*")).scalar().alias("num_rows"),
            F.lit(len(df.columns)).alias("num_columns"),
            F.count("*").alias("file_count"),
            zero_if_null(F.sum("length")).alias("total_bytes"),
            timestamp_literal(as_of).alias("last_analyzed"),
        )
        for name, df in tables.items()
    )


def statistics_age(catalog: DataFrame, as_of: TimestampLike) -> DataFrame:
    """Report the age in days of each server's own table statistics, never-analyzed tables first, then the oldest."""
    report = catalog.select(
        *TABLE_KEY,
        "schema_name",
        "table_name",
        "num_rows",
        "blocks",
        "last_analyzed",
        days_since("last_analyzed", as_of).alias("days_since_analyzed"),
        "stale_stats",
    )
    return report.orderBy(
        "instance_id", F.desc_nulls_first("days_since_analyzed"), "object_id"
    )
