"""Disk space queries that read from a directory of input tables. ``options`` are passed to the report function."""

from pyspark.sql import DataFrame, SparkSession

from fleettune.sources.exports import good_lines
from fleettune.sources.tables import read_table
from fleettune.space import usage


def table_sizes(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the data, index and total size of each table in a schema, largest first."""
    return usage.table_sizes(read_table(spark, data_dir, "table_catalog"), **options)


def tablespace_usage(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the space usage of each tablespace at each capture."""
    return usage.tablespace_usage(
        *_load_data_files_and_free_space(spark, data_dir), **options
    )


def tablespace_growth_forecast(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Forecast each tablespace's growth rate and the number of days until it is full."""
    return usage.tablespace_growth_forecast(
        *_load_data_files_and_free_space(spark, data_dir), **options
    )


def _load_data_files_and_free_space(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    exports = read_table(spark, data_dir, "view_exports")
    return good_lines(exports, "data_files"), good_lines(exports, "free_space")
