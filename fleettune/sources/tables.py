"""Batch and streaming readers for the input tables."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from fleettune.sources.schemas import TABLES

# Approximate micro-batch size per core, so that a failure reprocesses one batch rather than the whole backlog.
BATCH_BYTES_PER_CORE = 256 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLES[name].ddl).parquet(f"{data_dir}/{name}.parquet")


def read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read several tables into a dict keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in names}


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, including files that arrive in its directory later."""
    # The default maxFileAge would skip a file that arrives with a week-old modification time.
    reader = spark.readStream.schema(TABLES[name].ddl).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger",
            BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    # The file source rejects a plain path to a single file, but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def create_records_df(
    spark: SparkSession, records: Iterable[Mapping], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few metadata records, such as job outcomes, without needing a Python worker."""
    schema = ArrayType(StructType.fromDDL(ddl))
    records_array = F.from_json(
        F.lit(json.dumps(list(records), default=str)), schema, {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(F.inline(records_array))
