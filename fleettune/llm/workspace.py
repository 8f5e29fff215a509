"""Staging tables for multi-step jobs, stored in shared scratch storage."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from fleettune.sources.scratch import Stage, staging

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# The tables hold text and hashes, which do not benefit from dictionary encoding.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.enable.dictionary": False}


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function that writes a DataFrame to Parquet and reads it back. The tables are deleted on exit.

    A staged result survives executor loss and is never recomputed, so eager shuffle file cleanup is enabled. A job
    then needs only enough local disk for its largest step, rather than for all steps combined.
    """
    # Only the context that enabled the setting disables it again, so contexts can nest or overlap.
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_SETTING) == "false"
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with staging(spark, **_PARQUET_OPTIONS) as stage:
            yield stage
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")
