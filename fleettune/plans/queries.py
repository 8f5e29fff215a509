"""Entry points that run the plan reports on a data directory. ``options`` are forwarded to the underlying report."""

from pyspark.sql import DataFrame, SparkSession

from fleettune.plans import bottlenecks, checklist, regressions
from fleettune.sources.tables import read_table


def plan_warnings(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count the problematic and efficient operations in every cached plan."""
    return checklist.plan_warnings(
        read_table(spark, data_dir, "sql_cursors"), **options
    )


def plan_trouble_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the tables with full scans or cardinality misestimates, with a recommendation for each."""
    cursors = read_table(spark, data_dir, "sql_cursors")
    return checklist.plan_trouble_by_table(
        cursors, read_table(spark, data_dir, "table_catalog")
    )


def plan_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most expensive step of every plan and its path from the root."""
    return bottlenecks.plan_bottlenecks(read_table(spark, data_dir, "sql_cursors"))


def plan_regressions(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Report the statements whose latest plan is at least twice as slow as an earlier one."""
    return regressions.plan_regressions(
        read_table(spark, data_dir, "sql_cursors"), **options
    )
