"""Results that depend on sampled range partition bounds or row numbering must not change when stages are recomputed."""

import pytest

from fleettune.commands import discover_commands
from tests.support import assert_matches_sql


def simulate_executor_loss(spark) -> None:
    """Drop all shuffle outputs and cached blocks, as Spark does when the executors holding them are lost."""
    spark_context = spark.sparkContext._jsc
    spark_env = spark_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in spark_context.getPersistentRDDs().values():
        rdd.unpersist(True)


@pytest.mark.parametrize(
    "name",
    [
        "profile_keys",
        "profile_histograms",
        "slow_statement_wait_context",
        "layout_health",
    ],
)
def test_results_are_unchanged_after_executor_loss(
    spark, many_partitions, tiny_dir, name
):
    command = discover_commands()[name]
    result_df = command(spark, tiny_dir)
    result_df.collect()
    simulate_executor_loss(spark)
    assert_matches_sql(result_df, command, tiny_dir)
