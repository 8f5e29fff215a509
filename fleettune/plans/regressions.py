"""Detection of execution plan regressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettune.functions.numeric import widen_to_decimal
from fleettune.sources.schemas import STATEMENT_KEY


def plan_regressions(cursors: DataFrame, slowdown: int = 2) -> DataFrame:
    """Find statements whose latest plan takes at least ``slowdown`` times as long per execution as their fastest.

    Cursors with the same ``plan_hash`` are aggregated into one plan. Cursors with no executions are ignored.
    """
    plans = (
        cursors.filter(F.col("executions") > 0)
        .groupBy(*STATEMENT_KEY, "plan_hash")
        .agg(
            F.sum("elapsed_time").alias("elapsed"),
            F.sum("executions").alias("runs"),
            F.max(F.struct("loaded_at", "child_number")).alias("recency"),
        )
    )
    plan = F.struct("plan_hash", "elapsed", "runs")
    mean_elapsed = F.col("elapsed").cast("decimal(19,0)") / F.col("runs").cast(
        "decimal(19,0)"
    )
    # No need to exclude the current plan from the minimum: if it is the fastest, there is no regression.
    plan_pairs = plans.groupBy(*STATEMENT_KEY).agg(
        F.max_by(plan, "recency").alias("current"),
        F.min_by(plan, F.struct(mean_elapsed, "plan_hash")).alias("best"),
    )

    def avg_elapsed(name: str) -> Column:
        return F.col(f"{name}.elapsed") / F.col(f"{name}.runs")

    # Cross-multiply so that division rounding cannot affect a ratio exactly at the threshold.
    current = widen_to_decimal("current.elapsed") * F.col("best.runs")
    best = widen_to_decimal("best.elapsed") * F.col("current.runs")
    plan_changed = F.col("current.plan_hash") != F.col("best.plan_hash")
    return plan_pairs.filter(
        plan_changed & (best > 0) & (current >= best * slowdown)
    ).select(
        *STATEMENT_KEY,
        F.col("current.plan_hash").alias("current_plan_hash"),
        F.col("best.plan_hash").alias("best_plan_hash"),
        avg_elapsed("current").alias("current_avg_us"),
        avg_elapsed("best").alias("best_avg_us"),
        (avg_elapsed("current") / avg_elapsed("best")).alias("slowdown"),
    )
