"""Execution plan checks that count problematic and efficient operations among a plan's steps.

Each plan is stored as an array on its cursor's row, so checking it needs no shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettune.functions.numeric import zero_if_null, integer_divide
from fleettune.sources.schemas import CURSOR_KEY, TABLE_KEY

# Operation names as reported by the database servers.
FULL_SCAN = "TABLE ACCESS FULL"
CARTESIAN_JOIN = "CARTESIAN JOIN"
SORT_PREFIX = "SORT"
GOOD_OPERATIONS = ("INDEX RANGE SCAN", "INDEX UNIQUE SCAN", "HASH JOIN", "NESTED LOOPS")

HIGH_COST = 10_000
MISESTIMATE_FACTOR = 10

_WARNINGS = (
    "full_scans",
    "high_cost_steps",
    "cartesian_joins",
    "sorts",
    "misestimates",
)


def select_step_fields(*fields: str) -> Column:
    """Project ``plan_steps`` to the given fields. A lambda over whole steps would prevent nested schema pruning."""
    return F.arrays_zip(*[F.col("plan_steps")[name].alias(name) for name in fields])


def is_full_scan(step: Column) -> Column:
    """Return whether the step is a full table scan, which suggests a missing index."""
    return step.operation == FULL_SCAN


def is_misestimate(step: Column) -> Column:
    """Return whether estimated and actual rows (floored at 1) differ by 10x or more, suggesting stale statistics."""
    larger = F.greatest(step.est_rows, step.actual_rows, F.lit(1))
    smaller = F.greatest(F.least(step.est_rows, step.actual_rows), F.lit(1))
    # greatest and least skip nulls, so if one row count is missing the other is compared with itself.
    return integer_divide(larger, smaller) >= MISESTIMATE_FACTOR


def count_steps(predicate: Callable[[Column], Column], steps: Column) -> Column:
    """Count the steps that match the predicate. A null plan counts as 0."""
    return zero_if_null(F.array_size(F.filter(steps, predicate))).cast("long")


def step_counts(high_cost: int = HIGH_COST) -> dict[str, Column]:
    """Return a count over ``plan_steps`` for each check, keyed by column name. A step may match several checks."""
    predicates = {
        "step_count": lambda step: step.isNotNull(),
        "full_scans": is_full_scan,
        "high_cost_steps": lambda step: step.step_cost > high_cost,
        "cartesian_joins": lambda step: step.operation == CARTESIAN_JOIN,
        "sorts": lambda step: step.operation.startswith(SORT_PREFIX),
        "misestimates": is_misestimate,
        "good_steps": lambda step: step.operation.isin(*GOOD_OPERATIONS),
    }
    steps = select_step_fields("operation", "step_cost", "est_rows", "actual_rows")
    return {
        name: count_steps(predicate, steps) for name, predicate in predicates.items()
    }


def plan_warnings(cursors: DataFrame, high_cost: int = HIGH_COST) -> DataFrame:
    """Return the step counts and a ``has_warning`` flag for every cursor that has a plan."""
    counts = step_counts(high_cost)
    with_counts = cursors.filter(F.size("plan_steps.operation") > 0).withColumns(counts)
    return with_counts.select(
        *CURSOR_KEY, *counts, (F.greatest(*_WARNINGS) > 0).alias("has_warning")
    )


def plan_step_listing(cursors: DataFrame) -> DataFrame:
    """Explode plans into one row per step, with estimated and actual row counts."""
    steps = cursors.select(*CURSOR_KEY, F.explode("plan_steps").alias("step"))
    return steps.select(
        *CURSOR_KEY, "step.*", is_misestimate(F.col("step")).alias("is_misestimate")
    )


def plan_trouble_by_table(cursors: DataFrame, tables: DataFrame) -> DataFrame:
    """Aggregate full scans and misestimates per table, with affected cursors, elapsed time and a recommendation."""
    steps = select_step_fields("operation", "table_name", "est_rows", "actual_rows")
    issues = cursors.withColumn(
        "trouble",
        F.filter(steps, lambda step: is_full_scan(step) | is_misestimate(step)),
    )
    issues = issues.withColumn(
        "table_name", F.explode(F.array_distinct("trouble.table_name"))
    )
    table_steps = F.filter(
        "trouble", lambda step: step.table_name == F.col("table_name")
    )
    join_keys = ["instance_id", "schema_name", "table_name"]
    totals = issues.groupBy(*join_keys).agg(
        F.sum(count_steps(is_full_scan, table_steps)).alias("full_scans"),
        F.sum(count_steps(is_misestimate, table_steps)).alias("misestimates"),
        F.count("*").alias("cursor_count"),
        F.sum("elapsed_time").alias("elapsed_time"),
    )

    needs_stats = (F.col("stale_stats") == "YES") | F.col("last_analyzed").isNull()
    advice = (
        F.when((F.col("misestimates") > 0) & needs_stats, "GATHER STATISTICS")
        .when(F.col("full_scans") > 0, "REVIEW INDEXES")
        .otherwise("REVIEW PLANS")
    )
    return tables.join(totals, join_keys).select(
        *TABLE_KEY,
        "schema_name",
        "table_name",
        "full_scans",
        "misestimates",
        "cursor_count",
        "elapsed_time",
        advice.alias("advice"),
    )
