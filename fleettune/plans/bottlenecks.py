"""Find the step with the highest exclusive cost in each execution plan.

A step's ``parent_id`` is followed only if it is lower than its own ``step_id``, so a malformed plan cannot form a
cycle. Each plan is sorted and aggregated within its own row, which needs no shuffle and has no depth limit.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettune.sources.schemas import CURSOR_KEY


def plan_bottlenecks(cursors_df: DataFrame) -> DataFrame:
    """Return each cursor's step with the highest exclusive cost, with its depth and operation path.

    A step's reported cost includes its children's, so their costs are subtracted to get ``own_cost``. Steps with a
    null cost are excluded, and ties are broken by the lowest ``step_id``.
    """
    # Generators evaluate each array aggregate once, regardless of how many of its fields are used.
    costliest_df = cursors_df.select(
        *CURSOR_KEY, "plan_steps", F.inline(F.array_compact(F.array(_costliest_step())))
    )
    ancestry_df = costliest_df.select(
        "*", F.inline(F.array(_ancestry(F.col("step_id"))))
    )
    step = F.get(
        F.filter("plan_steps", lambda entry: entry.step_id == F.col("step_id")), 0
    )
    return ancestry_df.select(
        *CURSOR_KEY,
        "step_id",
        step.operation.alias("operation"),
        step.table_name.alias("table_name"),
        "own_cost",
        "depth",
        "operation_path",
    )


def _costliest_step() -> Column:
    """Return ``(step_id, own_cost)`` for the step with the highest exclusive cost, or null if no step has a cost."""

    def make_entry(step_id: Column, is_own: bool, cost: Column) -> Column:
        return F.struct(
            step_id.alias("step_id"), F.lit(is_own).alias("is_own"), cost.alias("cost")
        )

    steps_with_cost = F.filter("plan_steps", lambda step: step.step_cost.isNotNull())
    child_steps = F.filter(steps_with_cost, lambda step: step.parent_id < step.step_id)
    # Sorting places each step's cost immediately after the negated costs of its children.
    cost_entries = F.sort_array(
        F.concat(
            F.transform(
                child_steps,
                lambda step: make_entry(step.parent_id, False, -step.step_cost),
            ),
            F.transform(
                steps_with_cost,
                lambda step: make_entry(step.step_id, True, step.step_cost),
            ),
        )
    )

    def accumulate_cost(acc: Column, entry: Column) -> Column:
        running_cost = entry.cost + F.when(
            acc.open.step_id == entry.step_id, acc.open.own_cost
        ).otherwise(0)
        current_step = F.struct(
            entry.step_id.alias("step_id"), running_cost.alias("own_cost")
        )
        is_new_max = entry.is_own & (
            acc.best.isNull() | (running_cost > acc.best.own_cost)
        )
        return F.struct(
            current_step.alias("open"),
            F.when(is_new_max, current_step).otherwise(acc.best).alias("best"),
        )

    step_type = "struct<step_id: bigint, own_cost: bigint>"
    return F.aggregate(
        cost_entries,
        F.lit(None).cast(f"struct<open: {step_type}, best: {step_type}>"),
        accumulate_cost,
    ).best


def _ancestry(step_id: Column) -> Column:
    """Compute a step's ``depth`` and ``operation_path``. In descending id order, each ancestor follows its child."""

    def make_state(next_step_id: Column, depth: Column, path: Column) -> Column:
        return F.struct(
            next_step_id.alias("wanted"),
            depth.alias("depth"),
            path.alias("operation_path"),
        )

    def visit_step(acc: Column, step: Column) -> Column:
        path = F.concat_ws(
            " > ", F.coalesce(step.operation, F.lit("")), acc.operation_path
        )
        return F.when(
            step.step_id == acc.wanted, make_state(step.parent_id, acc.depth + 1, path)
        ).otherwise(acc)

    initial_state = make_state(
        step_id, F.lit(-1).cast("long"), F.lit(None).cast("string")
    )
    return F.aggregate(F.sort_array("plan_steps", asc=False), initial_state, visit_step)
