import random
from datetime import timedelta

from fleettune.plans import queries
from fleettune.plans.bottlenecks import plan_bottlenecks
from fleettune.plans.checklist import plan_step_listing
from fleettune.plans.regressions import plan_regressions
from tests.support import (
    NOON,
    assert_matches_sql,
    collect_sorted_rows,
    append_table_file,
    collect_rows,
    physical_plan,
    table,
)


def test_misestimate_requires_both_row_counts_and_tenfold_difference(spark):
    expected = {
        (1, 10): True,
        (10, 99): False,
        (100, 10): True,
        (0, 9): False,
        (-5, 10): True,
        (None, 500): False,
    }
    expected |= {(2**63 - 1, 2**62): False, (2**63 - 1, 1): True, (None, None): False}
    steps = [
        {"step_id": n, "est_rows": est, "actual_rows": actual}
        for n, (est, actual) in enumerate(expected)
    ]
    steps_df = plan_step_listing(
        table(spark, "sql_cursors", [{"sql_id": "q", "plan_steps": steps}])
    )
    assert collect_sorted_rows(steps_df, "step_id", "is_misestimate") == list(
        enumerate(expected.values())
    )


def test_bottlenecks_handle_malformed_plans(spark, tmp_path):
    # Synthetic plans with step ID gaps, self or forward parent references, and null costs.
    rng = random.Random(6)

    def make_step(step_id):
        return {
            "step_id": step_id,
            "parent_id": rng.choice(
                [None, step_id - 1, step_id - 1, step_id - 2, rng.randrange(-2, 12)]
            ),
            "operation": rng.choice([None, "", "SORT", "HASH JOIN"]),
            "step_cost": rng.choice([None, *range(-1, 6)]),
        }

    plans = [
        [make_step(step_id) for step_id in rng.sample(range(-2, 12), rng.randrange(13))]
        for _ in range(300)
    ]
    append_table_file(
        tmp_path,
        "sql_cursors",
        [
            {"sql_id": str(n), "plan_steps": plan}
            for n, plan in enumerate([*plans, None])
        ],
    )
    bottlenecks_df = queries.plan_bottlenecks(spark, str(tmp_path))
    assert_matches_sql(bottlenecks_df, queries.plan_bottlenecks, str(tmp_path))
    assert "Exchange" not in physical_plan(bottlenecks_df)


def test_deep_plan_is_traversed_to_root(spark):
    steps = [
        {"step_id": n, "parent_id": n - 1, "operation": "X", "step_cost": 7}
        for n in range(5000)
    ]
    bottlenecks_df = plan_bottlenecks(
        table(spark, "sql_cursors", [{"sql_id": "q", "plan_steps": steps}])
    )
    assert collect_rows(
        bottlenecks_df, "step_id", "own_cost", "depth", "operation_path"
    ) == [(4999, 7, 4999, " > ".join("X" * 5000))]


def test_regression_requires_latest_plan_to_be_twice_as_slow(spark):
    # Each statement maps to its cursors' (plan hash, elapsed time, executions), oldest first.
    histories = {
        "exactly_twice": [(1, 1, 49), (2, 2, 49)],
        "just_under": [(1, 100, 1), (2, 199, 1)],
        "improved": [(1, 900, 1), (2, 100, 1)],
        "newest_never_ran": [(1, 100, 1), (2, 900, 1), (3, 0, 0)],
        "free_best": [(1, 0, 1), (2, 10, 1), (3, 900, 1)],
        "same_plan_again": [(2, 900, 1), (1, 100, 1), (2, 100, 1)],
    }
    rows = [
        {"sql_id": sql_id, "child_number": n, "loaded_at": NOON + timedelta(n)}
        | {
            "plan_hash": plan_hash,
            "elapsed_time": elapsed_time,
            "executions": executions,
        }
        for sql_id, history in histories.items()
        for n, (plan_hash, elapsed_time, executions) in enumerate(history)
    ]
    regressions = collect_sorted_rows(
        plan_regressions(table(spark, "sql_cursors", rows)),
        "sql_id",
        "current_plan_hash",
        "slowdown",
    )
    assert regressions == [
        ("exactly_twice", 2, 2.0),
        ("newest_never_ran", 2, 9.0),
        ("same_plan_again", 2, 5.0),
    ]
