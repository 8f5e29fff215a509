import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleettune.statements import cache, log, queries
from fleettune.statements.duration_model import unusually_slow_runs
from tests.support import (
    NOON,
    collect_sorted_rows,
    collect_rows,
    read_table_rows,
    table,
)

LAST_WEEK = datetime(2025, 3, 24)


def read_distinct_statements(data_dir) -> list[dict]:
    return list(
        {
            row["statement_id"]: row
            for row in read_table_rows(data_dir, "statement_log")
        }.values()
    )


def test_null_in_one_slow_condition_does_not_affect_the_other(spark):
    cases = [
        (1_000_000, True),
        (1_000_001, None),
        (None, False),
        (1_000_001, False),
        (None, None),
    ]
    rows = [
        {"statement_id": n, "duration_us": duration, "used_index": used_index}
        for n, (duration, used_index) in enumerate(cases)
    ]
    statements_df = table(spark, "statement_log", rows + rows)
    reasons = collect_sorted_rows(
        log.slow_statements(statements_df), "statement_id", "reason"
    )
    assert reasons == [(1, "duration"), (2, "no_index"), (3, "both")]
    assert collect_sorted_rows(
        log.slow_statements(statements_df, unindexed=False), "statement_id"
    ) == [(1,), (3,)]


def test_expensive_statements_rank_by_rounded_mean_then_id(spark):
    elapsed_by_id = {"b": 10_049_999, "a": 9_950_000, "c": 10_050_000}
    common_fields = {"executions": 10, "sql_text": "𝒳" * 150}
    rows = [
        {"sql_id": sql_id, "elapsed_time": elapsed, **common_fields}
        for sql_id, elapsed in elapsed_by_id.items()
    ]
    ranked_df = cache.expensive_statements(
        table(spark, "sql_cursors", [*rows, {"sql_id": "rare", "executions": 5}])
    )
    expected = [(rank, sql_id, "𝒳" * 100) for rank, sql_id in enumerate("cab", start=1)]
    assert collect_sorted_rows(ranked_df, "rank_no", "sql_id", "sql_text") == expected


def test_approximate_percentiles_are_within_rank_error_bound(spark, rough_dir):
    durations = defaultdict(list)
    for row in read_distinct_statements(rough_dir):
        if row["duration_us"] is not None:
            durations[row["digest_text"]].append(row["duration_us"])
    result = collect_rows(queries.digest_latency_percentiles(spark, rough_dir))
    assert len(result) == len(durations)
    for digest, executions, *estimates, max_duration in result:
        values = sorted(durations[digest])
        assert (executions, max_duration) == (len(values), values[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert (
                min(abs(rank - quantile * executions) for rank in ranks)
                <= 0.002 * executions + 1
            )


def test_percentiles_stay_accurate_when_merging_many_sketches(spark):
    count = 200_003
    single_digest_df = spark.range(count, numPartitions=16).select(
        F.col("id").alias("statement_id"),
        F.lit("hot").alias("digest_text"),
        (F.col("id") * 7919 % count).alias("duration_us"),
    )
    ((*estimates,),) = collect_rows(
        log.digest_latency_percentiles(single_digest_df), "p50_us", "p95_us", "p99_us"
    )
    assert estimates == pytest.approx(
        [0.5 * count, 0.95 * count, 0.99 * count], abs=0.002 * count
    )


def test_duration_model_beats_linear_baseline_on_holdout_week(spark, rough_dir):
    valid_rows = [
        row
        for row in read_distinct_statements(rough_dir)
        if None not in (row["duration_us"], row["rows_examined"])
    ]
    log_rows_examined, log_duration = (
        np.log1p([row[name] for row in valid_rows])
        for name in ("rows_examined", "duration_us")
    )
    is_holdout = np.array([row["started_at"] >= LAST_WEEK for row in valid_rows])
    baseline_coeffs = np.polyfit(
        log_rows_examined[~is_holdout], log_duration[~is_holdout], 1
    )
    baseline_mse = np.mean(
        (
            log_duration[is_holdout]
            - np.polyval(baseline_coeffs, log_rows_examined[is_holdout])
        )
        ** 2
    )

    scored = queries.statement_duration_model(spark, rough_dir).collect()
    assert len(scored) == is_holdout.sum()
    assert (
        np.mean([(row.actual_log - row.predicted_log) ** 2 for row in scored])
        < baseline_mse
    )
    assert all(
        row.unusually_slow == (row.actual_log - row.predicted_log > math.log(10))
        for row in scored
    )


def test_holdout_runs_do_not_leak_into_training(spark):
    def make_run(statement_id, day, duration, instance_id=1):
        timing = {
            "started_at": NOON + timedelta(day),
            "duration_us": duration,
            "rows_examined": 5,
        }
        return {"statement_id": statement_id, "instance_id": instance_id, **timing}

    train_rows = [make_run(1, -1, 99), make_run(2, -1, 99)]
    holdout_rows = [make_run(3, 0, 99), make_run(4, 1, 5000, 2), make_run(5, 1, -1)]
    runs_df = table(spark, "statement_log", train_rows + holdout_rows)
    scored = collect_sorted_rows(
        unusually_slow_runs(runs_df, NOON),
        "statement_id",
        "predicted_log",
        "unusually_slow",
    )
    assert scored == [
        (3, pytest.approx(math.log(100)), False),
        (4, pytest.approx(math.log(100)), True),
    ]
    assert unusually_slow_runs(runs_df, NOON - timedelta(2)).isEmpty()
