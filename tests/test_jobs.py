"""Tests for persisted job output, failure recovery and idempotent reruns."""

import random
from datetime import timedelta

import pytest

from fleettune.commands import discover_commands
from fleettune.jobs import slow_log_review, vacuum_analyze
from fleettune.jobs.company_reports import company_reports_run
from fleettune.jobs.gather_stale import MODIFICATIONS_TABLE, gather_stale_run
from fleettune.jobs.index_build import index_build_run
from fleettune.jobs.index_monitoring import index_monitoring_run
from fleettune.jobs.index_strategy import index_strategy_run
from fleettune.jobs.layout_maintenance import layout_maintenance_run
from fleettune.jobs.partition_maintenance import (
    ARCHIVE,
    LIVE,
    partition_maintenance_run,
)
from fleettune.jobs.plan_review import plan_review_run
from fleettune.jobs.statistics_maintenance import statistics_maintenance_run
from fleettune.jobs.wait_analysis import wait_analysis_run
from fleettune.layouts import partitions
from fleettune.layouts.maintenance import RowMismatchError, verify_rows
from fleettune.sources.store import Draft
from fleettune.sources.tables import read_table
from tests.events import recorded_work
from tests.support import (
    NOON,
    assert_matches_sql,
    collect_sorted_rows,
    read_rows_by_file,
    append_table_file,
    collect_rows,
    read_table_rows,
    table,
)

STORED_REPORTS = {
    wait_analysis_run: [
        "top_waits",
        "waiting_sessions",
        "blocking_pairs",
        "latest_snapshot_waits",
        "file_io_latency",
    ],
    index_monitoring_run: ["index_sizes", "index_table_ratio"],
    index_strategy_run: [
        "index_inventory",
        "missing_index_advice",
        "disk_heavy_statements",
        "scan_heavy_tables",
        "unused_indexes_by_writes",
        "unused_indexes_by_io",
        "unused_indexes_by_size",
        "index_fragmentation",
    ],
    plan_review_run: ["expensive_statements"],
    company_reports_run: [
        "high_earners",
        "employee_department",
        "monthly_revenue",
        "customer_spend",
    ],
}


@pytest.mark.parametrize("job", STORED_REPORTS)
def test_rerun_overwrites_stored_reports(spark, tiny_dir, store, job):
    for _ in range(2):
        findings = job(spark, tiny_dir, store.root)
    assert_matches_sql(findings, job, tiny_dir)
    for name in STORED_REPORTS[job]:
        assert_matches_sql(
            store.read(name), discover_commands()[name], tiny_dir, any_order=True
        )


def test_index_build_reports_row_and_key_counts_per_layout(spark, rough_dir):
    employees = read_table_rows(rough_dir, "employees")
    orders = read_table_rows(rough_dir, "customer_orders")
    layouts = {
        "emp_email": (employees, ["email"]),
        "emp_dept": (employees, ["department_id"]),
        "emp_status": (employees, ["status"]),
        "emp_dept_status": (employees, ["department_id", "status"]),
        "emp_email_upper": (
            [{"email": row["email"] and row["email"].upper()} for row in employees],
            ["email"],
        ),
        "emp_lastname": (employees, ["last_name"]),
        "emp_active": (
            [row for row in employees if row["status"] == "Active"],
            ["department_id", "salary"],
        ),
        "ord_date_status": (orders, ["order_date", "status"]),
        "ord_covering": (orders, ["customer_id", "order_date", "status"]),
    }
    keys_by_layout = {
        name: [tuple(row[column] for column in key_columns) for row in rows]
        for name, (rows, key_columns) in layouts.items()
    }
    expected = [
        (name, len(keys), len(set(keys)), sum(None in key for key in keys))
        for name, keys in keys_by_layout.items()
    ]
    assert collect_sorted_rows(
        index_build_run(spark, rough_dir).drop("source_table")
    ) == sorted(expected)


def test_statistics_maintenance_is_idempotent(spark, tiny_dir, store):
    for _ in range(2):
        column_stats = statistics_maintenance_run(spark, tiny_dir, store.root)
    assert_matches_sql(column_stats, statistics_maintenance_run, tiny_dir)
    assert_matches_sql(
        store.read("key_statistics").drop("table_name"),
        discover_commands()["profile_keys"],
        tiny_dir,
    )
    for name in ("statistics_age", "tablespace_usage"):
        assert_matches_sql(
            store.read(name), discover_commands()[name], tiny_dir, any_order=True
        )

    histogram_totals = (
        store.read("histograms")
        .groupBy("table_name", "column_name", "kind")
        .sum("row_count")
    )
    assert collect_sorted_rows(histogram_totals) == collect_sorted_rows(
        column_stats.selectExpr(
            "table_name", "column_name", "histogram", "num_rows - num_nulls"
        )
    )
    assert store.read("table_statistics").count() == 4
    assert (
        collect_sorted_rows(store.read("rebuild_outcomes"), "outcome")
        == [("REBUILT",)] * 8
    )


def test_layout_maintenance_uses_cheapest_action_that_removes_fragmentation(
    spark, rough_dir, store
):
    outcomes = {
        row.key_name: row
        for row in layout_maintenance_run(spark, rough_dir, store.root).collect()
    }
    orders = read_table(spark, rough_dir, "customer_orders").drop("file_id")
    fragmentation_df = (
        discover_commands()["layout_health"](spark, rough_dir)
        .select("key_name", "fragmentation_pct")
        .distinct()
    )
    assert all(
        outcomes[key].fragmentation_pct == expected_pct
        for key, expected_pct in collect_rows(fragmentation_df)
    )
    assert (outcomes["order_id"].action, outcomes["customer_id"].action) == (
        "REORGANIZE",
        "REBUILD",
    )
    for key, outcome in outcomes.items():
        assert (
            outcome.row_count,
            outcome.rows_changed,
            outcome.fragmentation_after_pct,
        ) == (orders.count(), 0, 0)
        assert collect_sorted_rows(
            store.read(f"orders_by_{key}")
        ) == collect_sorted_rows(orders)
    assert (
        collect_sorted_rows(store.read("table_statistics"), "num_rows")
        == [(orders.count(),)] * 3
    )


def test_slow_log_review_resumes_after_failure_and_ignores_replayed_load(
    spark, tiny_dir, store, monkeypatch
):
    merge_load = slow_log_review.merge_load
    job = slow_log_review.slow_log_review_run

    def fail_in_second_load(draft, load):
        merge_load(draft, load)
        if draft.marks[slow_log_review.PROGRESS_TABLE]["finished"]:
            raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(slow_log_review, "merge_load", fail_in_second_load)
        job(spark, tiny_dir, store.root)
    assert store.current().marks[slow_log_review.PROGRESS_TABLE]["finished"] == 1
    assert_matches_sql(job(spark, tiny_dir, store.root, loads=2), job, tiny_dir)

    summary = collect_sorted_rows(store.read(slow_log_review.SUMMARY_TABLE))
    with store.publish() as draft:
        merge_load(draft, read_table(spark, tiny_dir, "statement_log"))
    assert collect_sorted_rows(store.read(slow_log_review.SUMMARY_TABLE)) == summary


def test_late_statement_updates_summary_for_its_event_date(spark, tmp_path, store):
    # The last file arrives out of order: its received_at is earlier than the previous file's.
    for statement_id, (duration_us, delay_days) in enumerate(
        [(2_000_000, 0), (4_000_000, 9), (3_000_000, 8.9)]
    ):
        statement = {
            "statement_id": statement_id,
            "duration_us": duration_us,
            "received_at": NOON + timedelta(delay_days),
        }
        append_table_file(tmp_path, "statement_log", [statement])
        report = slow_log_review.slow_log_review_run(spark, str(tmp_path), store.root)
    assert collect_rows(report, "log_date", "slow_count", "avg_ms") == [
        (NOON.date(), 3, 3000)
    ]


def test_vacuum_publishes_rows_statistics_and_counts_atomically(
    spark, store, monkeypatch
):
    orders = table(spark, "customer_orders", [{"order_id": n} for n in (3, 2, 1)])
    changes = [
        {"version_no": 1, "order_id": 2, "is_deleted": True},
        {"version_no": 2, "order_id": 1, "status": "New"},
    ]
    arguments = (
        store,
        "orders",
        orders,
        table(spark, "order_versions", changes + changes),
        ["order_id"],
        NOON,
    )

    def fail(*_):
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(vacuum_analyze, "analyze", fail)
        vacuum_analyze.vacuum_analyze(*arguments)
    assert store.current().table_names() == []

    (rows,) = read_rows_by_file(vacuum_analyze.vacuum_analyze(*arguments))
    assert [(row["order_id"], row["version_no"]) for row in rows] == [(1, 2), (3, None)]
    assert collect_rows(
        store.read(vacuum_analyze.VACUUM_LOG_TABLE), "versions_kept", "versions_removed"
    ) == [(2, 3)]
    assert collect_rows(store.read("table_statistics"), "num_rows") == [(2,)]
    assert store.read("column_statistics").count() == 6


def test_statistics_refresh_together_once_changes_exceed_threshold(
    spark, tmp_path, store
):
    def append_and_run(*versions):
        append_table_file(tmp_path, "order_versions", versions)
        statistics = gather_stale_run(spark, str(tmp_path), store.root)
        assert_matches_sql(statistics, gather_stale_run, str(tmp_path))
        order_stats = statistics.filter(
            "table_name = 'customer_orders' AND subject IN ('status', 'order_date,status')"
        )
        return collect_sorted_rows(
            store.read(MODIFICATIONS_TABLE), "changes", "is_stale"
        )[-1], collect_sorted_rows(order_stats, "kind", "row_count", "num_distinct")

    append_table_file(tmp_path, "employees", [{"employee_id": 1}])
    append_table_file(
        tmp_path,
        "customer_orders",
        [{"order_id": n, "status": "Old" if n else "Rare"} for n in range(20)],
    )
    deletes = [{"version_no": n, "order_id": n, "is_deleted": True} for n in range(3)]
    assert append_and_run(*deletes[:2] * 2) == (
        (2, False),
        [("FREQUENCY", 1, 1), ("FREQUENCY", 19, 1), ("KEY", 20, 2)],
    )
    assert append_and_run(deletes[2]) == (
        (3, True),
        [("FREQUENCY", 17, 1), ("KEY", 17, 1)],
    )
    release_number = store.current().number
    append_and_run(*deletes)
    assert store.current().number == release_number


def test_partition_maintenance_ingests_late_rows_compacts_and_archives(
    spark, tmp_path, store, monkeypatch
):
    def append_and_run(id_day_pairs, **options):
        statements = [
            {
                "statement_id": n,
                "started_at": NOON + timedelta(day),
                "received_at": NOON + timedelta(8),
            }
            for n, day in id_day_pairs
        ]
        append_table_file(tmp_path, "statement_log", statements)
        report = partition_maintenance_run(
            spark, str(tmp_path), store.root, loads=1, **options
        )
        return [
            (day.day, *rest)
            for day, *rest in collect_sorted_rows(
                report, "log_date", "tier", "row_count", "late_rows"
            )
        ]

    def list_files(table_name):
        return [
            (day.day, path)
            for day, path in collect_sorted_rows(
                partitions.list_partition_files(store.current(), table_name),
                "day",
                "path",
            )
        ]

    assert append_and_run([(1, 6), (2, 7), (3, 8)]) == [
        (16, "ARCHIVE", 1, 1),
        (17, "LIVE", 1, 1),
        (18, "LIVE", 1, 0),
    ]
    unchanged_file = list_files(LIVE)[1]
    original_replace = Draft.replace
    with monkeypatch.context() as patch, pytest.raises(RowMismatchError):
        patch.setattr(
            Draft,
            "replace",
            lambda draft, name, rows, **options: original_replace(
                draft, name, rows.limit(1), **options
            ),
        )
        append_and_run([(1, 6), (4, 6), (5, 7), (5, 7)])

    assert append_and_run([]) == [
        (16, "ARCHIVE", 2, 2),
        (17, "LIVE", 2, 2),
        (18, "LIVE", 1, 0),
    ]
    assert [day for day, _ in list_files(LIVE)] == [17, 18]
    assert append_and_run([(2, 7)], as_of="2025-04-01") == [
        (16, "ARCHIVE", 2, 2),
        (17, "ARCHIVE", 2, 2),
        (18, "LIVE", 1, 0),
    ]
    assert (list_files(LIVE), [day for day, _ in list_files(ARCHIVE)]) == (
        [unchanged_file],
        [16, 17],
    )


def test_partition_maintenance_shuffles_statement_text_only_once(
    spark, tmp_path, store
):
    # Use random synthetic statement text so that it does not compress.
    rng = random.Random(1)
    timestamps = {"started_at": NOON, "received_at": NOON}
    statements = [
        {"statement_id": n, "digest_text": rng.randbytes(500).hex(), **timestamps}
        for n in [None, *range(2000)]
    ]
    append_table_file(tmp_path, "statement_log", statements + statements[:20])
    with recorded_work(spark, tmp_path / "events") as metrics:
        partition_maintenance_run(spark, str(tmp_path), store.root, loads=1)
    expected = [(row["statement_id"], row["digest_text"]) for row in statements]
    assert (
        collect_sorted_rows(store.read(ARCHIVE), "statement_id", "digest_text")
        == expected
    )
    assert metrics.bytes_shuffled < 1.5 * sum(len(text) for _, text in expected)


def test_partition_maintenance_avoids_full_log_scan_per_load(spark, tmp_path, store):
    for day in range(3):
        timestamps = dict.fromkeys(["started_at", "received_at"], NOON + timedelta(day))
        append_table_file(
            tmp_path,
            "statement_log",
            [{"statement_id": 3 * n + day, **timestamps} for n in range(10_000)],
        )
    with recorded_work(spark, tmp_path / "events") as metrics:
        report = collect_sorted_rows(
            partition_maintenance_run(spark, str(tmp_path), store.root), "row_count"
        )
    assert report == [(10_000,)] * 3
    assert metrics.rows_read < 13 * 30_000


@pytest.mark.parametrize(
    "source, written",
    [
        ("(1, 2), (3, 4)", "(1, 4), (3, 2)"),
        ("(1, 1), (1, 1), (2, 2)", "(3, 3), (3, 3), (2, 2)"),
        ("(1, int(null))", "(int(null), 1)"),
        ("('ab', 'c')", "('a', 'bc')"),
        ("(1, array(1, null))", "(1, array(null, 1))"),
        (
            "(1, array(timestamp_ntz'2025-03-01 00:00:00.000001'))",
            "(1, array(timestamp_ntz'2025-03-01 00:00:00'))",
        ),
    ],
)
def test_verify_rows_detects_mismatch_with_equal_row_counts(spark, source, written):
    source, written = (spark.sql(f"VALUES {rows}") for rows in (source, written))
    verify_rows(source, source.repartition(2), "Copying")
    with pytest.raises(RowMismatchError):
        verify_rows(source, written, "Copying")
