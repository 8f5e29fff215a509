"""Test report output for a small synthetic server against hand-calculated expected values."""

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from fleettune.commands import discover_commands
from tests.support import NOON, make_export_rows, append_table_file, collect_rows

TUNED_AT = datetime(2025, 3, 17)
FULL_SCAN = "TABLE ACCESS FULL"


def statement_log() -> list[dict]:
    runs = [("a", NOON, us) for us in (1000, 2000, 3000, 4000, 5000, None)] + [
        ("a", TUNED_AT, 1000)
    ] * 5
    runs += [(None, NOON, 9001), (None, NOON, 9002), ("untimed", NOON, None)]
    rows = [
        {
            "statement_id": i,
            "schema_name": "companydb",
            "digest_text": digest,
            "started_at": ts,
            "duration_us": us,
        }
        for i, (digest, ts, us) in enumerate(runs)
    ]
    return [*rows, rows[0], rows[0] | {"statement_id": 99, "schema_name": "CompanyDB"}]


def wait_history() -> list[dict]:
    counters_by_event = {
        ("read", "I/O"): [(1, 1_000_000), (3, 4_000_000), (7, 10_000_000)],
        # The wait count decreases in the last snapshot, which is treated as a counter reset.
        ("lock", "Lock"): [(1, 1_000_000), (2, 2_000_000), (0, 2_000_000)],
        ("sleep", "Idle"): [(1, 10**9), (2, 2 * 10**9), (3, 3 * 10**9)],
    }
    snap_times = [NOON, TUNED_AT - timedelta(seconds=1), TUNED_AT]
    return [
        {
            "snap_id": snap_id,
            "snap_time": snap_times[snap_id],
            "event_name": event,
            "wait_class": wait_class,
        }
        | {"total_waits": total_waits, "time_waited_micro": waited_us}
        for (event, wait_class), counters in counters_by_event.items()
        for snap_id, (total_waits, waited_us) in enumerate(counters)
    ]


def session_samples() -> list[dict]:
    lock_wait_fields = {"status": "ACTIVE", "username": "app", "wait_class": "Lock"}
    blocked_sessions = [
        {
            "sid": sid,
            "blocking_session": blocker_sid,
            "seconds_in_wait": 10 * sid,
            **lock_wait_fields,
        }
        for sid, blocker_sid in [(2, 1), (3, 2), (4, 404)]
    ]
    return [
        {"sid": 1, "serial_no": 77},
        *blocked_sessions,
        blocked_sessions[0],
        {"instance_id": 2, "sid": 1},
    ]


def sql_cursors() -> list[dict]:
    plan_steps = [
        {"step_id": 0, "operation": "SORT ORDER BY"},
        {
            "step_id": 1,
            "operation": FULL_SCAN,
            "table_name": "Orders",
            "est_rows": 0,
            "actual_rows": 9,
        },
        {
            "step_id": 2,
            "operation": "INDEX RANGE SCAN",
            "table_name": "Employees",
            "est_rows": 0,
            "actual_rows": 10,
        },
    ]
    sql_text = """select total from Orders o join Employees e on o.id = e.boss /* code = 1 */
        where id='7' and id <> /* ' */ '8' and o.code = 5 and code = 5x and 'code = 6' > code
        order by Total for update"""
    base_cursor = {
        "sql_id": "q",
        "schema_name": "public",
        "sql_text": sql_text,
        "plan_steps": plan_steps,
    }
    return [
        base_cursor
        | {
            "executions": 8,
            "elapsed_time": 1_000_000,
            "disk_reads": 1000,
            "buffer_gets": 20,
        },
        base_cursor
        | {
            "child_number": 1,
            "executions": 4,
            "elapsed_time": 500_000,
            "disk_reads": 1,
        },
        {"sql_id": "rare", "executions": 5, "disk_reads": 10**6, "elapsed_time": 10**9},
    ]


def table_catalog() -> list[dict]:
    def make_columns(*names: str) -> list[dict]:
        return [
            {"column_id": column_id, "column_name": name}
            for column_id, name in enumerate(names, start=1)
        ]

    return [
        {
            "table_columns": make_columns("Id", "Code", "Total"),
            "seq_scan": 51,
            "last_analyzed": NOON,
        },
        {
            "object_id": 2,
            "table_name": "Employees",
            "table_columns": make_columns("Badge", "Boss"),
            "seq_scan": 50,
        },
    ]


def index_catalog() -> list[dict]:
    def make_index(
        object_id,
        index_name,
        columns,
        deleted_leaf_rows,
        fragmentation_pct,
        **overrides,
    ):
        return {
            "object_id": object_id,
            "index_id": 1,
            "index_name": index_name,
            "status": "VALID",
            "index_columns": [
                {"column_id": c, "key_ordinal": n, "is_included_column": n == 0}
                for c, n in columns
            ],
            "index_structure": {"lf_rows": 300, "del_lf_rows": deleted_leaf_rows},
            "index_physical": [
                {
                    "partition_number": 1,
                    "page_count": 101,
                    "avg_fragmentation_in_percent": fragmentation_pct,
                }
            ],
            **overrides,
        }

    return [
        make_index(
            1,
            "by_id",
            [(3, 0), (1, 1)],
            61,
            5.0,
            idx_scan=0,
            size_bytes=800,
            index_def="ON Orders (Id)",
        ),
        make_index(
            2,
            "by_badge",
            [(1, 1), (9, 2)],
            60,
            30.5,
            table_name="Employees",
            distinct_keys=40,
        ),
        {"index_id": 0, "index_type": "HEAP", "idx_scan": 0},
    ]


def view_exports() -> list[dict]:
    segments = [("by_id", 10), ("by_id", 5), ("Orders", 70)]
    io_stats = [
        {"file_no": 1, "phyrds": 3, "readtim": 2, "phywrts": 0, "writetim": 7},
        {"file_no": 2, "readtim": 9},
    ]
    return [
        *make_export_rows(
            "segments",
            [
                {"schema_name": "public", "segment_name": name, "bytes": size}
                for name, size in segments
            ],
        ),
        *make_export_rows("file_stats", io_stats, 10),
        *make_export_rows(
            "data_files",
            [{"file_no": 1, "name": "users.dbf", "tablespace_name": "USERS"}],
            20,
        ),
        *make_export_rows(
            "missing_details",
            [{"index_handle": 1}, {"index_handle": 1}, {"index_handle": 2}],
            30,
            object_id=2,
        ),
    ]


def column_types() -> list[dict]:
    return [
        {
            "instance_id": 1,
            "object_id": 1,
            "column_id": column_id,
            "data_type": data_type,
        }
        for column_id, data_type in [(1, "NUMBER"), (2, "VARCHAR")]
    ]


def employees() -> list[dict]:
    return [
        {
            "employee_id": i,
            "email": f"{i}@example.com",
            "department_id": i % 20,
            "status": "Active",
        }
        for i in range(25)
    ]


def customer_orders() -> list[dict]:
    return []


EXPECTED = {
    "slow_digests": (
        "rank_no query_pattern executions avg_ms max_ms",
        [
            (1, None, 2, Decimal("9.002"), Decimal("9.002")),
            (2, "a", 11, 2, 5),
            (3, "untimed", 1, None, None),
        ],
    ),
    "tuning_improvement": (
        "digest_text before_runs after_runs before_avg_ms after_avg_ms improvement_pct",
        [("a", 5, 5, 3.0, 1.0, Decimal("66.67"))],
    ),
    "weekly_wait_review": (
        "week_start wait_class waits time_waited_micro share_pct",
        [
            (date(2025, 3, 10), "I/O", 2, 3_000_000, 75.0),
            (date(2025, 3, 10), "Lock", 1, 1_000_000, 25.0),
            (date(2025, 3, 17), "I/O", 4, 6_000_000, 75.0),
            (date(2025, 3, 17), "Lock", 0, 2_000_000, 25.0),
        ],
    ),
    "latest_snapshot_waits": (
        "rank_no event_name time_waited_secs avg_wait_secs",
        [(1, "read", 10, Decimal("1.4286")), (2, "lock", 2, 2)],
    ),
    "file_io_latency": (
        "name avg_read_cs avg_write_cs avg_read_ms avg_write_ms",
        [("users.dbf", Decimal("0.67"), 7, Decimal("6.67"), 70)],
    ),
    "disk_heavy_statements": (
        "sql_id executions disk_reads_per_exec bufgets_per_exec",
        [("q", 12, Decimal("83.42"), Decimal("1.67"))],
    ),
    "worst_blockers": (
        "root_sid blocked_samples most_waiters longest_chain kill_statement",
        [(1, 2, 2, 2, "ALTER SYSTEM KILL SESSION '1,77' IMMEDIATE")],
    ),
    "plan_trouble_by_table": (
        "table_name full_scans misestimates cursor_count elapsed_time advice",
        [
            ("Orders", 2, 0, 2, 1_500_000, "REVIEW INDEXES"),
            ("Employees", 0, 2, 2, 1_500_000, "GATHER STATISTICS"),
        ],
    ),
    "unindexed_filter_columns": (
        "column_name cursor_count executions disk_reads",
        [("Code", 2, 12, 1001), ("Total", 2, 12, 1001)],
    ),
    "join_sort_index_advice": (
        "column_name role cursor_count executions",
        [
            ("Boss", "JOIN", 2, 12),
            ("Code", "JOIN", 2, 12),
            ("Total", "ORDER BY", 2, 12),
        ],
    ),
    "implicit_conversion_scan": (
        "child_number column_name conversions",
        [(0, "Id", 2), (0, "Code", 1), (1, "Id", 2), (1, "Code", 1)],
    ),
    "maintenance_advice": (
        "index_name fragmentation_pct pct_deleted action",
        [
            ("by_id", 5, Decimal("20.33"), "REBUILD"),
            ("by_badge", Decimal("30.5"), 20, "REBUILD"),
        ],
    ),
    "layout_advice": (
        "column_name num_distinct top_value_pct key_position advice",
        [
            *[
                ("email", 25, 4.0, 1, "SORTED"),
                ("department_id", 20, 8.0, 2, "BITMAP"),
                ("status", 1, 100.0, 3, "BITMAP"),
            ],
            *[("hire_date", 0, None, 4, "BITMAP"), ("last_name", 0, None, 5, "BITMAP")],
            *[
                (name, 0, None, i, "BITMAP")
                for i, name in enumerate(
                    ["customer_id", "order_date", "status"], start=1
                )
            ],
        ],
    ),
    "index_key_columns": (
        "index_name column_name key_ordinal",
        [("by_badge", "Badge", 1), ("by_badge", None, 2), ("by_id", "Id", 1)],
    ),
    "show_index": (
        "index_name column_name distinct_keys",
        [("by_badge", "Badge", 40), ("by_badge", None, 40)],
    ),
    "index_inventory": (
        "index_name column_name is_included_column",
        [
            ("by_badge", "Badge", False),
            ("by_id", "Total", True),
            ("by_id", "Id", False),
        ],
    ),
    "index_definitions": (
        "index_name index_def",
        [("by_badge", None), ("by_id", "ON Orders (Id)")],
    ),
    "wait_analysis_run": (
        "instance_id top_event waiting_samples blocked_samples longest_block_seconds busiest_file_no",
        [(1, "read", 3, 2, 30, 2), (2, None, 0, 0, None, None)],
    ),
    "index_strategy_run": (
        "table_name index_count unused_count unused_bytes rebuild_count missing_count scan_heavy",
        [("Orders", 1, 1, 800, 0, 0, True), ("Employees", 1, 0, 0, 1, 2, False)],
    ),
    "index_monitoring_run": (
        "index_name pct_deleted index_bytes table_bytes",
        [("by_id", Decimal("20.33"), 15, 70)],
    ),
    "plan_review_run": (
        "sql_id avg_elapsed_secs step_count full_scans cartesian_joins sorts misestimates",
        [("q", Decimal("0.13"), 3, 1, 0, 1, 1)],
    ),
}


@pytest.fixture(scope="module")
def server_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("server")
    telemetry_builders = (
        statement_log,
        wait_history,
        session_samples,
        sql_cursors,
        view_exports,
    )
    for build_rows in (
        *telemetry_builders,
        table_catalog,
        index_catalog,
        column_types,
        employees,
        customer_orders,
    ):
        append_table_file(data_dir, build_rows.__name__, build_rows())
    return str(data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, server_dir, name):
    columns, expected = EXPECTED[name]
    assert Counter(
        collect_rows(discover_commands()[name](spark, server_dir), *columns.split())
    ) == Counter(expected)
