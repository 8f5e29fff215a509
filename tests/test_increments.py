"""Incremental jobs process every file, however late, at a cost that scales with the load rather than the history."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from fleettune.commands import discover_commands
from fleettune.operators import ranges
from tests.support import (
    NOON,
    assert_matches_sql,
    collect_sorted_rows,
    create_df,
    append_table_file,
)

COMMANDS = discover_commands()


def statement(n: int) -> dict:
    timestamp = NOON + timedelta(minutes=10 * n)
    return {
        "statement_id": n,
        "started_at": timestamp,
        "received_at": timestamp,
        "duration_us": 2_000_000 + n,
    }


def sample(n: int) -> dict:
    blocked_session = {
        "status": "ACTIVE",
        "username": "app",
        "wait_class": "Lock",
        "blocking_session": 9,
    }
    return {"sid": 1, "sampled_at": NOON + timedelta(seconds=20 * n), **blocked_session}


def reading(n: int) -> dict:
    return {
        "instance_id": n % 4,
        "snap_id": n // 4,
        "wait_class": "IO",
        "total_waits": n,
        "time_waited_micro": n,
    }


def export(n: int) -> dict:
    view_fields = {"view_name": "free_space", "payload": '{"tablespace_name":"A"}'}
    return {
        "export_id": n,
        "captured_at": NOON + timedelta(hours=n // 10),
        **view_fields,
    }


def order(n: int) -> dict:
    return {
        "order_id": n,
        "order_date": date(2024, 1, 1) + timedelta(n // 100),
        "status": "Pending",
        "total_amount": Decimal(n),
    }


def version(n: int) -> dict:
    return {
        **order(n),
        "version_no": n,
        "received_at": NOON + timedelta(minutes=n),
        "total_amount": Decimal(-n),
    }


INCREMENTAL_SOURCES = {
    "slow_log_review_run": ("statement_log", statement),
    "stream_digest_rollup": ("statement_log", statement),
    "stream_session_waits": ("session_samples", sample),
    "stream_blocking_episodes": ("session_samples", sample),
    "stream_wait_deltas": ("wait_history", reading),
    "stream_revenue_upkeep": ("order_versions", version),
    "telemetry_export_ingest": ("view_exports", export),
}


def test_value_ranges_split_at_largest_gaps_and_cover_all_values(spark, monkeypatch):
    monkeypatch.setattr(ranges, "MAX_RANGES", 3)
    values = [None, -(2**63), 0, 1, 2**58, 2**63 - 1]
    assert ranges.compute_value_ranges(
        create_df(spark, "v long", zip(values)), "v"
    ) == [(-(2**63),) * 2, (0, 2**58), (2**63 - 1,) * 2]
    assert ranges.compute_value_ranges(create_df(spark, "v date", [(None,)]), "v") == []


@pytest.mark.parametrize(
    ("name", "source", "row"),
    [
        ("slow_log_review_run", "statement_log", statement),
        ("layout_merge_changes", "order_versions", version),
    ],
)
def test_out_of_order_files_are_processed_and_noop_run_writes_nothing(
    spark, tmp_path, name, source, row
):
    command = COMMANDS[name]
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    append_table_file(data_dir, "customer_orders", map(order, range(3)))
    for n, offset_days in enumerate([0, 365, -30, 1]):
        append_table_file(
            data_dir, source, [row(n) | {"received_at": NOON + timedelta(offset_days)}]
        )
        assert_matches_sql(
            result := command(spark, str(data_dir), str(output_dir), loads=1),
            command,
            str(data_dir),
        )

    output_paths = sorted(output_dir.rglob("*"))
    assert collect_sorted_rows(
        command(spark, str(data_dir), str(output_dir))
    ) == collect_sorted_rows(result)
    assert sorted(output_dir.rglob("*")) == output_paths
