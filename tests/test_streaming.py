import random
import shutil
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from fleettune.sources.tables import stream_table
from fleettune.streaming import queries
from fleettune.streaming.statements import DIGEST_TOTALS, start_digest_totals_stream
from tests.support import NOON, collect_sorted_rows, append_table_file, collect_rows

SOURCES = {
    queries.stream_daily_slow_summary: "statement_log",
    queries.stream_digest_rollup: "statement_log",
    queries.stream_session_waits: "session_samples",
    queries.stream_blocking_episodes: "session_samples",
    queries.stream_wait_deltas: "wait_history",
    queries.stream_revenue_upkeep: "order_versions",
}


def test_digest_totals_count_late_data_and_deduplicate_without_state_operators(
    spark, tmp_path, store
):
    old, late, new = (
        {"statement_id": day, "started_at": NOON + timedelta(day)} for day in (0, 1, 31)
    )
    append_table_file(tmp_path, "statement_log", [old] * 5000 + [new])
    query = start_digest_totals_stream(
        stream_table(spark, str(tmp_path), "statement_log"),
        store,
        every="100 milliseconds",
    )
    try:
        for expected_count, next_batch in [(2, [old, late]), (3, [late, new]), (3, [])]:
            query.processAllAvailable()
            assert collect_rows(store.read(DIGEST_TOTALS), "count_star") == [
                (expected_count,)
            ]
            append_table_file(tmp_path, "statement_log", next_batch)
        query.processAllAvailable()
        assert not query.lastProgress.stateOperators
    finally:
        query.stop()


def test_resuming_output_without_its_checkpoint_raises(spark, tmp_path):
    append_table_file(tmp_path, "statement_log", [{"statement_id": 1}])
    queries.stream_digest_rollup(spark, str(tmp_path), str(tmp_path / "out"))
    restored_dir = shutil.copytree(
        tmp_path / "out",
        tmp_path / "restored",
        ignore=shutil.ignore_patterns("_checkpoints"),
    )
    with pytest.raises(StreamingQueryException, match="not the one that built it"):
        queries.stream_digest_rollup(spark, str(tmp_path), str(restored_dir))


def test_late_sample_merges_two_blocking_episodes(spark, tmp_path, store):
    def make_sample(second, blocker):
        return {
            "sid": 1,
            "sampled_at": NOON + timedelta(seconds=second),
            "blocking_session": blocker,
        }

    def collect_episodes():
        episodes_df = queries.stream_blocking_episodes(spark, str(tmp_path), store.root)
        rows = collect_sorted_rows(
            episodes_df, "first_seen", "sample_count", "first_blocker"
        )
        return [((start - NOON).seconds, *rest) for start, *rest in rows]

    append_table_file(
        tmp_path,
        "session_samples",
        [make_sample(10, 7), make_sample(40, 8), make_sample(55.000001, 9)],
    )
    assert collect_episodes() == [(10, 1, 7), (40, 1, 8), (55, 1, 9)]
    append_table_file(
        tmp_path,
        "session_samples",
        [make_sample(25, 5), make_sample(0, 6), make_sample(40, 8)],
    )
    assert collect_episodes() == [(0, 4, 6), (55, 1, 9)]
    append_table_file(tmp_path, "session_samples", [make_sample(70.000001, 4)])
    assert collect_episodes() == [(0, 4, 6), (55, 2, 9)]


@pytest.mark.parametrize("spacing", [1, 500])
def test_late_snapshot_recomputes_next_snapshot_delta(spark, tmp_path, store, spacing):
    def make_reading(snap_no, total):
        return {
            "snap_id": snap_no * spacing,
            "wait_class": "IO",
            "total_waits": total,
            "time_waited_micro": total,
        }

    for readings in (
        [
            make_reading(1, 10),
            make_reading(2, 20),
            make_reading(9, 50),
            make_reading(10, 55),
        ],
        [make_reading(5, 80)],
    ):
        append_table_file(tmp_path, "wait_history", readings)
    deltas_df = queries.stream_wait_deltas(
        spark, str(tmp_path), store.root, files_per_batch=1
    )
    expected = [(2, 1, 0, 10), (5, 1, 0, 60), (9, 1, 1, 50), (10, 1, 0, 5)]
    assert collect_sorted_rows(
        deltas_df, "snap_id", "event_count", "reset_count", "waits_delta"
    ) == [(n * spacing, *rest) for n, *rest in expected]


def test_revenue_drops_empty_months_and_is_null_when_no_amounts_remain(
    spark, tmp_path, store
):
    def make_order(order_id, month, amount):
        return {
            "order_id": order_id,
            "order_date": date(2024, month, 1),
            "total_amount": amount,
        }

    append_table_file(
        tmp_path,
        "customer_orders",
        [
            make_order(1, 1, Decimal(5)),
            make_order(2, 2, Decimal(7)),
            make_order(3, 2, None),
        ],
    )
    append_table_file(
        tmp_path, "order_versions", [{"version_no": 5, **make_order(1, 3, Decimal(0))}]
    )
    stale_update = {"version_no": 4, **make_order(1, 4, None)}
    tombstone = {"version_no": 6, "order_id": 2, "is_deleted": True}
    append_table_file(tmp_path, "order_versions", [stale_update, tombstone])
    revenue_df = queries.stream_revenue_upkeep(
        spark, str(tmp_path), store.root, files_per_batch=1
    )
    assert collect_rows(revenue_df) == [(2024, 2, 1, None), (2024, 3, 1, 0)]
