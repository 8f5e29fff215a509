import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from fleettune.waits import deltas, queries, sessions
from tests.support import (
    NOON,
    assert_matches_sql,
    collect_sorted_rows,
    append_table_file,
    collect_rows,
    physical_plan,
    read_table_rows,
    table,
)


def make_poll_samples(blocker_by_sid: dict, **columns) -> list[dict]:
    return [
        {
            "sid": sid,
            "blocking_session": blocker,
            "serial_no": sid + 100,
            "seconds_in_wait": sid or None,
            **columns,
        }
        for sid, blocker in blocker_by_sid.items()
    ]


@pytest.fixture(scope="module")
def tangled_dir(spark, tmp_path_factory) -> str:
    """Write synthetic polls: random blocking graphs, plus chains and cycles with lengths around powers of two."""
    rng, polls = random.Random(8), []
    for size in range(1, 30):
        polls.append(
            {
                sid: rng.choice([None, *range(-1, size + 1), *range(size)])
                for sid in range(size)
            }
        )
    for size in (1, 2, 3, 4, 5, 7, 8, 9, 15, 16, 17):
        sids = rng.sample(range(-5, 40), size)
        chain = dict(zip(sids, sids[1:], strict=False))
        polls += [
            {**chain, sids[-1]: last_blocker}
            for last_blocker in (None, 99, sids[0], sids[-1], sids[size // 2])
        ]
    rows = [
        row
        for n, blocker_by_sid in enumerate(polls)
        for row in make_poll_samples(
            blocker_by_sid, sampled_at=NOON + timedelta(seconds=n)
        )
    ]
    data_dir = tmp_path_factory.mktemp("tangled")
    append_table_file(data_dir, "session_samples", rows + rows[::9])
    return str(data_dir)


@pytest.mark.parametrize("gather_limit", [1000, 6])
@pytest.mark.parametrize("query", [queries.blocking_roots, queries.deadlock_cycles])
def test_blocking_chains_match_sql_regardless_of_gather_limit(
    spark, tangled_dir, query, gather_limit
):
    assert_matches_sql(
        query(spark, tangled_dir, gather_limit=gather_limit), query, tangled_dir
    )


@pytest.mark.parametrize("gather_limit", [2048, 100])
def test_long_chain_and_cycle_are_fully_traversed(spark, gather_limit):
    chain = {sid: sid - 1 for sid in range(1, 601)}
    cycle = {sid: 1000 + (sid + 7) % 500 for sid in range(1000, 1500)}
    samples_df = table(
        spark,
        "session_samples",
        make_poll_samples({0: None, **chain, **cycle, 2000: 1234}),
    )
    roots_df = sessions.blocking_roots(samples_df, gather_limit).filter(
        "outcome = 'ROOT'"
    )
    assert collect_sorted_rows(
        roots_df, "sid", "depth", "root_sid", "root_waiters"
    ) == [(sid, sid, 0, 600) for sid in chain]
    members = ">".join(str(1000 + 7 * n % 500) for n in range(500))
    cycles = collect_rows(
        sessions.deadlock_cycles(samples_df, gather_limit),
        "cycle_length",
        "members",
        "stuck_behind",
    )
    assert cycles == [(500, members, 1)]


def test_blocking_pairs_returns_all_child_cursors_or_only_the_first(spark):
    samples_df = table(
        spark, "session_samples", make_poll_samples({1: None, 2: 1, 3: 404}, sql_id="q")
    )
    cursors_df = table(
        spark, "sql_cursors", [{"sql_id": "q", "child_number": n} for n in (0, 1)]
    )
    assert collect_sorted_rows(
        sessions.blocking_pairs(samples_df, cursors_df), "waiting_sid", "child_number"
    ) == [(2, 0), (2, 1)]
    assert collect_sorted_rows(
        sessions.blocking_pairs(samples_df, cursors_df, one_cursor=True),
        "waiting_sid",
        "child_number",
    ) == [(2, 0)]


def test_hot_blocker_key_triggers_skew_join(spark, eager_skew_splitting):
    samples_df = table(
        spark,
        "session_samples",
        make_poll_samples(dict.fromkeys(range(20_000), 0), sql_id="q"),
    )
    pairs_df = sessions.blocking_pairs(
        samples_df, table(spark, "sql_cursors", [{"sql_id": "q"}])
    )
    assert len(pairs_df.collect()) == 20_000
    assert physical_plan(pairs_df).count("skew=true") == 2


def test_wait_deltas_handle_gaps_and_counter_resets(spark):
    readings = [
        (1, 100, 1000),
        (2, None, 1500),
        (10**12, 250, 3000),
        (10**12 + 1, 300, 40),
    ]
    rows = [
        {"snap_id": snap_id, "total_waits": waits, "time_waited_micro": time_waited}
        for snap_id, waits, time_waited in readings
    ]
    result_df = deltas.wait_deltas(table(spark, "wait_history", rows + rows))
    assert collect_sorted_rows(
        result_df,
        "snap_id",
        "previous_snap_id",
        "waits_delta",
        "time_delta_micro",
        "was_reset",
    ) == [
        (1, None, None, None, False),
        (10**12, 1, 150, 2000, False),
        (10**12 + 1, 10**12, 300, 40, True),
    ]


def test_statements_join_to_next_snapshot_with_tied_and_unordered_timestamps(
    spark, tmp_path, many_partitions
):
    rng = random.Random(9)

    def random_timestamp():
        return NOON + timedelta(minutes=rng.randrange(25))

    readings = [
        {
            "instance_id": instance_id,
            "snap_id": snap_id,
            "event_name": event,
            "snap_time": random_timestamp(),
        }
        | {
            "wait_class": rng.choice(["IO", "IO", "Idle", None]),
            "time_waited_micro": rng.choice([None, *range(4)]),
        }
        for instance_id in (1, 2)
        for snap_id in range(8)
        for event in "ab"
    ]
    statements = [
        {
            "statement_id": n,
            "instance_id": rng.choice([1, 1, 1, 2, 3]),
            "started_at": random_timestamp(),
            "duration_us": 10**7,
        }
        for n in range(200)
    ]
    append_table_file(tmp_path, "wait_history", readings)
    append_table_file(tmp_path, "statement_log", statements)
    query = queries.slow_statement_wait_context
    assert_matches_sql(query(spark, str(tmp_path)), query, str(tmp_path))


def expected_wait_profiles(data_dir: str) -> tuple[list[str], dict[int, np.ndarray]]:
    rows = {
        (r["instance_id"], r["snap_id"], r["event_name"]): r
        for r in read_table_rows(data_dir, "wait_history")
    }
    latest_snap_ids = dict(sorted(key[:2] for key in rows))
    wait_times = defaultdict(Counter)
    for (instance_id, snap_id, _), row in rows.items():
        is_non_idle_wait = (
            row["wait_class"] not in (None, "Idle")
            and (row["time_waited_micro"] or 0) > 0
        )
        if snap_id == latest_snap_ids[instance_id] and is_non_idle_wait:
            wait_times[instance_id][row["wait_class"]] += row["time_waited_micro"]
    classes = sorted({name for times in wait_times.values() for name in times})
    shares = {
        instance_id: np.array([times[name] for name in classes]) / times.total()
        for instance_id, times in wait_times.items()
    }
    return classes, shares


def test_clusters_converge_and_are_no_worse_than_top_class_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    classes, profiles = expected_wait_profiles(data_dir)
    result = queries.instance_wait_clusters(spark, data_dir).collect()
    assert {row.instance_id for row in result} == set(profiles)
    assert {row.cluster_no for row in result} <= {1, 2, 3, 4}

    def compute_centroids(key_fn):
        groups = defaultdict(list)
        for row in result:
            groups[key_fn(row)].append(profiles[row.instance_id])
        return {group: np.mean(members, axis=0) for group, members in groups.items()}

    centroids = compute_centroids(lambda row: row.cluster_no)
    for row in result:
        profile = profiles[row.instance_id]
        assert (row.top_class, row.top_share) == (
            classes[profile.argmax()],
            pytest.approx(profile.max()),
        )
        assert row.distance == pytest.approx(
            np.linalg.norm(profile - centroids[row.cluster_no])
        )
        assert (
            row.distance
            <= min(
                np.linalg.norm(profile - centroid) for centroid in centroids.values()
            )
            + 0.002
        )

    most_common_classes = [
        name
        for name, _ in Counter(sorted(row.top_class for row in result)).most_common(3)
    ]

    def get_baseline_group(row):
        return row.top_class if row.top_class in most_common_classes else None

    baseline_centroids = compute_centroids(get_baseline_group)
    baseline_sse = sum(
        np.sum(
            (profiles[row.instance_id] - baseline_centroids[get_baseline_group(row)])
            ** 2
        )
        for row in result
    )
    assert sum(row.distance**2 for row in result) <= baseline_sse + 1e-12
