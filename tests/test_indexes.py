import itertools
import math
import random
from collections import Counter
from datetime import timedelta
from decimal import Decimal
from functools import partial

import pytest

from fleettune.indexes import health, queries, selection, unused
from fleettune.indexes.missing import missing_index_advice
from fleettune.indexes.redundant import generate_candidate_pairs, find_min_covering_ids
from fleettune.indexes.selection import CostModel, select_indexes
from fleettune.sources.exports import good_lines
from fleettune.sources.ingest import ingest_exports
from tests.events import recorded_work
from tests.support import (
    NOON,
    assert_matches_sql,
    collect_sorted_rows,
    make_export_rows,
    create_df,
    append_table_file,
    collect_rows,
    read_table_rows,
    table,
)


def make_index_columns(*column_ids, included=(), descend="ASC") -> list[dict]:
    keys = [
        {"column_id": c, "key_ordinal": n, "descend": descend}
        for n, c in enumerate(column_ids, start=1)
    ]
    return keys + [
        {"column_id": c, "key_ordinal": 0, "is_included_column": True} for c in included
    ]


def make_missing_index_rows(
    handle: int, stats: dict, details: dict, object_id: int = 1
) -> list[dict]:
    return [
        *make_export_rows(
            "missing_groups",
            [{"index_group_handle": handle, "index_handle": handle}],
            handle * 10,
        ),
        *make_export_rows(
            "missing_stats", [{"group_handle": handle, **stats}], handle * 10 + 1
        ),
        *make_export_rows(
            "missing_details",
            [{"index_handle": handle, **details}],
            handle * 10 + 2,
            object_id=object_id,
        ),
    ]


def test_fragmentation_thresholds_apply_to_the_rounded_value(spark):
    expected = {
        4.994: "NONE",
        4.995: "REORGANIZE",
        30.004: "REORGANIZE",
        30.005: "REBUILD",
        None: "NONE",
    }
    partitions = [
        {
            "partition_number": n,
            "avg_fragmentation_in_percent": fragmentation_pct,
            "page_count": 101,
        }
        for n, fragmentation_pct in enumerate(expected)
    ]
    partitions.append(
        {"partition_number": 9, "avg_fragmentation_in_percent": 99.0, "page_count": 100}
    )
    report = health.index_fragmentation(
        table(spark, "index_catalog", [{"index_id": 1, "index_physical": partitions}])
    )
    assert collect_sorted_rows(report, "partition_number", "action") == list(
        enumerate(expected.values())
    )


def test_health_sweeps_accumulate_and_skip_failed_analyses(spark, store):
    structures = [
        {"lf_rows": 10_000, "del_lf_rows": 2000},
        {"lf_rows": 10_000, "del_lf_rows": 2001},
    ]
    structures += [{"lf_rows": 0, "del_lf_rows": 3}, {"lf_rows": 5}, None]
    rows = [
        {"index_id": n, "status": "VALID", "index_structure": structure}
        for n, structure in enumerate(structures)
    ]
    indexes = table(
        spark,
        "index_catalog",
        [*rows, {**rows[1], "index_id": 9, "status": "UNUSABLE"}],
    )
    for _ in range(2):
        with store.publish() as draft:
            sweep = health.record_health_sweep(draft, indexes)
    assert collect_sorted_rows(sweep, "index_id", "pct_deleted", "action") == [
        (0, Decimal("20.00"), "NONE"),
        (1, Decimal("20.01"), "REBUILD"),
        (2, Decimal("300.00"), "REBUILD"),
        (3, None, "NONE"),
    ]
    assert collect_sorted_rows(
        store.read(health.HEALTH_TABLE).groupBy("sweep_no").count()
    ) == [(1, 4), (2, 4)]


def test_create_index_statements_handle_missing_fields(spark, store):
    target = {"statement": "[db].[Orders]"}
    export_rows = [
        *make_missing_index_rows(
            1,
            {},
            {**target, "equality_columns": "[A], [B]", "inequality_columns": "[C]"},
        ),
        *make_missing_index_rows(
            2, {}, {**target, "inequality_columns": "[C%s]", "included_columns": "[D]"}
        ),
        *make_missing_index_rows(3, {}, target, object_id=404),
        *make_missing_index_rows(4, {}, {"equality_columns": "[A]"}),
    ]
    ingest_exports(store, table(spark, "view_exports", export_rows))
    advice = missing_index_advice(store.read, table(spark, "table_catalog", [{}]))
    assert collect_sorted_rows(advice, "rank_no", "create_index_statement") == [
        (1, "CREATE INDEX [IX_Orders_missing_1] ON [db].[Orders] ([A], [B],[C])"),
        (
            2,
            "CREATE INDEX [IX_Orders_missing_2] ON [db].[Orders] ([C%s]) INCLUDE ([D])",
        ),
        (3, None),
        (4, None),
    ]


def test_missing_index_advice_matches_sql_with_duplicate_handles(spark, tmp_path):
    rng = random.Random(2)
    stats = [
        {
            "group_handle": n % 3,
            "avg_total_user_cost": rng.randrange(5),
            "avg_user_impact": 0.5,
        }
        | {"user_seeks": 3, "user_scans": 0}
        for n in range(90)
    ]
    export_rows = make_export_rows("missing_stats", stats)
    details = [{"index_handle": min(n, 3), "statement": f"t{n}"} for n in range(30)]
    export_rows += make_export_rows("missing_details", details, 100, object_id=1)
    groups = [
        {"index_group_handle": n % 3, "index_handle": 3 - n % 2}
        for n in [1, 2, *[0] * 25]
    ]
    export_rows += make_export_rows("missing_groups", groups, 200)
    append_table_file(tmp_path, "view_exports", export_rows)
    append_table_file(tmp_path, "table_catalog", [{}])
    assert_matches_sql(
        queries.missing_index_advice(spark, str(tmp_path)),
        queries.missing_index_advice,
        str(tmp_path),
    )


def test_index_table_ratio_counts_all_segment_pairs(spark, tmp_path):
    sizes = [
        ("Orders", 100),
        ("Orders", 100),
        ("Orders", 0),
        ("Orders", None),
        ("a", 10),
        ("a", None),
        ("a", 5),
    ]
    segments = [
        {"schema_name": "public", "segment_name": name, "bytes": size}
        for name, size in sizes
    ]
    append_table_file(tmp_path, "view_exports", make_export_rows("segments", segments))
    append_table_file(
        tmp_path, "table_catalog", [{}, {"object_id": 2, "table_name": "Unsized"}]
    )
    append_table_file(
        tmp_path,
        "index_catalog",
        [
            {"index_id": n, "index_name": name}
            for n, name in enumerate(["a", "b", None])
        ],
    )
    ratios = queries.index_table_ratio(spark, str(tmp_path))
    expected = [(None, 4, None), (0, 4, 1500), (100, 8, 30)]
    assert (
        collect_sorted_rows(ratios, "table_bytes", "num_indexes", "index_to_table_pct")
        == expected
    )
    assert_matches_sql(ratios, queries.index_table_ratio, str(tmp_path))


def test_redundant_indexes_match_pairwise_comparison(spark, tmp_path):
    rng, indexes = random.Random(4), []
    for index_id in range(400):
        columns = rng.sample(range(5), rng.randrange(1, 5))
        key_count = rng.randrange(3)
        index_columns = make_index_columns(
            *columns[:key_count],
            included=columns[key_count:],
            descend=rng.choice(["ASC", "ASC", None]),
        )
        indexes.append(
            {
                "object_id": rng.choice([1, 1, 1, 2, 3, 4]),
                "index_id": index_id,
                "status": rng.choice(["VALID"] * 9 + [None]),
                "index_type": rng.choice(
                    ["NONCLUSTERED"] * 6 + ["CLUSTERED", "BITMAP"]
                ),
                "is_unique": rng.random() < 0.1,
                "index_columns": rng.sample(index_columns, len(index_columns)),
            }
        )
    append_table_file(tmp_path, "index_catalog", indexes)
    assert_matches_sql(
        queries.redundant_indexes(spark, str(tmp_path)),
        queries.redundant_indexes,
        str(tmp_path),
    )


@pytest.mark.parametrize(
    ("count", "widths", "share"), [(8000, [12], 0), (1500, range(8, 17), 0.08)]
)
def test_candidate_pairs_are_pruned_when_many_indexes_share_a_key(
    spark, count, widths, share
):
    rng = random.Random(5)
    column_sets = list(
        {
            frozenset([0, *rng.sample(range(1, 25), rng.choice(widths))])
            for _ in range(count)
        }
    )
    rows = [
        (1, 1, [0], sorted(columns), shape_id)
        for shape_id, columns in enumerate(column_sets)
    ]
    shapes = create_df(
        spark,
        "instance_id long, object_id long, keys array<long>, columns array<long>, shape_id long",
        rows,
    )
    assert generate_candidate_pairs(shapes).count() <= share * count**2
    if share:
        expected = [
            (shape_id, min(superset_ids))
            for shape_id, columns in enumerate(column_sets)
            if (
                superset_ids := [
                    other_id
                    for other_id, other in enumerate(column_sets)
                    if columns < other
                ]
            )
        ]
        assert (
            collect_sorted_rows(find_min_covering_ids(shapes), "shape_id", "cover_id")
            == expected
        )


def test_unused_indexes_ignore_usage_in_other_databases(spark):
    export_rows = make_export_rows(
        "index_usage", [{"database_id": 2, "user_seeks": 9}], object_id=1, index_id=1
    )
    export_rows += make_export_rows(
        "index_usage", [{"database_id": 1, "user_seeks": 9}], 2, object_id=1, index_id=2
    )
    usage = good_lines(table(spark, "view_exports", export_rows), "index_usage")
    indexes = table(spark, "index_catalog", [{"index_id": 1}, {"index_id": 2}])
    assert collect_rows(
        unused.unused_indexes_by_writes(indexes, usage), "index_id", "export_id"
    ) == [(1, None)]


def test_monthly_usage_handles_counter_reset_after_restart(spark):
    export_rows = []
    for month, (seeks, updates) in enumerate([(5, 1), (5, 4), (2, 9)]):
        counters = {"database_id": 1, "user_seeks": seeks, "user_updates": updates}
        captured_at = NOON + timedelta(30 * month)
        export_rows += make_export_rows(
            "index_usage",
            [counters],
            month,
            object_id=1,
            index_id=1,
            captured_at=captured_at,
        )
    usage = good_lines(table(spark, "view_exports", export_rows), "index_usage")
    report = unused.monthly_index_usage(
        table(spark, "index_catalog", [{"index_id": 1}]), usage
    )
    deltas = collect_sorted_rows(
        report, "reads_gained", "updates_gained", "was_reset", "drop_candidate"
    )
    assert deltas == [(0, 3, False, True), (2, 9, True, False)]


@pytest.fixture(scope="module")
def selected(spark) -> list:
    """Return the index plan for a 100-row table where a single-column index uses 2,800 bytes and has write cost 10."""

    def make_index(index_id, columns, reads, **overrides):
        base_row = {
            "index_id": index_id,
            "index_name": f"ix]{index_id}",
            "status": "VALID",
            "size_bytes": 1000,
        }
        return {
            **base_row,
            "index_columns": columns,
            "idx_scan": reads,
            "index_io": {"count_write": 200},
            **overrides,
        }

    def make_suggestion_rows(handle, columns, cost):
        stats = {"avg_total_user_cost": cost, "avg_user_impact": 50, "user_seeks": 2}
        return make_missing_index_rows(
            handle, stats, {"statement": "[Orders]", "equality_columns": columns}
        )

    columns = [
        {"column_id": n, "column_name": name} for n, name in enumerate("abcdefghij")
    ]
    tables = [{"num_rows": 100, "data_length": 40_000, "table_columns": columns}]
    indexes = [
        make_index(1, make_index_columns(0), 0, is_primary_key=True),
        make_index(2, make_index_columns(1), 0),
        make_index(3, make_index_columns(2), 7),
        make_index(4, make_index_columns(2, 3), 0),
        make_index(5, make_index_columns(3), None),
    ]
    suggestions = [
        ("[A]", 900),
        ("[e]", 300),
        ("[E]", 200),
        ("[f]", 20),
        ("[g]", 100),
        ("[h]", 9),
        ("[nope]", 900),
    ]
    export_rows = [
        row
        for handle, (names, cost) in enumerate(suggestions, start=1)
        for row in make_suggestion_rows(handle, names, cost)
    ]
    scan = {"step_id": 0, "operation": "TABLE ACCESS FULL", "table_name": "Orders"}
    cursor = {
        "sql_id": "q",
        "schema_name": "public",
        "sql_text": "x WHERE f = 1",
        "disk_reads": 10**6,
    }
    cursor["plan_steps"] = [scan]
    return select_indexes(
        table(spark, "index_catalog", indexes),
        table(spark, "table_catalog", tables),
        partial(good_lines, table(spark, "view_exports", export_rows)),
        table(spark, "sql_cursors", [cursor]),
        table(
            spark,
            "column_types",
            [{"instance_id": 1, "object_id": 1, "column_id": 6, "avg_width": 13}],
        ),
        CostModel(),
    ).collect()


def test_selection_drops_only_indexes_without_dependents(selected):
    drops = sorted(
        (row.index_id, row.reason, row.net_gain, row.ddl)
        for row in selected
        if row.action == "DROP"
    )
    assert drops == [
        (2, "unused", 10.0, "DROP INDEX [ix]]2] ON [public].[Orders]"),
        (3, "redundant", 10.0, "DROP INDEX [ix]]3] ON [public].[Orders]"),
    ]


def test_selection_creates_best_indexes_within_budget(selected):
    creates = sorted(
        (row.index_handle, row.reason, row.net_gain)
        for row in selected
        if row.action == "CREATE"
    )
    assert creates == [
        (2, "suggested", 290.0),
        (4, "suggested and seen in full scans", 490.0),
    ]
    assert sum(row.size_bytes for row in selected) <= 40_000 * CostModel().growth_share


def covers(covering, covered) -> bool:
    same_table = (covering.instance_id, covering.object_id) == (
        covered.instance_id,
        covered.object_id,
    )
    return (
        same_table
        and covering.key_ids[: len(covered.key_ids)] == covered.key_ids
        and {*covered.column_ids} <= {*covering.column_ids}
    )


def test_selection_skips_over_budget_candidates_and_merges_covered_ones(
    spark, tmp_path
):
    def make_suggestion_rows(handle, object_id, columns, cost):
        stats = {"avg_total_user_cost": cost, "avg_user_impact": 100, "user_seeks": 1}
        return make_missing_index_rows(
            handle, stats, {"statement": "[T]", "equality_columns": columns}, object_id
        )

    # The storage budget is 4,000 bytes, and an index entry takes 16 bytes plus 12 per column.
    columns = [{"column_id": n, "column_name": name} for n, name in enumerate("abc")]
    row_counts = {1: 100, 2: 10, 3: 25}
    append_table_file(
        tmp_path,
        "table_catalog",
        [
            {"object_id": n, "num_rows": num_rows, "table_columns": columns}
            for n, num_rows in row_counts.items()
        ],
    )
    append_table_file(
        tmp_path, "table_catalog", [{"object_id": 9, "data_length": 40_000}]
    )
    unused_index = {
        "index_id": 7,
        "index_name": "ix",
        "status": "VALID",
        "idx_scan": 0,
        "size_bytes": 9999,
        "index_columns": make_index_columns(2),
    }
    unusable_index = unused_index | {
        "object_id": 2,
        "status": "UNUSABLE",
        "size_bytes": 30,
        "index_columns": make_index_columns(0, 1),
    }
    append_table_file(tmp_path, "index_catalog", [unused_index, unusable_index])
    suggestions = [
        (1, "[a]", 9000),
        (1, "[b]", 8000),
        (2, "[a]", 5),
        (2, "[a], [b]", 900),
        (3, "[a]", 1),
        (3, "[a], [b]", 50),
    ]
    export_rows = [
        row
        for handle, suggestion in enumerate([*suggestions, (1, "[c]", 3)], start=1)
        for row in make_suggestion_rows(handle, *suggestion)
    ]
    for name, rows in {
        "view_exports": export_rows,
        "sql_cursors": [],
        "column_types": [],
    }.items():
        append_table_file(tmp_path, name, rows)
    plan = queries.workload_index_selection(spark, str(tmp_path))
    assert collect_sorted_rows(
        plan, "action", "index_handle", "read_gain", "size_bytes"
    ) == [
        ("CREATE", 1, 9000, 2800),
        ("CREATE", 5, 1, 700),
        ("KEEP", 7, 3, 0),
        ("REPLACE", 4, 905, 370),
    ]


def test_table_catalog_is_not_collected_for_broadcast(spark, tmp_path):
    rng = random.Random(1)
    names_by_table = [
        ["a", *(rng.randbytes(50).hex() for _ in range(50))] for _ in range(1000)
    ]
    columns_by_table = [
        [{"column_id": n, "column_name": name} for n, name in enumerate(names)]
        for names in names_by_table
    ]
    sizes = {"num_rows": 10, "data_length": 1000}
    append_table_file(
        tmp_path,
        "table_catalog",
        [
            {"object_id": n, "table_columns": columns, **sizes}
            for n, columns in enumerate(columns_by_table)
        ],
    )
    stats = {"avg_total_user_cost": 9, "avg_user_impact": 100, "user_seeks": 1}
    append_table_file(
        tmp_path,
        "view_exports",
        make_missing_index_rows(
            1, stats, {"statement": "[T]", "equality_columns": "[a]"}
        ),
    )
    for name in ("index_catalog", "sql_cursors", "column_types"):
        append_table_file(tmp_path, name, [])
    with recorded_work(spark, tmp_path / "events") as metrics:
        plan = collect_sorted_rows(
            queries.workload_index_selection(spark, str(tmp_path)),
            "action",
            "object_id",
            "size_bytes",
        )
    assert plan == [("CREATE", 1, 280)]
    assert (
        metrics.bytes_collected
        < sum(len(name) for names in names_by_table for name in names) / 2
    )


def test_sample_fleet_selection_is_consistent_and_exhausts_budget(
    spark, small_dir, monkeypatch
):
    candidates = []
    original_creates = selection._creates
    monkeypatch.setattr(
        selection,
        "_creates",
        lambda candidates_df, budgets: candidates.extend(candidates_df.collect())
        or original_creates(candidates_df, budgets),
    )
    plan = queries.workload_index_selection(spark, small_dir).collect()
    creates, drops = (
        [row for row in plan if row.action in actions]
        for actions in (["CREATE", "REPLACE"], ["DROP"])
    )
    assert 0 < len(creates) < len(candidates) and drops
    assert not any(
        covers(left, right) for left, right in itertools.permutations(creates, 2)
    )
    assert not any(
        (*created[:2], created.key_ids) == (*dropped[:2], dropped.key_ids)
        for created in creates
        for dropped in drops
    )

    remaining_budget = Counter()
    for row in read_table_rows(small_dir, "table_catalog"):
        remaining_budget[row["instance_id"]] += math.floor(
            (row["data_length"] or 0) * CostModel().growth_share
        )
    for step in plan:
        remaining_budget[step.instance_id] -= step.size_bytes
    assert min(remaining_budget.values()) >= 0
    assert all(
        candidate.size_bytes > remaining_budget[candidate.instance_id]
        or any(covers(created, candidate) for created in creates)
        for candidate in candidates
    )
