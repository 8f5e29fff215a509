import math
import random
from collections import Counter
from dataclasses import replace
from datetime import date, timedelta
from itertools import pairwise
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from fleettune.jobs.index_upkeep import index_upkeep_run
from fleettune.jobs.layout_maintenance import layout_maintenance_run
from fleettune.jobs.table_reindex import table_reindex_run
from fleettune.jobs.vacuum_analyze import vacuum_analyze_run
from fleettune.layouts import (
    bitmap,
    build,
    definitions,
    health,
    maintenance,
    merge,
    queries,
)
from fleettune.layouts.definitions import LayoutError
from fleettune.sources.schemas import ORDER_COLUMNS
from fleettune.sources.tables import read_table, read_tables
from fleettune.sqlfiles import load_equivalent_sql
from tests.events import recorded_work
from tests.support import (
    NOON,
    assert_matches_sql,
    collect_sorted_rows,
    read_rows_by_file,
    create_df,
    append_table_file,
    collect_rows,
    list_table_files,
    physical_plan,
    run_duckdb_query,
    read_table_rows,
    table,
)


@pytest.fixture(scope="module")
def tables(spark, tiny_dir):
    return read_tables(spark, tiny_dir, ["employees", "customer_orders"])


def assert_in_key_order(files: list[list[dict]], keys, descending=()) -> None:
    """Assert that each file is sorted, nulls last, and that key ranges overlap at most on a boundary key."""

    def sort_key(row):
        return [
            (
                row[key] is None,
                date.max - row[key] if key in descending and row[key] else row[key],
            )
            for key in keys
        ]

    sorted_files = sorted(
        files, key=lambda rows: (sort_key(rows[0]), sort_key(rows[-1]))
    )
    sort_keys = [sort_key(row) for rows in sorted_files for row in rows]
    assert sort_keys == sorted(sort_keys)


def assert_sequential_file_numbers(df, order) -> list[int]:
    """Assert that file numbers start at 1, have no gaps and never decrease in sort order, and return them."""
    file_numbers = [
        file_no for (file_no,) in collect_rows(df.orderBy(*order), "file_no")
    ]
    assert (
        all(curr - prev in (0, 1) for prev, curr in pairwise([0, *file_numbers]))
        and file_numbers[0] == 1
    )
    return file_numbers


def create_orders_df(spark, ids_by_file: dict[int, list[int]]):
    rows = [
        {"order_id": order_id, "file_id": file_id}
        for file_id, ids in ids_by_file.items()
        for order_id in ids
    ]
    return table(spark, "customer_orders", rows)


@pytest.mark.parametrize(
    ("query", "keys", "descending"),
    [
        (queries.layout_sorted, ["email"], []),
        (queries.layout_composite, ["order_date", "status"], ["order_date"]),
        (queries.layout_covering, ["customer_id", "order_date", "status"], []),
        (queries.layout_partial, ["department_id", "salary"], []),
        (queries.layout_expression, ["email_upper"], []),
        (queries.layout_prefix, ["last_name"], []),
        (queries.layout_merge_changes, ["order_date"], []),
    ],
)
def test_layouts_are_stored_in_key_order(
    spark, many_partitions, rough_dir, store, query, keys, descending
):
    files = read_rows_by_file(query(spark, rough_dir, store.root))
    assert len(files) > 1
    assert_in_key_order(files, keys, descending)


def test_filters_are_pushed_down_to_stored_layout(spark, tiny_dir):
    assert "StringStartsWith(last_name,Ma)" in physical_plan(
        queries.layout_prefix(spark, tiny_dir)
    )
    filtered_df = queries.layout_expression(spark, tiny_dir).filter(
        "email_upper = 'A@B'"
    )
    assert "EqualTo(email_upper,A@B)" in physical_plan(filtered_df)
    lookups_df = queries.employee_index_lookups(spark, tiny_dir, email="straße@b")
    assert "EqualTo(email_upper,STRASSE@B)" in physical_plan(
        lookups_df
    ) and "EqualTo(department_id,1)" in physical_plan(lookups_df)
    assert not any(tiny_dir in path for path in lookups_df.inputFiles())


def test_bloom_filters_are_written_for_configured_columns(store, tables):
    layout_df = build.build_layout(
        store, replace(definitions.EMP_DEPT, bloom_filters=("email",)), tables
    )
    sql = "SELECT DISTINCT path_in_schema FROM parquet_metadata(?) WHERE bloom_filter_offset IS NOT NULL"
    assert duckdb.execute(sql, [list_table_files(layout_df)]).fetchall() == [("email",)]


def test_skewed_key_is_split_across_files(many_partitions, store, tables):
    row_counts = [
        len(rows)
        for rows in read_rows_by_file(
            build.build_layout(store, definitions.EMP_STATUS, tables)
        )
    ]
    assert max(row_counts) < sum(row_counts) / 4


@pytest.mark.parametrize(
    "mistake",
    [
        {"table": "nowhere"},
        {"keys": ()},
        {"keys": ("badge_no",)},
        {"include": ("badge_no",)},
        {"descending": ("salary",)},
        {"where": "badge_no > 1"},
        {"computed": {"email": "upper("}},
    ],
)
def test_invalid_definition_aborts_all_builds(store, tables, mistake):
    with pytest.raises(LayoutError):
        build.build_layouts(
            store,
            [definitions.EMP_DEPT, replace(definitions.EMP_EMAIL, **mistake)],
            tables,
        )
    assert store.current().table_names() == []


def test_rerun_builds_only_new_and_changed_layouts(store, tables):
    build.build_layouts(store, [definitions.EMP_EMAIL, definitions.EMP_DEPT], tables)
    first_release = store.current()
    changed_layout = replace(definitions.EMP_DEPT, include=("salary",))
    summary_df = build.build_layouts(
        store, [definitions.EMP_EMAIL, changed_layout, definitions.EMP_STATUS], tables
    )
    assert store.current().paths("emp_email") == first_release.paths("emp_email")
    assert store.read("emp_dept").columns == ["department_id", "salary"]
    assert collect_sorted_rows(summary_df, "layout_name", "definition")[0] == (
        "emp_dept",
        changed_layout.as_json(),
    )


def test_failed_rebuild_keeps_previous_data_and_does_not_block_other_layouts(
    store, tables
):
    employee_count = build.build_layout(store, definitions.EMP_EMAIL, tables).count()
    layouts = [
        replace(definitions.EMP_EMAIL, where="assert_true(employee_id < 100) IS NULL"),
        definitions.EMP_DEPT,
        replace(definitions.EMP_STATUS, is_usable=False),
        replace(definitions.EMP_LASTNAME, is_temporary=True),
    ]
    outcomes_df = build.rebuild_layouts(store, layouts, tables)
    expected = [("emp_dept", "REBUILT", employee_count), ("emp_email", "FAILED", None)]
    assert (
        collect_sorted_rows(outcomes_df, "layout_name", "outcome", "row_count")
        == expected
    )
    assert (
        collect_sorted_rows(
            store.read(build.REBUILD_OUTCOMES_TABLE),
            "layout_name",
            "outcome",
            "row_count",
        )
        == expected
    )
    assert store.read("emp_email").count() == employee_count


def test_only_fragmented_rebuild_skips_unchanged_sorted_layouts(store, tables):
    healthy = definitions.EMP_EMAIL
    fragmented = definitions.EMP_DEPT
    redefined = definitions.EMP_STATUS
    build.rebuild_layouts(store, [healthy, fragmented, redefined], tables)
    with store.publish() as draft:
        draft.replace(fragmented.name, tables["employees"].repartition(4))
    layouts = [healthy, fragmented, replace(redefined, include=())]
    outcomes_df = build.rebuild_layouts(store, layouts, tables, only_fragmented=True)
    assert collect_sorted_rows(outcomes_df, "layout_name") == [
        ("emp_dept",),
        ("emp_status",),
    ]


def test_bitmap_counts_support_full_64_bit_id_range(spark):
    rng = random.Random(1)
    ids = {
        -(2**63),
        2**63 - 1,
        *range(-130, 130),
        *[rng.randrange(-(2**63), 2**63) for _ in range(50)],
    }
    rows = [
        (row_id, rng.choice(["x", "X", None]), rng.choice([1, 2, None]))
        for row_id in ids
    ]
    df = create_df(spark, "id long, a string, b long", rows)
    bitmap_a = bitmap.build_bitmap(df, "a", "id")
    bitmap_b = bitmap.build_bitmap(df, "b", "id")
    counts_df = bitmap.count_value_pairs(bitmap_a, "a", bitmap_b, "b")
    pair_counts = Counter(row[1:] for row in rows)
    a_counts = Counter(row[1] for row in rows)
    assert Counter(collect_rows(counts_df)) == Counter(
        (a, b, count, a_counts[a]) for (a, b), count in pair_counts.items()
    )


def test_files_with_shared_boundary_or_only_null_keys_are_not_misplaced(
    spark, many_partitions
):
    keys_by_file = {1: [1, 5], 2: [5, 9], 3: [6, 7], 4: [8, 8], 5: [None], 6: [9, None]}
    df = create_df(
        spark,
        "file_id long, k long",
        [(file, key) for file, keys in keys_by_file.items() for key in keys],
    )
    report = collect_sorted_rows(
        health.layout_health(df, ["k"]), "file_id", "misplaced", "fragmentation_pct"
    )
    assert report == [(file, file in (3, 4), 40) for file in keys_by_file]


def test_reorganize_rewrites_only_small_and_overlapping_files(
    spark, many_partitions, tmp_path, store
):
    healthy_files = {
        1: range(100),
        3: range(200, 300),
        8: range(700, 800),
        11: range(900, 1000),
    }
    small_files = {2: range(100, 105), 9: range(800, 810), 10: range(810, 820)}
    overlapping_files = {4 + n: range(300 + n, 700, 4) for n in range(4)}
    orders_df = create_orders_df(spark, healthy_files | small_files | overlapping_files)
    with store.publish() as draft:
        maintenance.mirror_source_files(draft, "t", orders_df)
    before_df = store.read("t")
    with store.publish() as draft:
        maintenance.reorganize(draft, "t", "order_id")
    after_df = store.read("t")

    assert (
        collect_sorted_rows(after_df)
        == collect_sorted_rows(before_df)
        == collect_sorted_rows(orders_df)
    )
    assert_in_key_order(read_rows_by_file(after_df), ["order_id"])
    assert len(read_rows_by_file(after_df)) < len(read_rows_by_file(before_df))
    assert len(set(after_df.inputFiles()) & set(before_df.inputFiles())) == len(
        healthy_files
    )
    assert collect_sorted_rows(
        after_df.filter(health.is_in_source_file()).select("file_id").distinct()
    ) == [(file,) for file in healthy_files]
    paths_in_use = tuple(
        path.removeprefix("file:") for path in store.current().paths_in_use("t")
    )
    assert all(path.startswith(paths_in_use) for path in list_table_files(after_df))
    assert all(
        health.SOURCE_FILE not in release.read_text()
        for release in tmp_path.glob("*/_releases/*.json")
    )


@pytest.mark.parametrize("seed", range(3))
def test_reorganize_removes_overlaps_without_increasing_file_count(spark, store, seed):
    rng = random.Random(seed)
    file_specs = [
        (rng.randrange(300), rng.choice([1, 4, 25]), rng.choice([1, 20, 20, 90]))
        for _ in range(25)
    ]
    rows = [
        (file, low + rng.randrange(width))
        for file, (low, width, size) in enumerate(file_specs)
        for _ in range(size)
    ]
    sorted_df = (
        create_df(spark, "file long, k long", rows)
        .repartition("file")
        .sortWithinPartitions("file", "k")
    )
    with store.publish() as draft:
        draft.replace("t", sorted_df, folder_by="file")
        maintenance.reorganize(draft, "t", "k")
    files = read_rows_by_file(store.read("t"))
    assert_in_key_order(files, ["k"])
    assert len(files) <= len(file_specs)
    assert collect_sorted_rows(store.read("t")) == sorted((key,) for _, key in rows)


def test_rebuild_respects_fill_factor_with_skewed_key(spark, tmp_path, store):
    rng = random.Random(2)
    rows = [
        {"order_id": n, "customer_id": rng.choice([1, 1, None, n]), "file_id": n % 7}
        for n in range(705)
    ]
    append_table_file(tmp_path, "customer_orders", rows)
    row_limit = math.ceil(101 * 0.8)
    rebuilt_df = queries.rebuild_layout(spark, str(tmp_path), store.root)

    file_numbers = [
        n
        for (n,) in collect_rows(
            rebuilt_df.orderBy(F.asc_nulls_last("customer_id"), "order_id"),
            "new_file_no",
        )
    ]
    assert len(file_numbers) == len(rows)
    assert file_numbers[0] == 1 and all(
        curr - prev in (0, 1) for prev, curr in pairwise(file_numbers)
    )
    files = read_rows_by_file(store.read("orders_by_customer"))
    assert sorted(map(len, files)) == sorted(Counter(file_numbers).values())
    assert max(map(len, files)) <= row_limit and len(files) < 2 * math.ceil(
        len(rows) / row_limit
    )


def test_rebuild_reduces_lookup_cost(spark, store):
    orders_df = create_orders_df(
        spark, {file: range(file, 400, 4) for file in range(4)}
    )
    with store.publish() as draft:
        maintenance.rebuild(draft, "t", orders_df, ["order_id"], "file_id")
    cost_before = health.lookup_cost(orders_df, "order_id").first()
    cost_after = health.lookup_cost(
        store.read("t"), "order_id", health.logical_file_path()
    ).first()
    assert (cost_before.files_per_lookup, cost_before.rows_read_pct) == pytest.approx(
        (3.97, 99.25)
    )
    assert cost_after.files_per_lookup == 1 and cost_after.rows_read_pct <= 20


def test_maintenance_is_noop_for_sorted_table(spark, store):
    with store.publish() as draft:
        maintenance.mirror_source_files(
            draft, "t", create_orders_df(spark, {1: [1, 2], 2: [3, 4]})
        )
        paths = draft.paths("t")
        assert maintenance.maintain(
            draft, "t", "order_id"
        ) == maintenance.MaintenanceOutcome("order_id", 0, "NONE", 4, 0, 0)
        assert draft.paths("t") == paths


def test_external_table_is_maintained_per_partition(spark, store, tmp_path):
    spark.range(40).selectExpr("id", "1 AS day").repartition(4).write.partitionBy(
        "day"
    ).parquet(f"{tmp_path}/t")
    with store.publish() as draft:
        with pytest.raises(ValueError, match="folder names"):
            draft.adopt("t", f"{tmp_path}/t")
        draft.adopt("t", f"{tmp_path}/t/day=1")
        assert maintenance.maintain(draft, "t", "id").action == "REBUILD"
    assert collect_sorted_rows(store.read("t")) == collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/t"), "id"
    )


def test_rewrite_that_drops_rows_is_not_published(spark, store, monkeypatch):
    orders_df = create_orders_df(spark, {1: [1, 4], 2: [2, 3]})
    with store.publish() as draft:
        maintenance.mirror_source_files(draft, "t", orders_df)
    monkeypatch.setattr(
        maintenance, "in_key_order", lambda df, *_, **__: df.filter("order_id > 1")
    )
    with pytest.raises(maintenance.RowMismatchError), store.publish() as draft:
        maintenance.maintain(draft, "t", "order_id")
    assert collect_sorted_rows(store.read("t")) == collect_sorted_rows(orders_df)


def test_merge_applies_inserts_updates_and_deletes(spark, tmp_path, store):
    def make_version(version_no, order_id, day_received, **fields):
        return {
            "version_no": version_no,
            "order_id": order_id,
            "received_at": NOON + timedelta(day_received),
            **fields,
        }

    first_date = date(2025, 1, 1)
    second_date = date(2025, 1, 2)
    orders = [
        {"order_id": n, "status": "Pending", "order_date": first_date}
        for n in (1, 2, 3, 4)
    ]
    versions = [
        make_version(10, 2, 0, status="Pending", order_date=second_date),
        make_version(11, 3, 0, is_deleted=True),
        make_version(12, 4, 0, status="Shipped"),
        make_version(13, 5, 1, status="Pending"),
        make_version(1, 3, 2, status="Pending"),
        make_version(2, 4, 2, status="Pending"),
        make_version(3, 2, 3, status="Pending", order_date=first_date),
    ]
    sources = {"customer_orders": table(spark, "customer_orders", orders)}
    for batch in (versions[:3], versions + versions):
        append_table_file(tmp_path, "order_versions", batch)
        versions_df = read_table(spark, str(tmp_path), "order_versions")
        assert not merge.is_up_to_date(
            store.current(), definitions.ORD_PENDING, sources, versions_df
        )
        pending_df = merge.keep_layout_current(
            store, definitions.ORD_PENDING, sources, versions_df
        )
        assert merge.is_up_to_date(
            store.current(), definitions.ORD_PENDING, sources, versions_df
        )
    assert collect_sorted_rows(pending_df, "order_id", "order_date", "version_no") == [
        (1, first_date, None),
        (2, second_date, 10),
        (5, None, 13),
    ]
    assert "EqualTo(order_date,2025-01-02)" in physical_plan(
        pending_df.filter(F.col("order_date") == second_date)
    )


def test_merge_preserves_sort_order_of_descending_and_covering_layouts(
    spark, many_partitions, rough_dir, store
):
    merged_df = index_upkeep_run(spark, rough_dir, store.root)
    _, live_rows = run_duckdb_query(
        f"SELECT {', '.join(ORDER_COLUMNS)} FROM ({load_equivalent_sql(vacuum_analyze_run)})",
        rough_dir,
    )
    version_count = len(
        {row["version_no"] for row in read_table_rows(rough_dir, "order_versions")}
    )
    for layout in definitions.ORDER_INDEXES:
        layout_df = merged_df.filter(F.col("layout_name") == layout.name)
        assert Counter(
            collect_rows(layout_df, *ORDER_COLUMNS, "versions_applied")
        ) == Counter((*row, version_count) for row in live_rows)
        assert assert_sequential_file_numbers(layout_df, layout.order())[-1] > 1
        assert_in_key_order(
            read_rows_by_file(store.read(layout.name)),
            layout.entry_key,
            layout.descending,
        )


def test_batch_lookup_is_shared_across_layouts(spark, tmp_path, store):
    num_orders = 5000
    append_table_file(
        tmp_path,
        "customer_orders",
        [{"order_id": n, "customer_id": n % 9} for n in range(num_orders)],
    )
    append_table_file(
        tmp_path,
        "order_versions",
        [{"version_no": n, "order_id": n} for n in range(0, num_orders, 500)],
    )
    with recorded_work(spark, tmp_path / "events") as metrics:
        assert (
            index_upkeep_run(spark, str(tmp_path), store.root, loads=1).count()
            == 2 * num_orders
        )
    assert metrics.rows_read < 18 * num_orders
    with recorded_work(spark, tmp_path / "idle_events") as metrics:
        assert (
            index_upkeep_run(spark, str(tmp_path), store.root, loads=1).count()
            == 2 * num_orders
        )
    assert metrics.rows_read < 3 * num_orders and not metrics.rows_written


def test_layouts_sharing_a_ledger_miss_no_versions_when_layout_list_changes(
    spark, tmp_path, store, monkeypatch
):
    def append_version_and_run(version_no, *layouts):
        append_table_file(
            tmp_path,
            "order_versions",
            [{"version_no": version_no, "order_id": version_no, "status": "New"}],
        )
        index_upkeep_run(spark, str(tmp_path), store.root, layouts, loads=1)

    def fail_on_covering(draft, layout, changes, original_rewrite=merge._rewrite_files):
        if layout == covering:
            raise OSError("made-up failure")
        original_rewrite(draft, layout, changes)

    by_date, covering = definitions.ORDER_INDEXES
    append_table_file(
        tmp_path,
        "customer_orders",
        [{"order_id": n, "status": "Old"} for n in range(4)],
    )
    append_version_and_run(1, by_date, covering)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(merge, "_rewrite_files", fail_on_covering)
        append_version_and_run(2, by_date)
    assert collect_sorted_rows(
        store.read(by_date.name).filter("status = 'New'"), "order_id"
    ) == [(1,)]

    only_new = replace(by_date, where="status = 'New'")
    append_version_and_run(3, only_new)
    sources = {"customer_orders": read_table(spark, str(tmp_path), "customer_orders")}
    versions_df = read_table(spark, str(tmp_path), "order_versions")
    assert [
        merge.is_up_to_date(store.current(), layout, sources, versions_df)
        for layout in (only_new, covering)
    ] == [True, False]
    assert collect_sorted_rows(store.read(only_new.name), "order_id") == [
        (1,),
        (2,),
        (3,),
    ]
    covering_df = merge.keep_layout_current(
        store, covering, sources, versions_df, loads=1
    )
    assert collect_sorted_rows(covering_df, "order_id", "version_no") == [
        (0, None),
        (1, 1),
        (2, 2),
        (3, 3),
    ]
    assert merge.is_up_to_date(store.current(), covering, sources, versions_df)


def test_null_and_duplicate_keys_merge_consistently_across_layouts(
    spark, tmp_path, store
):
    append_table_file(
        tmp_path, "customer_orders", [{"order_id": n} for n in (1, 1, 2, 2, 3, 3)]
    )
    versions = [
        {"version_no": 1, "order_id": 2, "status": ""},
        {"version_no": 2, "order_id": 3, "is_deleted": True},
        {"version_no": 3, "order_id": None, "status": "New"},
    ]
    append_table_file(tmp_path, "order_versions", versions + versions)
    merged_df = index_upkeep_run(spark, str(tmp_path), store.root, loads=1)
    rows = [(1, None), (1, None), (2, ""), (2, ""), (None, "New")]
    expected = [
        (layout.name, *row, 3) for layout in definitions.ORDER_INDEXES for row in rows
    ]
    assert Counter(
        collect_rows(merged_df, "layout_name", "order_id", "status", "versions_applied")
    ) == Counter(expected)


def test_merge_rewrites_only_affected_files_unless_base_table_changes(
    spark, many_partitions, tmp_path, store
):
    def make_pending_order(order_id, day_offset):
        return {
            "order_id": order_id,
            "status": "Pending",
            "order_date": date(2025, 1, 1) + timedelta(day_offset),
        }

    def append_and_merge(table_name, rows):
        append_table_file(tmp_path, table_name, rows)
        layout_df = queries.layout_merge_changes(
            spark, str(tmp_path), store.root, loads=1
        )
        assert_in_key_order(read_rows_by_file(layout_df), ["order_date", "order_id"])
        assert_matches_sql(layout_df, queries.layout_merge_changes, str(tmp_path))
        return set(layout_df.inputFiles())

    append_table_file(tmp_path, "order_versions", [])
    initial_files = append_and_merge(
        "customer_orders", [make_pending_order(n, n) for n in range(400)]
    )
    merged_files = append_and_merge(
        "order_versions", [make_pending_order(399, -5) | {"version_no": 1}]
    )
    assert (len(initial_files), len(initial_files - merged_files)) == (8, 2)
    assert not merged_files & append_and_merge(
        "customer_orders", [make_pending_order(400, 7)]
    )


def test_only_layouts_of_changed_tables_are_rebuilt(spark, tmp_path, store):
    def append_employee_and_reload(employee_id):
        append_table_file(tmp_path, "employees", [{"employee_id": employee_id}])
        return read_tables(spark, str(tmp_path), ["employees", "customer_orders"])

    layouts = [definitions.EMP_EMAIL, definitions.ORD_COVERING]
    append_table_file(tmp_path, "customer_orders", [{"order_id": 1}])
    build.build_layouts(store, layouts, append_employee_and_reload(1))
    original_paths = store.current().paths("ord_covering")
    assert collect_sorted_rows(
        build.build_layouts(store, layouts, append_employee_and_reload(2)),
        "layout_name",
        "row_count",
    )[0] == ("emp_email", 2)
    outcomes_df = build.rebuild_layouts(
        store, layouts, append_employee_and_reload(3), only_fragmented=True, fill_pct=50
    )
    assert collect_sorted_rows(outcomes_df, "layout_name", "row_count") == [
        ("emp_email", 3)
    ]
    assert max(map(len, read_rows_by_file(store.read("emp_email")))) == 2
    assert store.current().paths("ord_covering") == original_paths


def test_reindex_rebuilds_all_table_layouts_at_fill_factor(spark, rough_dir, store):
    employees = read_table_rows(rough_dir, "employees")
    rebuilt_df = table_reindex_run(spark, rough_dir, store.root)
    row_limit = math.ceil(math.ceil(len(employees) / 16) * 8 / 10)
    for layout in definitions.EMPLOYEE_INDEXES:
        layout_df = rebuilt_df.filter(F.col("layout_name") == layout.name)
        stored_df = store.read(layout.name)
        expected_rows = [
            row for row in employees if not layout.where or row["status"] == "Active"
        ]
        assert collect_sorted_rows(layout_df, "employee_id", "row_limit") == sorted(
            (row["employee_id"], row_limit) for row in expected_rows
        )
        row_counts = Counter(
            assert_sequential_file_numbers(
                layout_df.join(stored_df, "employee_id"), layout.order()
            )
        )
        assert sorted(row_counts.values()) == sorted(
            map(len, read_rows_by_file(stored_df))
        )
        assert max(row_counts.values()) <= row_limit and len(
            row_counts
        ) <= 3 * math.ceil(len(expected_rows) / row_limit)


def test_large_overlapping_files_are_rebuilt_across_many_tasks(
    spark, tmp_path, store, monkeypatch
):
    monkeypatch.setattr(build, "FILE_BYTES", 1000)
    append_table_file(
        tmp_path,
        "customer_orders",
        [{"order_id": n, "file_id": n % 2} for n in range(3000)],
    )
    assert collect_rows(
        layout_maintenance_run(spark, str(tmp_path), store.root, keys=["order_id"]),
        "action",
    ) == [("REBUILD",)]
    assert (
        len(
            {
                Path(path).name.split("-")[1]
                for path in list_table_files(store.read("orders_by_order_id"))
            }
        )
        > 15
    )
    # Based on the fill factor alone, the rows would fit in three files.
    assert (
        queries.rebuild_layout(spark, str(tmp_path))
        .agg(F.max("new_file_no"))
        .first()[0]
        == 9
    )
