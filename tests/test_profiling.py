import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from itertools import groupby
from pathlib import Path

import pytest

from fleettune.operators import ordered
from fleettune.profiling import columns, histograms, keys, queries, stored
from fleettune.sources.scratch import materialize
from fleettune.sources.tables import read_table
from tests.events import recorded_work
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    create_df,
    append_table_file,
    collect_rows,
    read_table_rows,
)

JANUARY = datetime(2025, 1, 1)
APRIL = datetime(2025, 4, 1)


def test_table_statistics_match_source_files(spark, rough_dir):
    profile = queries.profile_tables(spark, rough_dir).collect()
    assert len(profile) == 5
    for name, *stats in profile:
        rows, files = read_table_rows(rough_dir, name), list(
            Path(rough_dir, f"{name}.parquet").iterdir()
        )
        assert stats == [
            len(rows),
            len(rows[0]),
            len(files),
            sum(file.stat().st_size for file in files),
            APRIL,
        ]


def test_file_count_includes_empty_files(spark, tmp_path):
    append_table_file(tmp_path, "customers", [{"customer_id": 1}])
    append_table_file(tmp_path, "customers", [])
    total_bytes = sum(file.stat().st_size for file in tmp_path.glob("*/*.parquet"))
    profile_df = queries.profile_tables(spark, str(tmp_path), names=["customers"])
    assert collect_rows(profile_df, "num_rows", "file_count", "total_bytes") == [
        (1, 2, total_bytes)
    ]


def test_min_and_max_use_native_type_ordering(spark):
    rows = [
        (9, "", Decimal("-0.50"), date(2020, 1, 2), None),
        (10, "Z", Decimal(10), None, None),
    ]
    rows.append((10, "a", Decimal(9), date(1999, 1, 2), None))
    mixed_df = create_df(
        spark, "n long, t string, m decimal(18,2), d date, nothing string", rows
    )
    stats_df = columns.column_statistics(columns.value_counts({"mixed": mixed_df}))
    assert collect_sorted_rows(
        stats_df, "column_name", "num_nulls", "num_distinct", "low_value", "high_value"
    ) == [
        ("d", 1, 2, "1999-01-02", "2020-01-02"),
        ("m", 0, 3, "-0.50", "10.00"),
        ("n", 0, 2, "9", "10"),
        ("nothing", 3, 0, None, None),
        ("t", 0, 3, "", "a"),
    ]


@pytest.mark.parametrize("query", [queries.profile_histograms, queries.profile_keys])
def test_ordered_profiles_are_independent_of_partition_boundaries(
    spark, many_partitions, tiny_dir, query
):
    assert_matches_sql(query(spark, tiny_dir), query, tiny_dir)


def test_frequent_value_stays_in_one_bucket_and_skips_bucket_numbers(spark):
    df = create_df(
        spark,
        "many long, few long",
        [(value, value % 4) for value in [1, 2, 2, 2, 2, 2, 3, 4, 5, 6]],
    )
    buckets_df = histograms.exact_histograms(columns.value_counts({"t": df}), buckets=4)
    assert collect_sorted_rows(
        buckets_df.filter("kind = 'HEIGHT BALANCED'"),
        "bucket_no",
        "low_value",
        "high_value",
        "row_count",
    ) == [
        (1, "1", "1", 1),
        (3, "2", "3", 6),
        (4, "4", "6", 3),
    ]
    assert collect_sorted_rows(
        buckets_df.filter("kind = 'FREQUENCY'"), "bucket_no", "row_count"
    ) == [(1, 1), (2, 2), (3, 6), (4, 1)]


def test_clustering_factor_matches_brute_force_scan(spark, many_partitions):
    rng = random.Random(3)
    choices = ([None, 1, 1, *range(20)], [None, "a", "B"], [1, 1, 1, 2])
    rows = [tuple(map(rng.choice, choices)) for _ in range(90)]
    sorted_rows = sorted(
        (row for row in rows if row[:2] != (None, None)),
        key=lambda row: [(v is None, v) for v in row],
    )
    clustering_factor = len(list(groupby(file for _, _, file in sorted_rows)))
    actual_df = keys.key_statistics(
        create_df(spark, "a long, b string, file_id long", rows), [("a", "b")]
    )
    assert collect_rows(actual_df) == [
        (
            "a,b",
            len(sorted_rows),
            len({row[:2] for row in sorted_rows}),
            2,
            clustering_factor,
        )
    ]


def test_profiles_handle_nulls_and_duplicates_across_slices(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(ordered, "MIN_ROWS_PER_SLICE", 3)
    rng = random.Random(4)
    choices = (
        [None, 1, 1, 1, *range(-9, 9)],
        [None, "", "a", "B", "é"],
        [None, 1, 1, 2],
    )
    rows = [tuple(map(rng.choice, choices)) for _ in range(150)] * 2
    df = create_df(spark, "a long, b string, file_id long", rows)

    keyed_rows = [row for row in rows if row[:2] != (None, None)]
    sorted_rows = sorted(
        keyed_rows, key=lambda row: [*[(v is None, v) for v in row[:2]], row[2] or 0]
    )
    # A leading null file_id does not count as a file change.
    clustering_factor = (
        len(list(groupby([None, *(file for _, _, file in sorted_rows)]))) - 1
    )
    expected = (
        "a,b",
        len(sorted_rows),
        len({row[:2] for row in sorted_rows}),
        3,
        clustering_factor,
    )
    assert collect_rows(keys.key_statistics(df, [("a", "b")])) == [expected]

    values = [a for a, _, _ in rows if a is not None]
    bucket_numbers = sorted(
        -(-7 * sum(other <= value for other in values) // len(values))
        for value in values
    )
    buckets_df = histograms.exact_histograms(columns.value_counts({"t": df}), buckets=7)
    expected = [
        (bucket_no, len(list(group))) for bucket_no, group in groupby(bucket_numbers)
    ]
    assert (
        collect_sorted_rows(
            buckets_df.filter("column_name = 'a'"), "bucket_no", "row_count"
        )
        == expected
    )


@pytest.mark.parametrize(
    "profile",
    [
        lambda df: keys.key_statistics(df, [("code",)]),
        lambda df: histograms.exact_histograms(
            materialize(columns.value_counts({"t": df}))
        ),
    ],
    ids=["keys", "histograms"],
)
def test_values_are_shuffled_once_to_count_and_once_to_sort(spark, tmp_path, profile):
    # The codes are synthetic, and random so that they do not compress.
    rng = random.Random(6)
    df = create_df(
        spark,
        "code string, file_id long",
        [(rng.randbytes(100).hex(), 1) for _ in range(10_000)],
    )
    with recorded_work(spark, tmp_path / "events") as metrics:
        profile(df).collect()
    assert metrics.bytes_shuffled < 2.8 * 200 * 10_000


def test_approximate_distinct_counts_are_within_tolerance(spark, rough_dir):
    rows = read_table_rows(rough_dir, "statement_log")
    profile = collect_rows(queries.profile_columns_approx(spark, rough_dir))
    assert [row[0] for row in profile] == list(rows[0])
    for name, num_rows, num_nulls, estimate in profile:
        values = [row[name] for row in rows if row[name] is not None]
        assert (num_rows, num_nulls) == (len(rows), len(rows) - len(values))
        assert estimate == pytest.approx(len(set(values)), rel=0.03)


def test_approximate_distinct_count_is_zero_only_for_all_null_column(spark):
    profile_df = columns.approximate_column_statistics(
        create_df(spark, "blank string, nothing string", [("", None)])
    )
    assert collect_rows(profile_df) == [("blank", 1, 0, 1), ("nothing", 1, 1, 0)]


@pytest.mark.parametrize("count", [1, 3, 30_000])
def test_approximate_histogram_has_bounded_rank_error_and_exact_counts(spark, count):
    rng = random.Random(count)
    values = sorted(
        rng.choice([50, int(rng.lognormvariate(6, 3))]) for _ in range(count)
    )
    df = create_df(
        spark, "v long", [(value,) for value in [*values, None]]
    ).repartition(5)
    histogram = collect_sorted_rows(histograms.approximate_histogram(df, "v"))
    assert [row[0] for row in histogram] == list(range(1, 255))
    assert histogram[-1][1] == values[-1]
    cumulative_count = 0
    for bucket_no, bound, row_count in histogram:
        cumulative_count += row_count
        target_rank = count * bucket_no / 254
        tolerance = 0.001 * count + 1
        assert (
            bisect_left(values, bound) < cumulative_count == bisect_right(values, bound)
        )
        assert (
            bisect_left(values, bound) + 1 - tolerance
            <= target_rank
            <= cumulative_count + tolerance
        )


def test_sampled_frequencies_are_within_tolerance_and_independent_of_partitioning(
    spark, rough_dir
):
    true_counts = Counter(
        row["status"] for row in read_table_rows(rough_dir, "customer_orders")
    )
    sample = collect_sorted_rows(queries.profile_sampled_frequencies(spark, rough_dir))
    assert {status for status, count in true_counts.items() if count >= 400} <= {
        row[0] for row in sample
    }
    for status, sample_rows, estimate in sample:
        assert estimate == 10 * sample_rows
        assert (
            abs(estimate - true_counts[status])
            <= 12 * math.sqrt(true_counts[status]) + 10
        )
    repartitioned_df = read_table(spark, rough_dir, "customer_orders").repartition(7)
    assert (
        collect_sorted_rows(
            columns.sampled_frequencies(repartitioned_df, "status", ["order_id"])
        )
        == sample
    )


def test_refresh_analyzes_only_new_and_stale_tables(spark, store, tmp_path):
    def create_table(num_rows, column="id"):
        spark.range(num_rows, numPartitions=1).toDF(column).write.mode(
            "ignore"
        ).parquet(f"{tmp_path}/{column}{num_rows}")
        return spark.read.parquet(f"{tmp_path}/{column}{num_rows}")

    with store.publish() as draft:
        stored.analyze(
            draft,
            {
                name: create_table(30)
                for name in ("at_limit", "grown", "shrunk", "unlisted")
            },
            JANUARY,
        )
    current_tables = {
        "at_limit": create_table(33),
        "grown": create_table(34, "renamed"),
        "shrunk": create_table(26),
        "new": create_table(0),
    }
    with store.publish() as draft:
        stored.save_table_statistics(draft, current_tables, APRIL)
    assert collect_sorted_rows(
        stored.refresh_stale_statistics(store, current_tables, APRIL)
    ) == [
        ("at_limit", 30, 33, "FRESH", 30, JANUARY),
        ("grown", 30, 34, "STALE", 34, APRIL),
        ("new", None, 0, "NEW", 0, APRIL),
        ("shrunk", 30, 26, "STALE", 26, APRIL),
    ]
    assert collect_sorted_rows(
        store.read(stored.COLUMN_STATISTICS),
        "table_name",
        "column_name",
        "num_distinct",
    ) == [
        ("at_limit", "id", 30),
        ("grown", "renamed", 34),
        ("new", "id", 0),
        ("shrunk", "id", 26),
        ("unlisted", "id", 30),
    ]

    release_number = store.current().number
    assert (
        collect_sorted_rows(
            stored.refresh_stale_statistics(store, current_tables, APRIL), "decision"
        )
        == [("FRESH",)] * 4
    )
    assert store.current().number == release_number


def test_refresh_recomputes_existing_histograms_and_key_statistics(
    spark, store, tmp_path
):
    def append_customers_and_reload(ids):
        append_table_file(tmp_path, "customers", [{"customer_id": n} for n in ids])
        return {"customers": read_table(spark, str(tmp_path), "customers")}

    with store.publish() as draft:
        stored.analyze(
            draft,
            append_customers_and_reload(range(10)),
            JANUARY,
            with_histograms=True,
            keys={"customers": [["customer_id"]]},
        )
    stored.refresh_stale_statistics(
        store, append_customers_and_reload(range(10, 1000)), APRIL
    )
    assert collect_sorted_rows(
        store.read(stored.HISTOGRAMS).groupBy("kind").sum("row_count")
    ) == [("HEIGHT BALANCED", 1000)]
    assert collect_sorted_rows(
        store.read(stored.KEY_STATISTICS), "distinct_keys", "file_count"
    ) == [(1000, 2)]
