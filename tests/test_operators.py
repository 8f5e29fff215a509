import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleettune.operators import joins, ordered
from fleettune.operators.audit import DIFFERENCES_TABLE, RewritePair, audit_rewrites
from fleettune.operators.bags import bag_difference
from fleettune.operators.joins import join_aggregate, not_in
from fleettune.operators.kmeans import refine_clusters
from fleettune.operators.ordered import with_preceding_aggregates, with_previous_row
from fleettune.operators.ranking import first_per_group, paginate, top_per_group
from fleettune.operators.versions import apply_versions
from tests.support import collect_sorted_rows, create_df, collect_rows, physical_plan


@pytest.fixture(scope="module")
def series() -> list[tuple]:
    """Return (group, position, value) rows that include a skewed group and a null group."""
    rng = random.Random(5)
    positions = rng.sample(range(-500, 500), 300)
    return [
        (
            rng.choice(["hot"] * 6 + ["a", "b", None]),
            pos,
            rng.choice([None, *range(-9, 9)]),
        )
        for pos in positions
    ]


def before(series, row) -> list[tuple]:
    return sorted(
        (other for other in series if other[0] == row[0] and other[1] < row[1]),
        key=lambda r: r[1],
    )


def test_running_aggregates_carry_across_slices(
    spark, many_partitions, monkeypatch, series
):
    monkeypatch.setattr(ordered, "ROWS_PER_SLICE", 16)
    df = create_df(spark, "g string, at long, v long", series)
    actual_df = with_preceding_aggregates(
        df, ["g"], ["at"], total=(F.sum, "v"), most=(F.max, "v"), least=(F.min, "v")
    )

    def expected_row(row):
        values = [value for _, _, value in before(series, row) if value is not None]
        return (
            (*row, sum(values), max(values), min(values))
            if values
            else (*row, None, None, None)
        )

    assert Counter(collect_rows(actual_df)) == Counter(map(expected_row, series))


@pytest.mark.parametrize("width", [None, 1, 7, 10_000])
def test_previous_row_is_found_across_slices_and_gaps(
    spark, many_partitions, series, width
):
    df = create_df(spark, "g string, at long, v long", series)
    actual_df = with_previous_row(
        df, ["g"], ["at"], ["at", "v"], F.floor(F.col("at") / width) if width else None
    )
    expected = [
        (*row, preceding[-1][1:] if (preceding := before(series, row)) else None)
        for row in series
    ]
    assert Counter(collect_rows(actual_df)) == Counter(expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_broadcast_and_salted_aggregate_joins_return_same_rows(
    spark, configure, monkeypatch, series, how
):
    monkeypatch.setattr(joins, "HOT_KEYS", 1)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = create_df(spark, "g string, at long, v long", series + series[:20])
    agg_df = df.filter("g IS DISTINCT FROM 'b'").groupBy("g").count()
    broadcast_df, salted_df = (
        join_aggregate(df, agg_df, ["g"], how, broadcast_limit=limit)
        for limit in (10_000, 10)
    )
    assert (
        collect_sorted_rows(broadcast_df)
        == collect_sorted_rows(salted_df)
        == collect_sorted_rows(df.join(agg_df, "g", how))
    )
    assert "SortMergeJoin" not in physical_plan(broadcast_df)
    assert re.search(r"SortMergeJoin \[g#\d+, _salt#", physical_plan(salted_df))


def test_skew_aware_join_splits_hot_key_when_other_side_is_aggregated(
    spark, eager_skew_splitting
):
    df = spark.range(40_000).withColumn("k", F.least("id", F.lit(50)))
    agg_df = spark.range(100).groupBy((F.col("id") % 60).alias("k")).count()
    plain_df = df.join(agg_df, "k")
    skew_aware_df = joins.skew_aware_join(df, agg_df, ["k"])
    assert collect_sorted_rows(skew_aware_df) == collect_sorted_rows(plain_df)
    assert (
        "skew=true" in physical_plan(skew_aware_df),
        "skew=true" in physical_plan(plain_df),
    ) == (True, False)


@pytest.mark.parametrize(
    ("others", "expected"),
    [([], [None, 1, 2]), ([1, 1], [2]), ([1, None], []), ([None], []), ([3], [1, 2])],
)
def test_not_in_follows_three_valued_logic(spark, others, expected):
    df = create_df(spark, "k long", [(1,), (2,), (None,)])
    actual_df = not_in(
        df, create_df(spark, "k long", [(value,) for value in others]), "k"
    )
    assert collect_sorted_rows(actual_df) == [(value,) for value in expected]


def test_group_limit_is_applied_before_shuffle(spark):
    df = spark.range(1000).withColumn("g", F.col("id") > 0)
    top_df = top_per_group(df, ["g"], [F.desc("id")], 2)
    first_df = first_per_group(df, ["g"], ["id"])
    assert collect_sorted_rows(top_df, "id", "rank_no") == [(0, 1), (998, 2), (999, 1)]
    assert collect_sorted_rows(first_df, "id") == [(0,), (1,)]
    assert "row_number(), 2, Partial" in physical_plan(top_df)
    assert "row_number(), 1, Partial" in physical_plan(first_df)


def test_paginate_avoids_global_sort(spark):
    page_df = paginate(spark.range(100), [F.desc("id")], size=3, offset=3)
    assert collect_rows(page_df) == [(96, 4), (95, 5), (94, 6)]
    assert "TakeOrderedAndProject" in physical_plan(page_df)


def test_bag_difference_counts_duplicates_and_is_null_safe(spark):
    old_df = create_df(
        spark, "only_here long, v string", [(1, None), (2, "a"), (3, "a"), (4, "b")]
    )
    new_df = create_df(spark, "v string", [("a",), (None,), ("B",), ("b",)])
    assert collect_sorted_rows(bag_difference(old_df, new_df)) == [
        ("B", 0, 1, "after"),
        ("a", 2, 1, "before"),
    ]
    assert bag_difference(old_df, old_df).isEmpty()


def test_apply_versions_uses_highest_version_per_key(spark):
    base_df = create_df(
        spark, "k long, v string", [(1, "kept"), (2, "old"), (3, "old"), (4, "old")]
    )
    versions = [
        (2, None, 9, False),
        (2, "late", 8, False),
        (3, None, 1, True),
        (4, None, 2, True),
    ]
    versions += [
        (4, "back", 3, False),
        (4, "back", 3, False),
        (5, "new", 4, False),
        (6, None, 5, True),
    ]
    versions_df = create_df(
        spark, "k long, v string, version_no long, is_deleted boolean", versions
    )
    merged_df = apply_versions(base_df, versions_df, ["k"])
    assert collect_sorted_rows(merged_df) == [
        (1, "kept", None),
        (2, None, 9),
        (4, "back", 3),
        (5, "new", 4),
    ]
    assert (
        collect_sorted_rows(apply_versions(merged_df, versions_df, ["k"]))
        == collect_sorted_rows(apply_versions(merged_df, versions_df.limit(0), ["k"]))
        == collect_sorted_rows(merged_df)
    )


def test_audit_stores_mismatched_rows_and_reports_empty_pairs(spark, store):
    df = create_df(spark, "k long", [(1,), (1,), (None,)])
    pairs = [
        RewritePair("same", ["k"], df, df),
        RewritePair("distinct", ["k"], df, df.distinct()),
        RewritePair("adds_null", ["k"], df.dropna(), df),
        RewritePair("empty", ["k"], df.limit(0), df.limit(0)),
    ]
    assert collect_sorted_rows(audit_rewrites(store, pairs)) == [
        ("adds_null", 2, 3, 0, 1, False),
        ("distinct", 3, 2, 1, 0, False),
        ("empty", 0, 0, 0, 0, True),
        ("same", 3, 3, 0, 0, True),
    ]
    assert collect_sorted_rows(store.read(DIFFERENCES_TABLE)) == [
        ("adds_null", "after", None, 0, 1),
        ("distinct", "before", 1, 2, 1),
    ]


def test_kmeans_converges_from_poor_initialization(spark):
    points = [(n, {"x": n / 100}, 1) for n in range(10)] + [
        (n, {"y": 1.0, "z": n / 100}, 1) for n in range(10, 19)
    ]
    points.append((19, {"y": 1.0, "z": 0.19}, 2))
    result_df = refine_clusters(
        create_df(spark, "n int, features map<string, double>, cluster_no int", points)
    )
    for n, cluster, distance in collect_rows(result_df, "n", "cluster_no", "distance"):
        assert cluster == 1 + n // 10
        assert math.isclose(distance, abs(n % 10 - 4.5) / 100)
