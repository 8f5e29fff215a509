"""Resolve pointer chains to their roots and detect cycles.

Each node points to at most one other node in its group. Chains are resolved by pointer jumping: each node stores a
*hop*, a summary of the path traversed so far, and composes it with the hop of the node where that path ends. Each
iteration doubles the path length, so a chain of n nodes takes about log2(n) iterations.

Groups within the size limit are collected into an array and resolved there, in a single shuffle. Larger groups are
never collected and run the same iterations as self-joins.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleettune.functions.numeric import zero_if_null, widen_to_decimal
from fleettune.operators.bags import union_all
from fleettune.operators.joins import join_aggregate
from fleettune.sources.scratch import materialize

MAX_COLLECTED_NODES = 2048


def resolve_pointer_chains(
    df: DataFrame, by: Sequence[str], collect_limit: int = MAX_COLLECTED_NODES
) -> DataFrame:
    """Resolve the chain of every node that has a pointer.

    ``df`` must have the non-null ``by`` columns, ``node``, ``pointer`` (null for a root) and a ``value`` of any type.
    Exact duplicate rows are allowed. The result has the ``by`` columns, ``node``, ``value`` and:

    - ``in_ring``: whether the chain leads into a cycle instead of terminating;
    - ``reached``: the root, the id of a dangling pointer, or some node on the cycle. The nodes reached on a cycle
      are exactly its members;
    - ``depth``: the number of pointers followed to get to ``reached``;
    - ``root_value``: the root's ``value``, or null if no root was reached;
    - ``followers``: the number of result nodes with the same ``reached``;
    - ``least`` and ``to_least``: for a cycle member, the cycle's minimum id and the distance to it.
    """
    df = df.select(*by, "node", "pointer", "value")
    large_groups = materialize(
        df.groupBy(*by).count().filter(F.col("count") > collect_limit).drop("count")
    )
    if large_groups.isEmpty():
        return _resolve_with_arrays(df, by)
    small_df = _resolve_with_arrays(
        join_aggregate(df, large_groups, by, "left_anti"), by
    )
    return small_df.unionByName(
        _resolve_with_joins(
            join_aggregate(df, large_groups, by, "left_semi").distinct(), by
        )
    )


def _initial_hop(entry: Column, link: Column) -> Column:
    """Build a hop of length 1, or length 0 for a root. ``link`` is 0 once the path cannot be extended."""
    is_root = entry.pointer.isNull()
    return F.struct(
        F.coalesce(entry.pointer, entry.node).alias("reached"),
        (~is_root).cast("long").alias("depth"),
        F.when(is_root, entry.value).alias("root_value"),
        entry.node.alias("least"),
        F.lit(0).cast("long").alias("to_least"),
        link.cast("int").alias("link"),
    )


def _compose_hops(first: Column, second: Column) -> Column:
    distance_to_min = F.when(
        second.least < first.least, first.depth + second.to_least
    ).otherwise(first.to_least)
    return F.struct(
        second.reached.alias("reached"),
        (first.depth + second.depth).alias("depth"),
        second.root_value.alias("root_value"),
        F.least(first.least, second.least).alias("least"),
        distance_to_min.alias("to_least"),
        second.link.alias("link"),
    )


def _resolve_with_arrays(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Resolve each group within an array. ``link`` is the 1-based array index of the node reached."""
    groups_df = df.groupBy(*by).agg(
        F.collect_set(F.struct("node", "pointer", "value")).alias("entry")
    )
    # A generator builds the id array once per group; a projection would be inlined and rebuild it for every node.
    groups_df = groups_df.withColumn("ids", F.explode(F.array("entry.node")))

    def jump_pointers(hops: Column, _: Column) -> Column:
        def extend_hop(hop: Column) -> Column:
            return F.when(hop.link == 0, hop).otherwise(
                _compose_hops(hop, F.get(hops, hop.link - 1))
            )

        return F.when(
            F.exists(hops, lambda hop: hop.link > 0), F.transform(hops, extend_hop)
        ).otherwise(hops)

    initial_hops = F.transform(
        "entry",
        lambda x: _initial_hop(x, zero_if_null(F.array_position("ids", x.pointer))),
    )
    iterations = F.sequence(F.lit(0), F.floor(F.log2(F.size("entry"))))
    resolved = F.arrays_zip(
        "entry", F.aggregate(iterations, initial_hops, jump_pointers).alias("hop")
    )
    hops_df = _finalize_hops(
        groups_df.select(*by, F.inline(resolved)).select(
            *by, "entry.node", "entry.value", "hop.*"
        )
    )
    return hops_df.withColumn(
        "followers", F.count("*").over(Window.partitionBy(*by, "reached"))
    )


def _resolve_with_joins(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Resolve groups with iterative self-joins. ``link`` is 1 while the node reached may have a hop of its own."""
    initial_hop = _initial_hop(
        F.struct("node", "pointer", "value"), F.col("pointer").isNotNull()
    )
    current_df = materialize(_with_hop(df, by, initial_hop))
    hop = F.struct(*current_df.drop(*by, "node", "value").columns)
    next_hop = F.col("onward")
    link = F.col("link")

    finished_dfs, previous_metrics = [], None
    while True:
        finished_dfs.append(current_df.filter(link == 0))
        active_df = current_df.filter(link > 0)
        # Convergence check: until every active path has entered a cycle, each iteration reduces the number of distinct
        # nodes reached. Until the paths cover their whole cycle, each iteration finds a smaller id farther ahead.
        metrics = active_df.agg(
            F.count_distinct(*by, "reached"), F.sum(widen_to_decimal("to_least"))
        ).first()
        if metrics == previous_metrics or metrics[0] == 0:
            break
        previous_metrics = metrics

        targets_df = union_all([*finished_dfs, active_df]).select(
            *by, hop.alias("onward"), F.col("node").alias("reached")
        )
        new_hop = F.when(next_hop.isNull(), hop.withField("link", F.lit(0))).otherwise(
            _compose_hops(hop, next_hop)
        )
        current_df = materialize(
            _with_hop(active_df.join(targets_df, [*by, "reached"], "left"), by, new_hop)
        )

    hops_df = _finalize_hops(union_all([*finished_dfs, active_df]))
    follower_counts_df = hops_df.groupBy(*by, "reached").agg(
        F.count("*").alias("followers")
    )
    return join_aggregate(hops_df, follower_counts_df, [*by, "reached"])


def _with_hop(df: DataFrame, by: Sequence[str], hop: Column) -> DataFrame:
    return df.withColumn("hop", hop).select(*by, "node", "value", "hop.*")


def _finalize_hops(hops_df: DataFrame) -> DataFrame:
    return (
        hops_df.filter(F.col("depth") > 0)
        .withColumn("in_ring", F.col("link") > 0)
        .drop("link")
    )
