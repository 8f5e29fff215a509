import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleettune.llm.components import connected_components
from fleettune.llm.tasks import rebatch_by_size
from fleettune.llm.tiles import replicate_to_tiles
from fleettune.llm.workspace import workspace
from tests.llm.support import least_reachable
from tests.support import collect_sorted_rows, create_df, list_table_files


def test_connected_components_merge_across_tasks(spark):
    shuffled_nodes = random.Random(1).sample(range(120), 120)
    path_edges = list(zip(shuffled_nodes, shuffled_nodes[1:]))
    star_edges = [(900, leaf) for leaf in range(500, 700)]
    edges = [*path_edges, *star_edges, (-5, 2**62), (2**62, -5), (300, 300)]
    expected = least_reachable({node for edge in edges for node in edge}, edges)
    with workspace(spark) as materialize:
        components_df = connected_components(
            create_df(spark, "a bigint, b bigint", edges),
            materialize,
            links_per_task=70,
        )
        assert collect_sorted_rows(components_df) == sorted(
            (node, root) for node, root in expected.items() if node != root
        )


def test_tiles_cover_each_left_right_pair_exactly_once(spark):
    df = spark.range(60).selectExpr(
        "id", "id % 2 AS kind", "3 AS left_blocks", "4 AS right_blocks"
    )
    tiled_rows = replicate_to_tiles(
        df, "kind", "id", on_left=F.col("id") < 40, on_right=F.col("id") >= 10
    ).collect()
    pair_counts = Counter(
        (a.id, b.id)
        for a in tiled_rows
        for b in tiled_rows
        if a.tile == b.tile and a.is_left and b.is_right
    )
    assert pair_counts == Counter(
        (a, b) for a in range(40) for b in range(10, 60) if a % 2 == b % 2
    )
    assert max(Counter(row.tile for row in tiled_rows).values()) < 25


@pytest.mark.parametrize("group", [None, "key"])
def test_rebatch_preserves_rows_and_does_not_split_groups(group):
    table = pa.table(
        {
            "key": [n // 7 for n in range(100)],
            "text": [None, "", "x" * 500, "y" * 5000] * 25,
        }
    )
    batches = list(rebatch_by_size(table.to_batches(9), "text", 4000, group))
    assert len(batches) > 10
    assert pa.Table.from_batches(batches).equals(table)
    if group:
        assert sum(len(batch["key"].unique()) for batch in batches) == 15


def test_workspace_deletes_files_and_preserves_settings(spark):
    original_settings = spark.conf.getAll
    with workspace(spark) as materialize:
        files = list_table_files(materialize(spark.range(5)))
        assert all(Path(path).exists() for path in files)
    assert not any(Path(path).exists() for path in files)
    assert all(
        spark.conf.get(name) == value for name, value in original_settings.items()
    )
