"""Synthetic text generators and helpers for the corpus operator tests."""

import random
import string
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"


def words(seed: int, count: int) -> list[str]:
    """Generate ``count`` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(count)
    ]


def random_text(seed: int, count: int) -> str:
    """Generate a string of ``count`` space-separated random words."""
    return " ".join(words(seed, count))


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(spark, DOCUMENTS_SCHEMA, enumerate(texts))


def with_extra_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Append a constant placeholder column for each given name."""
    return df.selectExpr("*", *[f"'clutter' AS `{name}`" for name in column_names])


def least_reachable(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}
