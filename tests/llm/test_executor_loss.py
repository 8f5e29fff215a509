"""Steps that assign row numbers, partition or write rows must be deterministic when their tasks are retried."""

import pytest

from fleettune.llm import queries
from tests.support import collect_sorted_rows, collect_rows
from tests.test_executor_loss import simulate_executor_loss


@pytest.mark.parametrize(
    "query", [queries.packed_pieces, queries.repeated_passages, queries.archived_pages]
)
def test_results_unchanged_after_executor_loss(spark, tiny_dir, query):
    result_df = query(spark, tiny_dir)
    expected = sorted(collect_rows(result_df))
    simulate_executor_loss(spark)
    assert collect_sorted_rows(result_df) == expected
