"""Verify that an optimized query rewrite returns the same rows as the original."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettune.functions.numeric import zero_if_null
from fleettune.operators.bags import bag_counts, filter_count_mismatches, union_all
from fleettune.sources.scratch import materialize
from fleettune.sources.store import Store
from fleettune.sources.tables import create_records_df

SUMMARY_TABLE = "rewrite_summary"
DIFFERENCES_TABLE = "rewrite_differences"


@dataclass(frozen=True)
class RewritePair:
    """An original query and its rewrite, compared as bags (multisets) over ``columns``."""

    name: str
    columns: Sequence[str]
    before: DataFrame
    after: DataFrame


def audit_rewrites(store: Store, pairs: Sequence[RewritePair]) -> DataFrame:
    """Run both queries of each pair once, store the mismatched rows, and return one summary row per pair.

    The summary contains each side's total and unmatched row counts, and a ``same_rows`` flag.
    """
    compared_columns = list(
        dict.fromkeys(column for pair in pairs for column in pair.columns)
    )
    counts_df = bag_counts(
        union_all(
            pair.before.select(F.lit(pair.name).alias("pair_name"), *pair.columns)
            for pair in pairs
        ),
        union_all(
            pair.after.select(F.lit(pair.name).alias("pair_name"), *pair.columns)
            for pair in pairs
        ),
    )
    # Aggregate each pair's matching rows into one row, so the materialized input to both outputs stays small.
    is_mismatch = F.col("before_count") != F.col("after_count")
    audit_df = materialize(
        counts_df.groupBy(
            "pair_name", F.when(is_mismatch, F.struct(*compared_columns)).alias("row")
        ).agg(
            F.sum("before_count").alias("before_count"),
            F.sum("after_count").alias("after_count"),
        )
    )
    diff_df = filter_count_mismatches(audit_df).select(
        "pair_name", "side", "row.*", "before_count", "after_count"
    )
    all_pairs_df = create_records_df(
        store.spark, [{"pair_name": pair.name} for pair in pairs], "pair_name string"
    )
    with store.publish() as draft:
        draft.replace_all(
            {
                DIFFERENCES_TABLE: diff_df,
                SUMMARY_TABLE: _summarize(union_all([audit_df, all_pairs_df])),
            }
        )
    return store.read(SUMMARY_TABLE)


def _summarize(audit_df: DataFrame) -> DataFrame:
    def count_unmatched(count_column: str, other_count_column: str) -> Column:
        return F.sum(
            F.greatest(F.col(count_column) - F.col(other_count_column), F.lit(0))
        )

    totals_df = audit_df.groupBy("pair_name").agg(
        zero_if_null(F.sum("before_count")).alias("before_rows"),
        zero_if_null(F.sum("after_count")).alias("after_rows"),
        count_unmatched("before_count", "after_count").alias("only_before"),
        count_unmatched("after_count", "before_count").alias("only_after"),
    )
    return totals_df.withColumn(
        "same_rows", (F.col("only_before") == 0) & (F.col("only_after") == 0)
    )
