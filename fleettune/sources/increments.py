"""Exactly-once incremental updates to stored tables, with a cost that scales with the batch rather than the history.

A duplicate row matches the original in every column, so its timestamp or id locates the original in a sorted table.
Only those ranges are scanned, regardless of their age. The first column of every key in this module must be such a
number or date, and must not be null.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettune.operators.bags import union_all
from fleettune.operators.ranges import build_range_filter
from fleettune.operators.ranking import first_per_group
from fleettune.operators.versions import DELETED, VERSION, filter_newer_versions
from fleettune.sources.scratch import staged, staging
from fleettune.sources.store import Draft, Store

# 1 for an inserted row, -1 for a retracted row.
SIGN = "sign"


@contextmanager
def unseen_rows(
    draft: Draft, name: str, rows: DataFrame, key: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield the distinct rows whose key is not yet in table ``name``, and append their keys to it on exit."""
    new_rows = rows.distinct()
    if name in draft:
        seen_keys = (
            draft.read(name)
            .filter(build_range_filter(rows, key[0]))
            .toDF(*[f"seen_{column}" for column in key])
        )
        new_rows = new_rows.join(
            seen_keys,
            [F.col(column).eqNullSafe(F.col(f"seen_{column}")) for column in key],
            "left_anti",
        )
    with staged(draft.spark, new_rows) as new_rows:
        yield new_rows
        draft.append(name, new_rows.select(*key), order=key)


@dataclass(frozen=True)
class RunningTotals:
    """An incrementally maintained table ``name`` of aggregates by ``key``, with input deduplicated on ``row_key``.

    ``summarize`` aggregates one batch. Its results are added to the stored totals, except for the columns in
    ``extremes``, which maps a column name to ``F.min`` or ``F.max``.
    """

    name: str
    key: Sequence[str]
    row_key: Sequence[str]
    summarize: Callable[[DataFrame], DataFrame]
    extremes: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)

    def declare(self, store: Store, rows: DataFrame) -> None:
        """Create the empty totals table if it does not exist, deriving its schema from ``rows``."""
        store.declare(self.name, self.summarize(rows).schema, self.key)

    def add(self, draft: Draft, rows: DataFrame) -> None:
        """Merge previously unseen rows into the totals, upserting only the affected keys."""
        with unseen_rows(draft, f"{self.name}_counted", rows, self.row_key) as new_rows:
            totals = self.summarize(new_rows)
            if draft.paths(self.name):
                stored_totals = draft.read(
                    self.name,
                    matching=new_rows.select(*self.key),
                    lasting=build_range_filter(new_rows, self.key[0]),
                )
                metric_columns = [
                    name for name in totals.columns if name not in self.key
                ]
                agg_exprs = [
                    self.extremes.get(name, F.sum)(name).alias(name)
                    for name in metric_columns
                ]
                totals = (
                    totals.unionByName(stored_totals)
                    .groupBy(*self.key)
                    .agg(*agg_exprs)
                    .select(*totals.columns)
                )
            draft.upsert(self.name, totals, self.key)


def start_versioned(
    draft: Draft, name: str, rows: DataFrame, key: Sequence[str]
) -> None:
    """Initialize the state table for ``replaced_rows``, sorted by key. Any version supersedes these initial rows."""
    unversioned = rows.withColumns(
        {VERSION: F.lit(None).cast("long"), DELETED: F.lit(False)}
    )
    draft.upsert(name, unversioned.repartitionByRange(*key), key)


@contextmanager
def replaced_rows(
    draft: Draft, name: str, versions: DataFrame, key: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield the non-deleted rows that ``versions`` inserts into or retracts from table ``name``, with their ``sign``.

    The table stores the latest version of each key, including tombstones, so stale or duplicate versions have no
    effect. It is upserted on exit. Columns that the table does not store are null in retracted rows.
    """
    with staging(draft.spark) as stage:
        incoming = stage(first_per_group(versions, key, [F.desc(VERSION), DELETED]))
        # Stage these rows so that the two joins below do not each scan the table.
        existing = stage(
            draft.read(
                name,
                matching=incoming.select(*key),
                lasting=build_range_filter(incoming, key[0]),
            )
        )
        inserted = filter_newer_versions(incoming, existing, key)
        retracted = existing.join(inserted, list(key), "left_semi")
        changelog = stage(
            union_all(
                [
                    inserted.withColumn(SIGN, F.lit(1)),
                    retracted.withColumn(SIGN, F.lit(-1)),
                ]
            )
        )
        yield changelog.filter(~F.col(DELETED))
        draft.upsert(
            name, changelog.filter(F.col(SIGN) > 0).select(*existing.columns), key
        )
