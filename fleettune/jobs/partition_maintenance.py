"""Partition the statement log by day and archive partitions older than the retention period."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettune.concurrency import run_concurrently
from fleettune.functions.times import TimestampLike, timestamp_literal
from fleettune.layouts.partitions import add_rows, move_partitions, read_partitions
from fleettune.operators.bags import union_all
from fleettune.operators.joins import join_aggregate
from fleettune.sources.loads import DEFAULT_NUM_LOADS, apply_in_loads
from fleettune.sources.scratch import Stage, staging
from fleettune.sources.store import Draft, Store
from fleettune.sources.tables import read_table

LIVE = "statements_live"
ARCHIVE = "statements_archive"

_TABLE_BY_TIER = {"LIVE": LIVE, "ARCHIVE": ARCHIVE}
_ID_COLUMN = "statement_id"


def partition_maintenance_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: TimestampLike = "2025-03-31",
    retention_days: int = 14,
    loads: int = DEFAULT_NUM_LOADS,
) -> DataFrame:
    """Append new statements to daily partitions, archive expired partitions, and return totals per day and server.

    Late-arriving statements are not discarded: each is appended to its own date partition, whether live or archived.
    """
    store = Store(spark, output_dir)
    log = read_table(spark, data_dir, "statement_log")
    first_live_day = F.date_sub(timestamp_literal(as_of).cast("date"), retention_days)
    with store.publish() as draft:
        if LIVE in draft:
            move_partitions(
                draft, LIVE, ARCHIVE, "log_date", lambda day: day < first_live_day
            )
            move_partitions(
                draft, ARCHIVE, LIVE, "log_date", lambda day: day >= first_live_day
            )
        else:
            for name in _TABLE_BY_TIER.values():
                draft.link(name, [], _with_log_date(log).schema)
    apply_in_loads(
        store, "statement_loads", log, partial(file_statements, first_live_day), loads
    )

    statements = union_all(
        store.read(name).withColumn("tier", F.lit(tier))
        for tier, name in _TABLE_BY_TIER.items()
    )
    return statements.groupBy("log_date", "instance_id", "tier").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("received_at").cast("date") > F.col("log_date")).alias(
            "late_rows"
        ),
        F.sum("duration_us").alias("total_us"),
    )


def file_statements(first_live_day: Column, draft: Draft, load: DataFrame) -> None:
    """Append the batch's new statements. Duplicates share a log date, so only the batch's partitions are read.

    Statements older than the retention period are written directly to the archive to avoid writing them twice.
    """
    incoming = _with_log_date(load)
    with staging(draft.spark) as stage:
        incoming_ids = stage(incoming.select(_ID_COLUMN, "log_date"))
        existing = read_partitions(
            draft, [LIVE, ARCHIVE], incoming_ids.select("log_date")
        )
        new_records = _deduplicate_new_records(
            incoming, _find_duplicate_ids(incoming_ids, existing), stage
        )
        is_live = F.col("log_date") >= first_live_day
        records_by_table = {
            LIVE: new_records.filter(is_live),
            ARCHIVE: new_records.filter(~is_live),
        }
        run_concurrently(
            draft.spark,
            [
                partial(add_rows, draft, name, df, "log_date")
                for name, df in records_by_table.items()
            ],
        )


def _find_duplicate_ids(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the ids that occur more than once across both inputs, with ``is_stored`` set for those in ``existing``."""
    ids = incoming.select(_ID_COLUMN, F.lit(False).alias("is_stored")).union(
        existing.select(_ID_COLUMN, F.lit(True))
    )
    id_counts = ids.groupBy(_ID_COLUMN).agg(
        F.count("*").alias("copies"), F.bool_or("is_stored").alias("is_stored")
    )
    return id_counts.filter(F.col("copies") > 1).drop("copies")


def _deduplicate_new_records(
    incoming: DataFrame, duplicate_ids: DataFrame, stage: Stage
) -> DataFrame:
    """Return distinct incoming rows not yet stored. Only rows with a duplicate or null id are compared in full."""
    is_stored = F.col("is_stored")
    flagged = join_aggregate(incoming, duplicate_ids, [_ID_COLUMN], "left").filter(
        ~is_stored.eqNullSafe(True)
    )
    new_records = stage(
        flagged.select(
            *incoming.columns,
            (is_stored.isNotNull() | F.isnull(_ID_COLUMN)).alias("may_repeat")
        )
    )
    return (
        new_records.filter("NOT may_repeat")
        .union(stage(new_records.filter("may_repeat").distinct()))
        .drop("may_repeat")
    )


def _with_log_date(log: DataFrame) -> DataFrame:
    return log.withColumn("log_date", F.col("started_at").cast("date"))
