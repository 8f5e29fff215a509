"""Wait event reports over snapshots, whose counters are cumulative since instance startup."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettune.functions.numeric import (
    MICROS_PER_SECOND,
    one_if_zero,
    rounded_ratio,
    widen_to_decimal,
)
from fleettune.operators.bags import deduplicate_by_key
from fleettune.operators.joins import filter_to_group_max
from fleettune.operators.ranking import RANK, top_per_group
from fleettune.sources.schemas import SNAPSHOT_KEY, TABLES

MICROS_PER_CENTISECOND = 10_000


def is_non_idle_wait() -> Column:
    """Match non-null wait classes other than ``Idle``, which only indicates that there is no work to do."""
    return F.col("wait_class") != "Idle"


def deduplicate_readings(history_df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate readings by instance, snapshot and event, returning the key and the given columns."""
    return deduplicate_by_key(history_df, TABLES["wait_history"].key, *columns)


def get_latest_snapshots(history_df: DataFrame) -> DataFrame:
    """Return the rows of each instance's latest snapshot. Idle events count when determining the latest."""
    return filter_to_group_max(history_df, ["instance_id"], "snap_id")


def top_waits(history_df: DataFrame, k: int = 15) -> DataFrame:
    """Return the top ``k`` non-idle events by wait time for each snapshot, with times in centiseconds."""
    readings_df = deduplicate_readings(
        history_df.filter(is_non_idle_wait()),
        "wait_class",
        "total_waits",
        "total_timeouts",
        "time_waited_micro",
    )
    time_waited_cs = F.col("time_waited_micro") / MICROS_PER_CENTISECOND
    return top_per_group(
        readings_df,
        SNAPSHOT_KEY,
        [F.desc_nulls_first("time_waited_micro"), "event_name"],
        k,
    ).select(
        *SNAPSHOT_KEY,
        RANK,
        "event_name",
        "wait_class",
        "total_waits",
        "total_timeouts",
        time_waited_cs.alias("time_waited_cs"),
        (time_waited_cs / one_if_zero("total_waits")).alias("average_wait_cs"),
    )


def latest_snapshot_waits(latest_df: DataFrame, k: int = 10) -> DataFrame:
    """Return each instance's top ``k`` non-idle events by wait time, with times in seconds.

    ``latest_df`` is the output of ``get_latest_snapshots``.
    """
    readings_df = deduplicate_readings(
        latest_df.filter(is_non_idle_wait()),
        "wait_class",
        "total_waits",
        "time_waited_micro",
    )
    waits_df = readings_df.withColumn(
        "time_waited_secs", rounded_ratio("time_waited_micro", MICROS_PER_SECOND)
    )
    avg_wait_secs = rounded_ratio(
        "time_waited_micro",
        widen_to_decimal(one_if_zero("total_waits")) * MICROS_PER_SECOND,
        places=4,
    )
    return top_per_group(
        waits_df,
        ["instance_id"],
        [F.desc_nulls_first("time_waited_secs"), "event_name"],
        k,
    ).select(
        "instance_id",
        RANK,
        "snap_id",
        "event_name",
        "wait_class",
        "total_waits",
        "time_waited_secs",
        avg_wait_secs.alias("avg_wait_secs"),
    )
