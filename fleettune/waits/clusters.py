"""Clustering of servers by wait profile, so that one fix can be applied to a whole cluster."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettune.functions.numeric import decimal_sum
from fleettune.operators.kmeans import refine_clusters
from fleettune.waits.events import (
    deduplicate_readings,
    is_non_idle_wait,
    get_latest_snapshots,
)


def build_wait_profiles(history: DataFrame) -> DataFrame:
    """Return each wait class's share of non-idle wait time in each server's latest snapshot, and the top class."""
    waits = get_latest_snapshots(history).filter(
        is_non_idle_wait() & (F.col("time_waited_micro") > 0)
    )
    class_totals = (
        deduplicate_readings(waits, "wait_class", "time_waited_micro")
        .groupBy("instance_id", "wait_class")
        .agg(decimal_sum("time_waited_micro").alias("waited"))
    )
    server_totals = class_totals.groupBy("instance_id").agg(
        F.map_from_entries(
            F.sort_array(F.collect_list(F.struct("wait_class", "waited")))
        ).alias("by_class"),
        F.min_by("wait_class", F.struct(-F.col("waited"), "wait_class")).alias(
            "top_class"
        ),
        F.max("waited").alias("most"),
        F.sum("waited").cast("double").alias("total"),
    )
    return server_totals.select(
        "instance_id",
        "top_class",
        (F.col("most") / F.col("total")).alias("top_share"),
        F.transform_values(
            "by_class", lambda _, wait_time: wait_time / F.col("total")
        ).alias("features"),
    )


def instance_wait_clusters(history: DataFrame, clusters: int = 4) -> DataFrame:
    """Cluster the servers into at most ``clusters`` groups with similar wait profiles.

    k-means is initialized with one cluster for each of the most frequent top classes and one for all other servers.
    """
    profiles = build_wait_profiles(history)
    frequent_classes = (
        profiles.groupBy("top_class")
        .count()
        .orderBy(F.desc("count"), "top_class")
        .limit(clusters - 1)
    )
    seed_classes = frequent_classes.agg(
        F.sort_array(F.collect_list("top_class"))
    ).scalar()
    initial_cluster = F.coalesce(
        F.nullifzero(F.array_position(seed_classes, F.col("top_class"))),
        F.lit(clusters),
    )
    clustered = refine_clusters(
        profiles.withColumn("cluster_no", initial_cluster.cast("int"))
    )
    return clustered.select(
        "instance_id", "top_class", "top_share", "cluster_no", "distance"
    )
