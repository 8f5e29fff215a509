"""Merge a change log of full-row versions into a table.

Each version has the table's columns, a ``version_no`` (higher is newer) and ``is_deleted``. Precedence depends only
on the version number, so duplicate and late-arriving versions are safe to apply.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettune.operators.ranking import first_per_group

VERSION = "version_no"
DELETED = "is_deleted"


def get_latest_versions(versions_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest version for each key, including deletes."""
    return first_per_group(versions_df, key, [F.desc_nulls_last(VERSION)])


def filter_newer_versions(
    versions_df: DataFrame, applied_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Keep the versions that are newer than their key's applied version, or whose key has none."""
    current_df = applied_df.select(*key, F.col(VERSION).alias("_applied"))
    is_newer = F.col("_applied").isNull() | (F.col(VERSION) > F.col("_applied"))
    return (
        versions_df.join(current_df, list(key), "left")
        .filter(is_newer)
        .select(*versions_df.columns)
    )


def apply_versions(
    target_df: DataFrame, versions_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Apply upserts and deletes to the target table and return the remaining rows with their ``version_no``.

    Any version overrides the target row. Unchanged rows keep their ``version_no``, or get null if the target has no
    such column. The target is only anti-joined to the changed keys, so it is not sorted, and it is not shuffled
    either when few keys changed.
    """
    columns = [
        name
        for name in target_df.columns
        if name in versions_df.columns and name != VERSION
    ]
    latest_df = get_latest_versions(versions_df.select(*columns, VERSION, DELETED), key)
    target_version = (
        F.col(VERSION)
        if VERSION in target_df.columns
        else F.lit(None).cast("long").alias(VERSION)
    )
    unchanged_df = target_df.join(latest_df, list(key), "left_anti").select(
        *columns, target_version
    )
    return unchanged_df.unionByName(latest_df.filter(~F.col(DELETED)).drop(DELETED))
