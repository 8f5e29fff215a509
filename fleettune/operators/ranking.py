"""Top-k selection and pagination."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleettune.functions import ColumnOrName

RANK = "rank_no"


def top_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank in ``rank_no``.

    For this query pattern, with ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), Spark keeps
    only ``k`` rows per group in each map task, so large groups are pruned before the shuffle. End ``order`` with a
    unique tiebreaker to get deterministic results.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(RANK, rank).filter(F.col(RANK) <= k)


def first_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group. As in ``top_per_group``, groups are pruned before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return (
        df.withColumn("_position", row_number)
        .filter(F.col("_position") == 1)
        .drop("_position")
    )


def paginate(
    df: DataFrame, order: Sequence[ColumnOrName], size: int, offset: int = 0
) -> DataFrame:
    """Return ``size`` rows after skipping ``offset``, with their global rank in ``rank_no``.

    Each task keeps only its top ``offset + size`` rows, which avoids sorting the whole table.
    """
    page_df = df.orderBy(*order).offset(offset).limit(size)
    return page_df.withColumn(
        RANK, F.row_number().over(Window.orderBy(*order)) + offset
    )
