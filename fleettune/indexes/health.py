"""Index fragmentation and deleted-row metrics, with recommended maintenance actions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettune.functions import ColumnOrName, as_column
from fleettune.functions.numeric import one_if_zero, percent
from fleettune.indexes.catalog import is_index, is_valid
from fleettune.sources.schemas import INDEX_KEY
from fleettune.sources.store import Draft

NO_ACTION = "NONE"
REORGANIZE = "REORGANIZE"
REBUILD = "REBUILD"

# Standard maintenance thresholds (percent), and the page count at or below which fragmentation is ignored.
REORGANIZE_FROM_PCT = 5
REBUILD_ABOVE_PCT = 30
REBUILD_ABOVE_DELETED_PCT = 20
NEGLIGIBLE_PAGES = 100

HEALTH_TABLE = "index_health"


def fragmentation_action(fragmentation_pct: ColumnOrName) -> Column:
    """Map fragmentation to an action: REORGANIZE from 5% to 30% inclusive, REBUILD above 30%, otherwise NONE."""
    pct = as_column(fragmentation_pct)
    return (
        F.when(pct > REBUILD_ABOVE_PCT, REBUILD)
        .when(pct >= REORGANIZE_FROM_PCT, REORGANIZE)
        .otherwise(NO_ACTION)
    )


def max_fragmentation(page_threshold: int = NEGLIGIBLE_PAGES) -> Column:
    """Return the maximum fragmentation among index partitions above ``page_threshold``; null if there are none."""
    return F.array_max(
        F.transform(_partitions_above_page_count(page_threshold), _fragmentation_pct)
    )


def deleted_pct() -> Column:
    """Return deleted leaf rows as a percentage of all leaf rows; null if the index analysis failed."""
    return percent(
        "index_structure.del_lf_rows", one_if_zero("index_structure.lf_rows")
    )


def index_fragmentation(
    indexes: DataFrame, page_threshold: int = NEGLIGIBLE_PAGES
) -> DataFrame:
    """Return fragmentation and recommended action per partition above ``page_threshold``, most fragmented first."""
    partitions = indexes.withColumn(
        "part", F.explode(_partitions_above_page_count(page_threshold))
    )
    fragmentation_pct = _fragmentation_pct(F.col("part"))
    report = partitions.select(
        *INDEX_KEY,
        "part.partition_number",
        "table_name",
        "index_name",
        "part.index_type_desc",
        fragmentation_pct.alias("fragmentation_pct"),
        "part.page_count",
        fragmentation_action(fragmentation_pct).alias("action"),
    )
    return report.orderBy(
        "instance_id",
        F.desc_nulls_last("fragmentation_pct"),
        "object_id",
        "index_id",
        "partition_number",
    )


def index_deleted_share(indexes: DataFrame, index_name: str | None = None) -> DataFrame:
    """Return structure statistics and deleted-row percentage per analyzed index, optionally filtered by name."""
    analyzed_indexes = indexes.filter(F.col("index_structure").isNotNull())
    if index_name is not None:
        analyzed_indexes = analyzed_indexes.filter(F.col("index_name") == index_name)
    return analyzed_indexes.select(
        *INDEX_KEY,
        "index_name",
        "index_structure.*",
        deleted_pct().alias("pct_deleted"),
    )


def record_health_sweep(draft: Draft, indexes: DataFrame) -> DataFrame:
    """Append each valid index's deleted-row percentage to the health table and return the appended rows.

    Indexes whose analysis failed are skipped. Rows from earlier runs are retained and identified by ``sweep_no``.
    """
    action = F.when(
        F.col("pct_deleted") > REBUILD_ABOVE_DELETED_PCT, REBUILD
    ).otherwise(NO_ACTION)
    health_metrics = index_deleted_share(indexes.filter(is_valid()))
    draft.append(
        HEALTH_TABLE,
        health_metrics.withColumns({"action": action, "sweep_no": F.lit(draft.number)}),
    )
    return (
        draft.read(HEALTH_TABLE)
        .filter(F.col("sweep_no") == draft.number)
        .drop("sweep_no")
    )


def maintenance_advice(indexes: DataFrame) -> DataFrame:
    """Recommend one action per index: the more severe of the fragmentation and deleted-row recommendations."""
    health_metrics = indexes.filter(is_index()).select(
        *INDEX_KEY,
        "table_name",
        "index_name",
        max_fragmentation().alias("fragmentation_pct"),
        deleted_pct().alias("pct_deleted"),
    )
    exceeds_deleted_threshold = F.col("pct_deleted") > REBUILD_ABOVE_DELETED_PCT
    action = F.when(exceeds_deleted_threshold, REBUILD).otherwise(
        fragmentation_action("fragmentation_pct")
    )
    return health_metrics.withColumn("action", action)


def _partitions_above_page_count(page_threshold: int) -> Column:
    return F.filter("index_physical", lambda part: part.page_count > page_threshold)


def _fragmentation_pct(part: Column) -> Column:
    # The cast rounds the value's decimal string representation half up, so 30.005 becomes 30.01.
    return part.avg_fragmentation_in_percent.cast("decimal(38,2)")
