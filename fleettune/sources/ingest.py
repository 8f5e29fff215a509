"""Ingestion of raw export lines into one typed table per view, with invalid lines routed to a quarantine table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettune.functions.times import floor_epoch_seconds
from fleettune.operators.bags import union_all
from fleettune.operators.ranges import build_range_filter
from fleettune.sources.exports import LINE_COLUMNS, LOADED, VIEWS, validate_lines
from fleettune.sources.store import Draft, Release, Store

QUARANTINE = "quarantine"
STORED_IDS_TABLE = "export_lines"

_IDENTITY_COLUMNS = ["export_id", "instance_id", "captured_at"]
_RAW_COLUMNS = [*LINE_COLUMNS, "view_name", "payload"]
_COLUMNS_BY_VIEW = {
    view: [*LINE_COLUMNS, *(field.name for field in fields)]
    for view, fields in VIEWS.items()
}
_COLUMNS_BY_VIEW |= {
    QUARANTINE: [*_RAW_COLUMNS, "outcome"],
    STORED_IDS_TABLE: ["capture_second", "export_id"],
}


def ingest_exports(store: Store, exports: DataFrame) -> None:
    """Ingest a DataFrame of export lines and publish it as a single load."""
    with store.publish() as draft:
        ingest_load(draft, exports)


def ingest_load(draft: Draft, exports: DataFrame) -> None:
    """Append each line that is not yet stored to its view's table, or to the quarantine table if it is invalid.

    A duplicate has the same capture time as its original, so only the stored ids for this load's capture times are
    read. Each line is then validated once, and a single write populates all tables. They are committed in the same
    release, so reruns and restarts after a failure are idempotent.
    """
    incoming = exports.select(
        *_RAW_COLUMNS, floor_epoch_seconds("captured_at").alias("capture_second")
    )
    lines = incoming.distinct()
    if STORED_IDS_TABLE in draft:
        stored_ids = draft.read(STORED_IDS_TABLE).filter(
            build_range_filter(incoming, "capture_second")
        )
        lines = lines.join(stored_ids, "export_id", "left_anti")
    is_valid = F.col("outcome") == LOADED
    target_table = F.when(is_valid, F.col("view_name")).otherwise(QUARANTINE)
    routed = validate_lines(lines).withColumns(
        {"table": target_table, "payload": F.when(~is_valid, F.col("payload"))}
    )
    draft.append_by("table", routed, _COLUMNS_BY_VIEW, index=STORED_IDS_TABLE)


def read_stored_lines(release: Release) -> DataFrame:
    """Return the id, capture key, view and outcome of every line in the view tables and the quarantine table."""
    loaded_dfs = [
        release.read(view).select(
            *_IDENTITY_COLUMNS,
            F.lit(view).alias("view_name"),
            F.lit(LOADED).alias("outcome")
        )
        for view in VIEWS
    ]
    return union_all(
        [
            *loaded_dfs,
            release.read(QUARANTINE).select(*_IDENTITY_COLUMNS, "view_name", "outcome"),
        ]
    )
