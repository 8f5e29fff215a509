"""Wait event analysis across all servers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettune.operators.bags import union_all
from fleettune.operators.ranking import first_per_group
from fleettune.sources.exports import good_lines
from fleettune.sources.schemas import POLL_KEY
from fleettune.sources.scratch import materialize
from fleettune.sources.store import Release, Store
from fleettune.sources.tables import read_table
from fleettune.waits import events, file_io, sessions

HEADLINES_TABLE = "wait_headlines"


def wait_analysis_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the five wait reports and return each server's top event, wait and blocking metrics, and busiest file."""
    history = read_table(spark, data_dir, "wait_history")
    samples = read_table(spark, data_dir, "session_samples")
    exports = read_table(spark, data_dir, "view_exports")
    latest_snapshots = events.get_latest_snapshots(history)
    file_stats = materialize(good_lines(exports, "file_stats"))

    with Store(spark, output_dir).publish() as draft:
        draft.replace_all(
            {
                "top_waits": events.top_waits(history),
                "waiting_sessions": sessions.waiting_sessions(samples),
                "blocking_pairs": sessions.blocking_pairs(
                    samples, read_table(spark, data_dir, "sql_cursors")
                ),
                "latest_snapshot_waits": events.latest_snapshot_waits(latest_snapshots),
                "file_io_latency": file_io.file_io_latency(
                    file_stats, good_lines(exports, "data_files")
                ),
            }
        )
        servers = union_all(
            [history.select("instance_id"), samples.select("instance_id")]
        ).distinct()
        draft.replace(
            HEADLINES_TABLE,
            _build_headlines(servers, draft, latest_snapshots, file_stats),
        )
    return draft.read(HEADLINES_TABLE)


def _build_headlines(
    servers: DataFrame,
    reports: Release,
    latest_snapshots: DataFrame,
    file_stats: DataFrame,
) -> DataFrame:
    blocked_samples = (
        reports.read("blocking_pairs")
        .select(*POLL_KEY, "waiting_sid", "wait_seconds")
        .distinct()
    )
    metric_dfs = [
        _top_label_per_server(
            latest_snapshots.filter(events.is_non_idle_wait()),
            "time_waited_micro",
            "event_name",
            "top_event",
        ),
        reports.read("waiting_sessions")
        .groupBy("instance_id")
        .agg(F.count("*").alias("waiting_samples")),
        blocked_samples.groupBy("instance_id").agg(
            F.count("*").alias("blocked_samples"),
            F.max("wait_seconds").alias("longest_block_seconds"),
        ),
        _top_label_per_server(file_stats, "readtim", "file_no", "busiest_file_no"),
    ]
    for metric_df in metric_dfs:
        servers = servers.join(metric_df, "instance_id", "left")
    return servers.fillna(0, ["waiting_samples", "blocked_samples"])


def _top_label_per_server(
    rows: DataFrame, metric_col: str, label_col: str, name: str
) -> DataFrame:
    """Return the label with the highest non-null metric for each server, breaking ties by smallest label."""
    top_rows = first_per_group(
        rows.dropna(subset=[metric_col]),
        ["instance_id"],
        [F.desc(metric_col), label_col],
    )
    return top_rows.select("instance_id", F.col(label_col).alias(name))
