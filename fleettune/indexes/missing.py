"""Missing-index detection based on server suggestions, frequent full scans and unindexed filter columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettune.functions.numeric import integer_divide, widen_to_decimal
from fleettune.functions.sql_text import after_first_where, words
from fleettune.functions.text import ascii_upper, format_size
from fleettune.operators.joins import hint_shuffle_join, skew_aware_join
from fleettune.operators.ranking import RANK, top_per_group
from fleettune.plans.checklist import is_full_scan, select_step_fields
from fleettune.sources.exports import ViewReader
from fleettune.sources.schemas import CAPTURE_KEY, TABLE_COLUMN_KEY, TABLE_KEY


def read_index_suggestions(read_view: ViewReader, best: int | None = None) -> DataFrame:
    """Read the servers' missing-index suggestions by joining each capture's group, statistics and details rows.

    If ``best`` is set, each input is pruned to the top ``best`` rows per handle before joining, since the rest
    cannot rank in a capture's top ``best`` suggestions. This bounds the join fan-out from duplicate handles.
    """
    usage_count = (widen_to_decimal("user_seeks") + F.col("user_scans")).cast("double")
    groups = read_view("missing_groups").select(
        *CAPTURE_KEY,
        F.col("index_group_handle").alias("group_handle"),
        "index_handle",
        "export_id",
    )
    stats = (
        read_view("missing_stats")
        .drop("object_id", "index_id")
        .withColumnRenamed("export_id", "stats_id")
        .withColumn(
            "improvement_measure",
            F.round(
                F.col("avg_total_user_cost") * F.col("avg_user_impact") * usage_count
            ),
        )
    )
    details = (
        read_view("missing_details")
        .drop("index_id")
        .withColumnRenamed("export_id", "details_id")
    )

    group_join_key = [*CAPTURE_KEY, "group_handle"]
    index_join_key = [*CAPTURE_KEY, "index_handle"]
    if best is not None:
        groups = top_per_group(
            groups, [*group_join_key, "index_handle"], ["export_id"], best
        ).drop(RANK)
        stats = top_per_group(
            stats, group_join_key, [F.desc("improvement_measure"), "stats_id"], best
        ).drop(RANK)
        details = top_per_group(details, index_join_key, ["details_id"], best).drop(
            RANK
        )
    groups_with_stats = skew_aware_join(
        groups.drop("export_id"), hint_shuffle_join(stats), group_join_key
    )
    return skew_aware_join(
        groups_with_stats, hint_shuffle_join(details), index_join_key
    )


def missing_index_advice(
    read_view: ViewReader, tables: DataFrame, k: int = 20
) -> DataFrame:
    """Return the top ``k`` suggestions per capture by expected improvement, with their CREATE INDEX statements.

    Expected improvement is cost per execution * percentage saved * execution count.
    """
    sort_order = [
        F.desc_nulls_last("improvement_measure"),
        "index_handle",
        "stats_id",
        "details_id",
    ]
    ranked = top_per_group(
        read_index_suggestions(read_view, best=k), CAPTURE_KEY, sort_order, k
    )
    return ranked.join(
        tables.select(*TABLE_KEY, "table_name"), TABLE_KEY, "left"
    ).select(
        *CAPTURE_KEY,
        RANK,
        "index_handle",
        "improvement_measure",
        "user_seeks",
        "user_scans",
        "avg_user_impact",
        F.col("statement").alias("table_name"),
        "equality_columns",
        "inequality_columns",
        "included_columns",
        create_index_statement().alias("create_index_statement"),
    )


def create_index_statement() -> Column:
    """Build the DDL for a suggestion, equality columns first; null if ``table_name`` or ``statement`` is null."""
    key_columns = F.concat_ws(",", "equality_columns", "inequality_columns")
    create_clause = F.format_string(
        "CREATE INDEX [IX_%s_missing_%s] ON %s (%s)",
        "table_name",
        "index_handle",
        "statement",
        key_columns,
    )
    include_clause = F.when(
        F.col("included_columns").isNotNull(),
        F.format_string("INCLUDE (%s)", "included_columns"),
    )
    return F.when(
        F.col("table_name").isNotNull() & F.col("statement").isNotNull(),
        F.concat_ws(" ", create_clause, include_clause),
    )


def scan_heavy_tables(
    tables: DataFrame, schema: str = "public", more_than: int = 50
) -> DataFrame:
    """Return a schema's tables whose full-scan count exceeds ``more_than``, sorted by rows read, descending."""
    report = tables.filter(
        (F.col("schema_name") == schema) & is_scan_heavy(more_than)
    ).select(
        *TABLE_KEY,
        "schema_name",
        "table_name",
        "seq_scan",
        "seq_tup_read",
        "idx_scan",
        integer_divide("seq_tup_read", F.nullifzero("seq_scan")).alias("avg_seq_read"),
        format_size("data_length").alias("table_size"),
    )
    return report.orderBy(
        "instance_id", F.desc_nulls_first("seq_tup_read"), "object_id"
    )


def is_scan_heavy(more_than: int = 50) -> Column:
    """Check whether a table's full-scan count exceeds ``more_than``, which suggests a missing index."""
    return F.col("seq_scan") > more_than


def unindexed_filter_columns(
    cursors: DataFrame, indexes: DataFrame, tables: DataFrame
) -> DataFrame:
    """Find columns referenced after WHERE in full table scans that are not the leading key of any index."""
    return filter_unindexed_columns(full_scan_filter_columns(cursors, tables), indexes)


def filter_unindexed_columns(columns: DataFrame, indexes: DataFrame) -> DataFrame:
    """Keep rows whose column is not the leading key of any usable index."""
    usable_indexes = indexes.filter(~F.col("status").eqNullSafe("UNUSABLE"))
    leading_keys = usable_indexes.select(*TABLE_KEY, F.inline("index_columns")).filter(
        F.col("key_ordinal") == 1
    )
    return columns.join(
        leading_keys.select(*TABLE_COLUMN_KEY).distinct(), TABLE_COLUMN_KEY, "left_anti"
    )


def full_scan_filter_columns(cursors: DataFrame, tables: DataFrame) -> DataFrame:
    """Aggregate cursor load for each column referenced after WHERE by statements that fully scan its table.

    The SQL text is matched as is. To ignore literals and comments, apply ``strip_literals_and_comments`` first.
    """
    scanned_tables = F.array_distinct(
        F.filter(select_step_fields("operation", "table_name"), is_full_scan)[
            "table_name"
        ]
    )
    full_scans = cursors.withColumn("table_name", F.explode(scanned_tables)).select(
        "instance_id",
        "schema_name",
        "table_name",
        "executions",
        "disk_reads",
        words(after_first_where("sql_text")).alias("filter_words"),
    )
    referenced_columns = F.filter(
        "table_columns",
        lambda entry: F.array_contains("filter_words", ascii_upper(entry.column_name)),
    )
    return (
        full_scans.join(
            hint_shuffle_join(tables), ["instance_id", "schema_name", "table_name"]
        )
        .select("*", F.inline(referenced_columns))
        .groupBy(*TABLE_KEY, "column_id", "table_name", "column_name")
        .agg(
            F.count("*").alias("cursor_count"),
            F.sum("executions").alias("executions"),
            F.sum("disk_reads").alias("disk_reads"),
        )
    )
