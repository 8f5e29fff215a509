"""Column usage in cached statements: join keys, sort keys and implicit type conversions.

A statement's tables come from its execution plan. The SQL text is matched by token, not parsed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettune.functions.sql_text import extract_clause_words, extract_compared_words
from fleettune.functions.text import ascii_upper
from fleettune.indexes.missing import filter_unindexed_columns
from fleettune.sources.schemas import CURSOR_KEY, TABLE_COLUMN_KEY

# Maps each column role to the SQL keyword that starts its clause.
CLAUSE_BY_ROLE = {"JOIN": "ON", "ORDER BY": "ORDER BY"}

_LOAD_METRICS = ["executions", "elapsed_time", "disk_reads"]


def join_sort_index_advice(
    cursors: DataFrame, indexes: DataFrame, tables: DataFrame
) -> DataFrame:
    """Find join and sort columns that are not the leading key of any index, with cursor load totals per ``role``."""
    clauses = cursors.select(
        "*",
        F.posexplode(
            extract_clause_words("sql_text", list(CLAUSE_BY_ROLE.values()))
        ).alias("place", "words"),
    )
    clauses = clauses.filter(F.size("words") > 0).withColumn(
        "role", F.lit(list(CLAUSE_BY_ROLE))[F.col("place")]
    )
    grouped = _match_referenced_columns(clauses, tables, F.col("words")).groupBy(
        *TABLE_COLUMN_KEY, "role", "table_name", "column_name"
    )
    return filter_unindexed_columns(
        grouped.agg(
            F.count("*").alias("cursor_count"),
            *[F.sum(metric).alias(metric) for metric in _LOAD_METRICS],
        ),
        indexes,
    )


def implicit_conversion_scan(
    cursors: DataFrame, tables: DataFrame, column_types: DataFrame
) -> DataFrame:
    """Count predicates comparing a numeric column to a string literal, or the reverse, per cursor and column."""
    comparisons = cursors.select(
        "*", F.inline(F.array(extract_compared_words("sql_text")))
    )
    compared_words = F.concat("with_text", "with_number")
    typed_columns = _match_referenced_columns(
        comparisons.filter(F.size(compared_words) > 0), tables, compared_words
    ).join(column_types, TABLE_COLUMN_KEY)

    data_type = F.col("data_type")
    mismatched_words = F.when(data_type == "NUMBER", F.col("with_text")).when(
        data_type == "VARCHAR", F.col("with_number")
    )
    conversion_count = F.array_size(mismatched_words) - F.array_size(
        F.array_remove(mismatched_words, ascii_upper("column_name"))
    )
    return typed_columns.filter(conversion_count > 0).select(
        *CURSOR_KEY,
        "object_id",
        "column_id",
        "table_name",
        "column_name",
        "data_type",
        conversion_count.cast("long").alias("conversions"),
        "executions",
        "elapsed_time",
    )


def _match_referenced_columns(
    cursors: DataFrame, tables: DataFrame, words: Column
) -> DataFrame:
    """Return one row per cursor and column, for columns of the plan's tables whose names appear in ``words``."""
    cursor_tables = cursors.withColumn(
        "table_name", F.explode(F.array_distinct("plan_steps.table_name"))
    )
    referenced_columns = F.filter(
        "table_columns",
        lambda entry: F.array_contains(words, ascii_upper(entry.column_name)),
    )
    return cursor_tables.join(
        tables, ["instance_id", "schema_name", "table_name"]
    ).select("*", F.inline(referenced_columns))
