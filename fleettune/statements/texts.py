"""SQL text analysis for cached statements: anti-pattern detection and grouping by normalized text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettune.functions.numeric import false_if_null
from fleettune.functions.sql_text import (
    after_first_where,
    strip_literals_and_comments,
    keyword_regex,
    phrase_regex,
    normalize_statement,
)
from fleettune.sources.schemas import CURSOR_KEY

_SELECT_STAR = phrase_regex(keyword_regex("SELECT"), r"\*")
_NOT_IN_SUBQUERY = phrase_regex(
    keyword_regex("NOT"), keyword_regex("IN"), r"\(", keyword_regex("SELECT")
)
# Applying these functions to a column prevents a filter from using the column's index.
_FUNCTION_CALL = phrase_regex(keyword_regex("UPPER", "LOWER", "YEAR"), r"\(")


def sql_antipattern_scan(cursors: DataFrame) -> DataFrame:
    """Flag anti-patterns in each cursor's SQL text, ignoring literals and comments."""
    stripped_sql = F.col("code")
    filter_text = F.col("filters")
    return (
        cursors.filter(F.col("sql_text").isNotNull())
        .withColumn("code", strip_literals_and_comments("sql_text"))
        .withColumn("filters", after_first_where("code"))
        .select(
            *CURSOR_KEY,
            "elapsed_time",
            stripped_sql.rlike(_SELECT_STAR).alias("select_star"),
            stripped_sql.rlike(_NOT_IN_SUBQUERY).alias("not_in_subquery"),
            false_if_null(filter_text.rlike(_FUNCTION_CALL)).alias(
                "function_in_filter"
            ),
            false_if_null(filter_text.rlike(keyword_regex("OR"))).alias("or_in_filter"),
            (filter_text.isNull() & stripped_sql.rlike(keyword_regex("HAVING"))).alias(
                "having_without_where"
            ),
        )
    )


def statement_patterns(cursors: DataFrame) -> DataFrame:
    """Aggregate by server and normalized SQL text, grouping statements that differ only in literal values."""
    return (
        cursors.filter(F.col("sql_text").isNotNull())
        .groupBy("instance_id", normalize_statement("sql_text").alias("pattern"))
        .agg(
            F.count_distinct("sql_id").alias("statement_count"),
            F.sum("executions").alias("executions"),
            F.sum("elapsed_time").alias("elapsed_time"),
        )
    )
