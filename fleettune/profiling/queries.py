"""Entry points that profile the tables in a data directory. ``options`` are forwarded to the underlying function."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettune.functions.times import REPORTING_TIME, TimestampLike
from fleettune.profiling import columns, histograms, keys, stored, tables
from fleettune.sources.schemas import COMPANY_TABLES, TABLES
from fleettune.sources.scratch import materialize
from fleettune.sources.store import Store
from fleettune.sources.tables import read_table, read_tables

ColumnsByTable = Mapping[str, Sequence[str]]

FILTER_COLUMNS = {
    "employees": ("status", "department_id", "salary"),
    "customer_orders": ("status", "customer_id", "order_date", "total_amount"),
}
KEY_CANDIDATES = {
    "employees": ("email", "last_name", "department_id", "status", "hire_date"),
    "customer_orders": ("customer_id", "order_date", "status"),
}


def statistics_age(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = REPORTING_TIME
) -> DataFrame:
    """Report the age of each table's statistics on every server, never-analyzed tables first."""
    return tables.statistics_age(read_table(spark, data_dir, "table_catalog"), as_of)


def profile_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    names: Sequence[str] = (*COMPANY_TABLES, "order_versions"),
    as_of: TimestampLike = REPORTING_TIME,
) -> DataFrame:
    """Compute and store each table's row, column and file counts and size in bytes."""
    with Store(spark, output_dir).publish() as draft:
        stored.save_table_statistics(draft, read_tables(spark, data_dir, names), as_of)
    return draft.read(stored.TABLE_STATISTICS).filter(F.col("table_name").isin(*names))


def profile_columns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    names: Sequence[str] = ("employees", "customer_orders"),
    as_of: TimestampLike = REPORTING_TIME,
) -> DataFrame:
    """Compute and store the exact null count, distinct count and value range of every column in the tables."""
    with Store(spark, output_dir).publish() as draft:
        stored.save_column_statistics(draft, read_tables(spark, data_dir, names), as_of)
    column_stats = draft.read(stored.COLUMN_STATISTICS).filter(
        F.col("table_name").isin(*names)
    )
    return column_stats.select(
        *columns.COLUMN_KEY, "num_nulls", "num_distinct", "low_value", "high_value"
    )


def refresh_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    names: Sequence[str] = COMPANY_TABLES,
    as_of: TimestampLike = REPORTING_TIME,
    **options,
) -> DataFrame:
    """Recompute statistics for the tables whose stored statistics are missing or stale."""
    return stored.refresh_stale_statistics(
        Store(spark, output_dir), read_tables(spark, data_dir, names), as_of, **options
    )


def profile_columns_approx(
    spark: SparkSession, data_dir: str, name: str = "statement_log", **options
) -> DataFrame:
    """Compute null counts and approximate distinct counts for a very large table's columns in one scan."""
    return columns.approximate_column_statistics(
        read_table(spark, data_dir, name), **options
    )


def profile_histograms(
    spark: SparkSession,
    data_dir: str,
    chosen: ColumnsByTable = FILTER_COLUMNS,
    **options,
) -> DataFrame:
    """Compute exact histograms of the columns that queries filter on."""
    return histograms.exact_histograms(
        materialize(_read_value_counts(spark, data_dir, chosen)), **options
    )


def profile_histogram_approx(
    spark: SparkSession,
    data_dir: str,
    name: str = "statement_log",
    column: str = "duration_us",
    **options,
) -> DataFrame:
    """Compute an equi-height histogram of a very large column from approximate quantiles."""
    return histograms.approximate_histogram(
        read_table(spark, data_dir, name), column, **options
    )


def profile_sampled_frequencies(
    spark: SparkSession,
    data_dir: str,
    name: str = "customer_orders",
    column: str = "status",
    **options,
) -> DataFrame:
    """Estimate the frequency of each value in a column from a deterministic sample."""
    return columns.sampled_frequencies(
        read_table(spark, data_dir, name), column, TABLES[name].key, **options
    )


def profile_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distinct count and clustering factor of each order lookup key."""
    return keys.key_statistics(
        read_table(spark, data_dir, "customer_orders"), keys.ORDER_KEYS
    )


def layout_advice(
    spark: SparkSession,
    data_dir: str,
    chosen: ColumnsByTable = KEY_CANDIDATES,
    **options,
) -> DataFrame:
    """Rank candidate key columns by selectivity and recommend a sorted layout or a bitmap index for each."""
    return columns.layout_advice(
        columns.column_statistics(_read_value_counts(spark, data_dir, chosen)),
        **options,
    )


def _read_value_counts(
    spark: SparkSession, data_dir: str, chosen: ColumnsByTable
) -> DataFrame:
    return columns.value_counts(
        {
            name: read_table(spark, data_dir, name).select(*column_names)
            for name, column_names in chosen.items()
        }
    )
