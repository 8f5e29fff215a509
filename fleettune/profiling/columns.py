"""Column-level statistics.

All exact statistics derive from ``value_counts``, which needs one scan and one shuffle per table regardless of the
number of columns. Partial aggregation combines frequent values before the shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from fleettune.operators.bags import union_all
from fleettune.sources.tables import create_records_df

COLUMN_KEY = ["table_name", "column_name"]
# Up to this cardinality, a bitmap index suits a column better than a sorted layout.
BITMAP_MAX_DISTINCT = 20


def value_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` of each distinct ``value`` in every column of the tables.

    ``value`` is a struct with one field per data type. Only the field for the column's type is populated, so values
    keep their native sort order. Every column has at least one row for null, whose count may be 0.
    """
    data_types = list(
        dict.fromkeys(column.dataType for df in tables.values() for column in df.schema)
    )
    zero_counts = create_records_df(
        next(iter(tables.values())).sparkSession,
        [
            {"table_name": name, "column_name": column, "row_count": 0}
            for name, df in tables.items()
            for column in df.columns
        ],
        "table_name string, column_name string, row_count bigint",
    )
    return union_all(
        [
            *[_count_table_values(name, df, data_types) for name, df in tables.items()],
            zero_counts,
        ]
    )


def value_range(counts: DataFrame) -> list[Column]:
    """Return aggregate expressions for the minimum and maximum ``value``, cast to string."""
    fields = counts.schema["value"].dataType.names
    bounds = {"low_value": F.min("value"), "high_value": F.max("value")}
    return [
        F.coalesce(*[value[field].cast("string") for field in fields]).alias(name)
        for name, value in bounds.items()
    ]


def column_statistics(counts: DataFrame) -> DataFrame:
    """Compute each column's exact row, null and distinct counts, min and max, and most common value's frequency."""
    is_null = F.col("value").isNull()
    row_count = F.col("row_count")
    return counts.groupBy(*COLUMN_KEY).agg(
        F.sum(row_count).alias("num_rows"),
        F.sum(F.when(is_null, row_count)).alias("num_nulls"),
        F.count("value").alias("num_distinct"),
        *value_range(counts),
        F.max(F.when(~is_null, row_count)).alias("top_value_rows"),
    )


def layout_advice(
    statistics: DataFrame, bitmap_max_distinct: int = BITMAP_MAX_DISTINCT
) -> DataFrame:
    """Rank each table's profiled columns as key candidates, most selective first, and recommend a layout for each."""
    # Each window partition is small: one row per column of a table.
    selectivity_window = Window.partitionBy("table_name").orderBy(
        F.desc("num_distinct"), "column_name"
    )
    return statistics.select(
        *COLUMN_KEY,
        "num_distinct",
        F.try_divide(F.col("top_value_rows") * 100.0, "num_rows").alias(
            "top_value_pct"
        ),
        F.row_number().over(selectivity_window).alias("key_position"),
        F.when(F.col("num_distinct") <= bitmap_max_distinct, "BITMAP")
        .otherwise("SORTED")
        .alias("advice"),
    )


def approximate_column_statistics(rows: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Compute exact row and null counts and an approximate distinct count per column, shuffling only sketches.

    The default HyperLogLog sketch has a standard error of 0.8% and is effectively exact for a few hundred values.
    """

    def build_stats_struct(name: str) -> Column:
        # Hash first so that the sketch accepts any data type and does not ignore empty strings.
        hashed = F.when(rows[name].isNotNull(), F.xxhash64(rows[name]))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("num_rows"),
            F.count_if(rows[name].isNull()).alias("num_nulls"),
            F.hll_sketch_estimate(F.hll_sketch_agg(hashed, sketch_bits)).alias(
                "approx_distinct"
            ),
        )

    return rows.agg(
        F.array(*map(build_stats_struct, rows.columns)).alias("columns")
    ).select(F.inline("columns"))


def sampled_frequencies(
    rows: DataFrame,
    column: str,
    row_key: Sequence[str],
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Estimate the frequency of each value in a column from a sample of the rows.

    Rows are sampled by a hash of their key, so the sample is deterministic regardless of file layout or
    partitioning.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must be above 0 and at most 1, not {fraction}")
    normalized_hash = F.xxhash64(*row_key, F.lit(seed)) / 2.0**64 + 0.5
    sample_count = F.count("*")
    return (
        rows.filter(normalized_hash <= fraction)
        .groupBy(column)
        .agg(
            sample_count.alias("sample_rows"),
            F.round(sample_count / fraction).cast("long").alias("estimated_rows"),
        )
    )


def _count_table_values(
    table_name: str, rows: DataFrame, data_types: Sequence[DataType]
) -> DataFrame:
    field_by_type = {data_type: f"slot_{i}" for i, data_type in enumerate(data_types)}
    null_fields = {
        field: F.lit(None).cast(data_type).alias(field)
        for data_type, field in field_by_type.items()
    }

    def to_value_struct(name: str, data_type: DataType) -> Column:
        field = field_by_type[data_type]
        return F.struct(*(null_fields | {field: rows[name].alias(field)}).values())

    unpivoted = rows.select(
        F.posexplode(
            F.array(
                *[
                    to_value_struct(column.name, column.dataType)
                    for column in rows.schema
                ]
            )
        )
    )
    counts = unpivoted.select("pos", "col.*").groupBy("pos", *null_fields).count()
    has_value = F.greatest(F.lit(False), *[F.isnotnull(field) for field in null_fields])
    return counts.select(
        F.lit(table_name).alias("table_name"),
        F.lit(rows.columns)[F.col("pos")].alias("column_name"),
        F.when(has_value, F.struct(*null_fields)).alias("value"),
        F.col("count").alias("row_count"),
    )
