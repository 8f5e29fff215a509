"""Test helpers for building small inputs and comparing results against equivalent SQL."""

import json
import math
import random
import re
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime
from functools import cache
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleettune.sources.schemas import TABLES, TABLES_WITH_DUPLICATES
from fleettune.sqlfiles import load_equivalent_sql

NOON = datetime(2025, 3, 10, 12)

# Defaults for non-nullable columns, used when a test row omits them.
_REQUIRED_COLUMN_DEFAULTS = {
    "customer_orders": {"file_id": 1},
    "order_versions": {"is_deleted": False, "changed_at": NOON, "received_at": NOON},
    "statement_log": {"instance_id": 1, "started_at": NOON, "received_at": NOON},
    "sql_cursors": {
        "instance_id": 1,
        "child_number": 0,
        "plan_hash": 1,
        "loaded_at": NOON,
        "executions": 1,
        "elapsed_time": 1,
        "disk_reads": 0,
        "buffer_gets": 0,
    },
    "session_samples": {"instance_id": 1, "sampled_at": NOON, "serial_no": 1},
    "wait_history": {"instance_id": 1, "snap_time": NOON, "event_name": "read"},
    "table_catalog": {
        "instance_id": 1,
        "object_id": 1,
        "schema_name": "public",
        "table_name": "Orders",
    },
    "index_catalog": {
        "instance_id": 1,
        "object_id": 1,
        "schema_name": "public",
        "table_name": "Orders",
        "index_type": "NONCLUSTERED",
        "is_unique": False,
        "is_primary_key": False,
    },
    "view_exports": {"instance_id": 1, "captured_at": NOON, "received_at": NOON},
}


@cache
def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def create_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    schema = _arrow_schema(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema), ddl)


def _arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    schema = _arrow_schema(TABLES[name].ddl)
    records = [{**_REQUIRED_COLUMN_DEFAULTS.get(name, {}), **row} for row in rows]
    assert {column for record in records for column in record} <= set(schema.names)
    return pa.Table.from_pylist(records, schema)


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the named input table's schema. Omitted nullable columns are set to null."""
    return spark.createDataFrame(_arrow_table(name, rows), TABLES[name].ddl)


def append_table_file(data_dir: Path, name: str, rows: Iterable[Mapping]) -> None:
    """Write the rows to a new Parquet file in the table's directory."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    target_path = table_dir / f"load-{len(list(table_dir.iterdir())):04d}.parquet"
    # Write to a hidden file and rename it so that a running stream never reads a partial file.
    pq.write_table(_arrow_table(name, rows), table_dir / ".landing")
    (table_dir / ".landing").rename(target_path)


def inject_nulls_and_duplicates(
    name: str, rows: list[dict], rng: random.Random
) -> list[dict]:
    """Return the rows shuffled, with random nulls and duplicates injected where the table allows them."""
    non_nullable_columns = {
        *TABLES[name].key,
        *_REQUIRED_COLUMN_DEFAULTS.get(name, ()),
        "order_id",
    }

    def inject_nulls(value, nullable: bool):
        if nullable and rng.random() < 0.04:
            return None
        if isinstance(value, dict):
            return {
                field: inject_nulls(field_value, True)
                for field, field_value in value.items()
            }
        if isinstance(value, list):
            # The first field is the entry's key, so it stays non-null.
            return [
                {
                    field: inject_nulls(entry[field], index > 0)
                    for index, field in enumerate(entry)
                }
                for entry in value
            ]
        return value

    dirty_rows = [
        {
            column: inject_nulls(value, column not in non_nullable_columns)
            for column, value in row.items()
        }
        for row in rows
    ]
    if name in TABLES_WITH_DUPLICATES:
        dirty_rows = list(
            {
                tuple(row[column] for column in TABLES[name].key): row
                for row in dirty_rows
            }.values()
        )
        dirty_rows += rng.choices(dirty_rows, k=len(dirty_rows) // 10)
    rng.shuffle(dirty_rows)
    return dirty_rows


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read a table's rows with PyArrow, bypassing Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def make_export_rows(
    view: str, payloads: Iterable[Mapping], first_id: int = 1, **columns
) -> list[dict]:
    """Build ``view_exports`` rows with the given payloads and consecutive IDs."""
    return [
        {
            "export_id": export_id,
            "view_name": view,
            "payload": json.dumps(payload),
            **columns,
        }
        for export_id, payload in enumerate(payloads, start=first_id)
    ]


def list_table_files(table_df: DataFrame) -> list[str]:
    """Return the paths of a stored table's data files."""
    return [unquote(urlparse(uri).path) for uri in table_df.inputFiles()]


def read_rows_by_file(table_df: DataFrame) -> list[list[dict]]:
    """Read the rows of each non-empty file of a stored table in on-disk order, bypassing Spark."""
    return [
        rows
        for path in list_table_files(table_df)
        if (rows := pq.ParquetFile(path).read().to_pylist())
    ]


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, in the order Spark returns them."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return sorted(collect_rows(df, *columns), key=_sort_key)


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Once the DataFrame has been collected, this is the final adaptive plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_duckdb_query(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        relation = connection.sql(sql)
        return relation.columns, relation.fetchall()


def assert_matches_sql(
    df: DataFrame, query: Callable, data_dir: str, any_order: bool = False
) -> None:
    """Assert that columns and rows match the query's equivalent SQL, including row order if it ends in ORDER BY."""
    sql = load_equivalent_sql(query)
    columns, expected = run_duckdb_query(sql, data_dir)
    actual = collect_rows(df)
    assert df.columns == columns
    assert len(actual) == len(expected)
    if any_order or not re.search(r"^ORDER BY.*(\n .*)*\s*\Z", sql, re.MULTILINE):
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected


def _sort_key(row: tuple) -> list:
    return [
        (
            value is not None,
            float(f"{value:.9g}") if isinstance(value, float) else value,
        )
        for value in row
    ]
