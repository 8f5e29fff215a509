"""Explicit schemas and keys for all input tables. Schemas are never inferred from files."""

from dataclasses import dataclass


@dataclass(frozen=True)
class TableSpec:
    """The key and DDL schema of an input table. ``key`` is unique unless the table is in ``TABLES_WITH_DUPLICATES``."""

    key: tuple[str, ...]
    ddl: str


TABLES = {
    "departments": TableSpec(
        ("department_id",),
        "department_id bigint, department_name string, location string, budget decimal(18,2)",
    ),
    "employees": TableSpec(
        ("employee_id",),
        """employee_id bigint, first_name string, last_name string, email string, job_title string,
        salary decimal(18,2), department_id bigint, status string, hire_date date""",
    ),
    "customers": TableSpec(
        ("customer_id",), "customer_id bigint, first_name string, last_name string"
    ),
    "customer_orders": TableSpec(
        ("order_id",),
        """order_id bigint, customer_id bigint, order_date date, status string, total_amount decimal(18,2),
        file_id bigint""",
    ),
    "order_versions": TableSpec(
        ("version_no",),
        """version_no bigint, order_id bigint, is_deleted boolean, changed_at timestamp_ntz,
        received_at timestamp_ntz, customer_id bigint, order_date date, status string,
        total_amount decimal(18,2)""",
    ),
    "statement_log": TableSpec(
        ("statement_id",),
        """statement_id bigint, instance_id bigint, started_at timestamp_ntz, received_at timestamp_ntz,
        schema_name string, username string, digest_text string, duration_us bigint, rows_examined bigint,
        rows_sent bigint, used_index boolean""",
    ),
    "sql_cursors": TableSpec(
        ("instance_id", "sql_id", "child_number"),
        """instance_id bigint, sql_id string, child_number bigint, schema_name string, sql_text string,
        plan_hash bigint, loaded_at timestamp_ntz, executions bigint, elapsed_time bigint,
        disk_reads bigint, buffer_gets bigint,
        plan_steps array<struct<step_id: bigint, parent_id: bigint, operation: string, table_name: string,
            step_cost: bigint, est_rows: bigint, actual_rows: bigint>>""",
    ),
    "session_samples": TableSpec(
        ("instance_id", "sampled_at", "sid"),
        """instance_id bigint, sampled_at timestamp_ntz, sid bigint, serial_no bigint, username string,
        status string, program string, module string, event string, wait_class string,
        seconds_in_wait bigint, sql_id string, blocking_session bigint""",
    ),
    "wait_history": TableSpec(
        ("instance_id", "snap_id", "event_name"),
        """instance_id bigint, snap_id bigint, snap_time timestamp_ntz, event_name string, wait_class string,
        total_waits bigint, total_timeouts bigint, time_waited_micro bigint""",
    ),
    "table_catalog": TableSpec(
        ("instance_id", "object_id"),
        """instance_id bigint, object_id bigint, schema_name string, table_name string, num_rows bigint,
        blocks bigint, last_analyzed timestamp_ntz, stale_stats string, data_length bigint,
        index_length bigint, seq_scan bigint, seq_tup_read bigint, idx_scan bigint,
        table_columns array<struct<column_id: bigint, column_name: string>>""",
    ),
    "index_catalog": TableSpec(
        ("instance_id", "object_id", "index_id"),
        """instance_id bigint, object_id bigint, index_id bigint, schema_name string, table_name string,
        index_name string, index_type string, is_unique boolean, is_primary_key boolean, status string,
        is_temporary boolean, index_def string,
        index_columns array<struct<column_id: bigint, key_ordinal: bigint, descend: string,
            is_included_column: boolean>>,
        num_rows bigint, distinct_keys bigint, clustering_factor bigint, last_analyzed timestamp_ntz,
        size_bytes bigint, idx_scan bigint,
        index_io struct<count_star: bigint, count_read: bigint, count_write: bigint>,
        object_usage struct<monitoring: string, used: string, start_monitoring: timestamp_ntz,
            end_monitoring: timestamp_ntz>,
        index_structure struct<height: bigint, blocks: bigint, lf_rows: bigint, lf_blks: bigint,
            del_lf_rows: bigint>,
        index_physical array<struct<partition_number: bigint, index_type_desc: string,
            avg_fragmentation_in_percent: double, page_count: bigint>>""",
    ),
    "column_types": TableSpec(
        ("instance_id", "object_id", "column_id"),
        "instance_id bigint, object_id bigint, column_id bigint, data_type string, avg_width bigint",
    ),
    "view_exports": TableSpec(
        ("export_id",),
        """export_id bigint, instance_id bigint, captured_at timestamp_ntz, received_at timestamp_ntz,
        view_name string, object_id bigint, index_id bigint, payload string""",
    ),
}

# Rows in these tables may be delivered more than once. A duplicate matches the original in every column.
TABLES_WITH_DUPLICATES = (
    "order_versions",
    "statement_log",
    "session_samples",
    "wait_history",
    "view_exports",
)

# Ids and names are only unique within a server, so every telemetry key starts with instance_id.
TABLE_KEY = ["instance_id", "object_id"]
TABLE_COLUMN_KEY = ["instance_id", "object_id", "column_id"]
INDEX_KEY = ["instance_id", "object_id", "index_id"]
STATEMENT_KEY = ["instance_id", "sql_id"]
CURSOR_KEY = ["instance_id", "sql_id", "child_number"]
CAPTURE_KEY = ["instance_id", "captured_at"]
POLL_KEY = ["instance_id", "sampled_at"]
SNAPSHOT_KEY = ["instance_id", "snap_id"]

ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "status", "total_amount"]
COMPANY_TABLES = ("employees", "departments", "customers", "customer_orders")
