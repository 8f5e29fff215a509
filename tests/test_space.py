from datetime import timedelta
from decimal import Decimal

import pytest

from fleettune.sources.exports import good_lines
from fleettune.space.usage import (
    table_sizes,
    tablespace_growth_forecast,
    tablespace_usage,
)
from tests.support import (
    NOON,
    collect_sorted_rows,
    make_export_rows,
    collect_rows,
    table,
)


def create_space_views(spark, captures):
    """Build typed data_files and free_space DataFrames from (day, tablespace, file bytes, free extents) tuples."""
    lines = []
    for day, name, size, extents in captures:
        captured_at = NOON + timedelta(day)
        data_files = [{"file_no": 1, "tablespace_name": name, "bytes": size}]
        lines += make_export_rows(
            "data_files", data_files, len(lines), captured_at=captured_at
        )
        free_space = [{"tablespace_name": name, "bytes": extent} for extent in extents]
        lines += make_export_rows(
            "free_space", free_space, len(lines), captured_at=captured_at
        )
    exports_df = table(spark, "view_exports", lines)
    return good_lines(exports_df, "data_files"), good_lines(exports_df, "free_space")


def test_total_size_is_summed_before_rounding(spark):
    catalog_df = table(
        spark, "table_catalog", [{"data_length": 131072, "index_length": 131072}]
    )
    sizes = collect_rows(
        table_sizes(catalog_df, "public"), "data_mb", "index_mb", "total_mb"
    )
    assert sizes == [(Decimal("0.13"), Decimal("0.13"), Decimal("0.25"))]


def test_full_tablespace_is_included_only_with_keep_full(spark):
    captures = [
        (0, "FULL", 100, []),
        (0, "HALF", 100, [25, 25]),
        (0, "ODD", 100, [None]),
        (0, "ZERO", 0, [1]),
    ]
    views = create_space_views(spark, captures)
    default_rows = [("HALF", 50), ("ODD", None), ("ZERO", None)]
    assert (
        collect_sorted_rows(tablespace_usage(*views), "tablespace_name", "pct_used")
        == default_rows
    )
    assert collect_sorted_rows(
        tablespace_usage(*views, keep_full=True), "tablespace_name", "pct_used"
    ) == [("FULL", 100), *default_rows]


def test_days_until_full_is_forecast_only_for_growing_tablespaces(spark):
    captures = [(day, "GROWS", 10_000, [9000 - 50 * day]) for day in (0, 10, 40)]
    captures += [(day, "STILL", 10_000, [9000 - day // 2]) for day in (0, 10, 40)]
    captures += [(day, "YOUNG", 10_000, []) for day in (0, 10)]
    forecast_df = tablespace_growth_forecast(*create_space_views(spark, captures))
    assert collect_sorted_rows(
        forecast_df,
        "tablespace_name",
        "free_bytes",
        "growth_bytes_per_day",
        "days_until_full",
    ) == [
        ("GROWS", 7000, pytest.approx(50), pytest.approx(140)),
        ("STILL", 8980, 0.0, None),
    ]
