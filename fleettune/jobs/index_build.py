"""Build all layouts for a schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleettune.layouts.build import build_layouts
from fleettune.layouts.definitions import COMPANY_LAYOUTS, Layout
from fleettune.sources.store import Store
from fleettune.sources.tables import read_tables


def index_build_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layouts: Sequence[Layout] = COMPANY_LAYOUTS,
) -> DataFrame:
    """Build missing or outdated layouts and return the row and key counts of each stored layout."""
    tables = read_tables(spark, data_dir, {layout.table for layout in layouts})
    return build_layouts(Store(spark, output_dir), layouts, tables).drop("definition")
