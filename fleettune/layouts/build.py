"""Build and rebuild layouts from their definitions."""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettune.concurrency import run_concurrently
from fleettune.functions.numeric import zero_if_null
from fleettune.indexes.health import NO_ACTION
from fleettune.layouts.definitions import Layout, LayoutError
from fleettune.layouts.health import measure_fragmentation
from fleettune.operators.bags import union_all
from fleettune.sources.files import list_input_files, compute_fingerprint
from fleettune.sources.store import Draft, Release, Store
from fleettune.sources.tables import create_records_df

LAYOUTS_TABLE = "layouts"
REBUILD_OUTCOMES_TABLE = "rebuild_outcomes"
FILL_FACTOR_PCT = 80
# Target maximum number of bytes for one task to sort and write.
FILE_BYTES = 128 * 1024 * 1024
# To meet that target, a rebuild may write up to this multiple of the file count its row limit requires.
FILE_SIZE_TOLERANCE = 3

# Range partition bounds are sampled, so each task targets slightly fewer rows than the per-file limit.
_TASK_FILL_RATIO = 0.85


def in_key_order(
    rows: DataFrame,
    order: Sequence[Column],
    row_key: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Range-partition and sort the rows. Partitions share at most a boundary key and are written to separate files.

    Range partitioning alone would send all rows of a skewed key to one task. Salting with a hash of ``row_key`` (by
    default the whole row) spreads such a key over adjacent partitions. If ``partitions`` is omitted, adaptive query
    execution sizes them from the data.
    """
    partition_cols = [*order, F.xxhash64(*(row_key or rows.columns))]
    partitioned_df = (
        rows.repartitionByRange(partitions, *partition_cols)
        if partitions
        else rows.repartitionByRange(*partition_cols)
    )
    return partitioned_df.sortWithinPartitions(*order)


def rows_at_fill_factor(max_rows: int, fill_pct: int) -> int:
    """Return the number of rows per file at a fill factor, rounded up, with a minimum of one."""
    if not 0 < fill_pct <= 100:
        raise ValueError(f"fill_pct must be from 1 to 100, not {fill_pct}")
    return max(1, math.ceil(max_rows * Fraction(fill_pct, 100)))


def input_size_bytes(rows: DataFrame) -> int:
    """Return the total size of the DataFrame's input files in bytes."""
    return list_input_files(rows).agg(F.sum("length")).first()[0] or 0


def rows_per_file(rows: DataFrame) -> int:
    """Estimate how many rows fit in ``FILE_BYTES``, capped at the total row count."""
    return max(
        1,
        math.ceil(rows.count() * FILE_BYTES / max(input_size_bytes(rows), FILE_BYTES)),
    )


def estimate_task_count(
    row_count: int, size: int, row_limit: int, allowance: float = FILE_SIZE_TOLERANCE
) -> int:
    """Estimate the task count so that each task writes one file within ``row_limit`` rows and ``FILE_BYTES``.

    The result is capped at ``allowance`` times the file count that ``row_limit`` alone requires.
    """
    target_tasks = math.ceil(
        max(row_count / (row_limit * _TASK_FILL_RATIO), size / FILE_BYTES, 1)
    )
    return min(target_tasks, allowance * max(1, math.ceil(row_count / row_limit)))


def layout_mark(layout: Layout, tables: Mapping[str, DataFrame]) -> dict:
    """Validate the layout and return its build marker: its definition and its source table's current fingerprint."""
    layout.source_rows(tables)
    return {
        "definition": layout.as_json(),
        "source": compute_fingerprint(tables[layout.table]),
    }


def matches_build_marker(release: Release, layout: Layout, marker: Mapping) -> bool:
    """Return whether the stored layout was built with the given marker."""
    return marker.items() <= release.marks.get(layout.name, {}).items()


def write_layout(draft: Draft, layout: Layout, ordered: DataFrame, **options) -> None:
    """Write pre-sorted rows with the layout's Bloom filters. ``options`` are passed to ``Draft.replace``."""
    bloom_options = {
        f"parquet.bloom.filter.enabled#{name}": True for name in layout.bloom_filters
    }
    draft.replace(layout.name, ordered, **bloom_options, **options)


def build_layout(
    store: Store,
    layout: Layout,
    tables: Mapping[str, DataFrame],
    row_limit: int | None = None,
) -> DataFrame:
    """Write the layout to a new directory, publish it with its build marker, and return the stored table.

    No file exceeds ``row_limit`` rows: a task that receives more rolls over to a new file.
    """
    source_df = layout.source_rows(tables)
    num_tasks = row_limit and estimate_task_count(
        source_df.count(), input_size_bytes(source_df), row_limit
    )
    output_cols = layout.columns(source_df)
    sorted_df = in_key_order(
        source_df, layout.order(), layout.row_key or output_cols, num_tasks
    ).select(*output_cols)
    with store.publish() as draft:
        write = partial(
            write_layout, draft, layout, sorted_df, maxRecordsPerFile=row_limit or 0
        )
        _, draft.marks[layout.name] = run_concurrently(
            store.spark, [write, partial(layout_mark, layout, tables)]
        )
    return draft.read(layout.name)


def build_outdated_layouts(
    store: Store, layouts: Sequence[Layout], tables: Mapping[str, DataFrame]
) -> None:
    """Build the layouts that are missing from the store or whose definition or source table has changed.

    All definitions are validated before any build starts. Each layout is published as soon as it completes, so a
    restart resumes with the remaining ones.
    """
    if len({layout.name for layout in layouts}) < len(layouts):
        raise LayoutError("Two layouts have the same name")
    markers = run_concurrently(
        store.spark, [partial(layout_mark, layout, tables) for layout in layouts]
    )
    release = store.current()
    outdated = [
        layout
        for layout, marker in zip(layouts, markers)
        if release.marks.get(layout.name) != marker
    ]
    run_concurrently(
        store.spark,
        [partial(build_layout, store, layout, tables) for layout in outdated],
    )


def build_layouts(
    store: Store, layouts: Sequence[Layout], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Build outdated layouts and write a catalog with every layout's definition and stored-data statistics."""
    build_outdated_layouts(store, layouts, tables)
    with store.publish() as draft:
        draft.replace(
            LAYOUTS_TABLE,
            union_all(
                _summarize_layout(layout, draft.read(layout.name)) for layout in layouts
            ),
        )
    return draft.read(LAYOUTS_TABLE)


def read_layout_definitions(release: Release, table: str) -> list[Layout]:
    """Read a table's layout definitions from the layout catalog."""
    catalog_df = release.read(LAYOUTS_TABLE).filter(F.col("source_table") == table)
    return [
        Layout.from_json(definition)
        for (definition,) in catalog_df.select("definition").collect()
    ]


def rebuild_layouts(
    store: Store,
    layouts: Sequence[Layout],
    tables: Mapping[str, DataFrame],
    only_fragmented: bool = False,
    fill_pct: int | None = None,
) -> DataFrame:
    """Rebuild every usable, permanent layout from its source table, then record and return the outcomes.

    A failed rebuild leaves the previous version in place and does not stop the others. With ``only_fragmented``,
    layouts that are up to date and need no defragmentation are skipped. With ``fill_pct``, each file holds at most
    that percentage of the source rows that fit in ``FILE_BYTES``.
    """
    eligible_layouts = [
        layout for layout in layouts if layout.is_usable and not layout.is_temporary
    ]
    row_limits = (
        {
            name: rows_at_fill_factor(rows_per_file(df), fill_pct)
            for name, df in tables.items()
        }
        if fill_pct
        else {}
    )
    rebuild_tasks = [
        partial(
            _try_rebuild,
            store,
            layout,
            tables,
            only_fragmented,
            row_limits.get(layout.table),
        )
        for layout in eligible_layouts
    ]
    outcomes = create_records_df(
        store.spark,
        filter(None, run_concurrently(store.spark, rebuild_tasks)),
        "layout_name string, outcome string, row_count bigint, error string",
    )
    with store.publish() as draft:
        draft.append(
            REBUILD_OUTCOMES_TABLE, outcomes.withColumn("run_no", F.lit(draft.number))
        )
    return outcomes


def _try_rebuild(
    store: Store,
    layout: Layout,
    tables: Mapping[str, DataFrame],
    skip_sound: bool,
    row_limit: int | None,
) -> dict | None:
    try:
        if skip_sound and _is_healthy(store.current(), layout, tables):
            return None
        row_count = build_layout(store, layout, tables, row_limit).count()
    except (LayoutError, PySparkException, Py4JJavaError) as error:
        return {
            "layout_name": layout.name,
            "outcome": "FAILED",
            "error": f"{type(error).__name__}: {error}",
        }
    return {"layout_name": layout.name, "outcome": "REBUILT", "row_count": row_count}


def _is_healthy(
    release: Release, layout: Layout, tables: Mapping[str, DataFrame]
) -> bool:
    if not matches_build_marker(release, layout, layout_mark(layout, tables)):
        return False
    return (
        measure_fragmentation(release.read(layout.name), layout.keys[0]).action
        == NO_ACTION
    )


def _summarize_layout(layout: Layout, layout_df: DataFrame) -> DataFrame:
    has_null_key = F.greatest(F.lit(False), *map(F.isnull, layout.keys))
    key_counts = layout_df.groupBy(*layout.keys).count()
    return key_counts.select(
        F.lit(layout.name).alias("layout_name"),
        F.lit(layout.table).alias("source_table"),
        zero_if_null(F.sum("count")).alias("row_count"),
        F.count("*").alias("distinct_keys"),
        zero_if_null(F.sum(F.when(has_null_key, F.col("count")))).alias(
            "null_key_rows"
        ),
        F.lit(layout.as_json()).alias("definition"),
    )
