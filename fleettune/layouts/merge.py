"""Incrementally merge row versions into layouts, rewriting only the files affected by each load.

As in an index, an entry is identified by the layout keys plus the row key, so updating a key deletes one entry and
inserts another. After every load the layout is a plain table sorted by key. Three small auxiliary tables store:

- the keys and latest version of each row, sorted by row key. This locates the entry of a changed row and prevents a
  late-arriving older version from restoring a deleted row.
- the first entry of each file, used to map any entry to its file.
- the version numbers received so far.

The first and third tables form the layout's *change log*. Layouts built together from the same source rows share a
change log, so each load is read and looked up once and applied to all of them in the same release.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettune.concurrency import run_concurrently
from fleettune.functions.numeric import zero_if_null
from fleettune.layouts.build import (
    in_key_order,
    layout_mark,
    matches_build_marker,
    write_layout,
)
from fleettune.layouts.definitions import Layout
from fleettune.layouts.maintenance import first_key_per_file
from fleettune.operators.bags import union_all
from fleettune.operators.joins import join_aggregate
from fleettune.operators.ordered import with_preceding_aggregates
from fleettune.operators.versions import DELETED, VERSION
from fleettune.sources.files import decode_metadata_path, read_listed_files
from fleettune.sources.increments import (
    SIGN,
    replaced_rows,
    start_versioned,
    unseen_rows,
)
from fleettune.sources.loads import (
    DEFAULT_NUM_LOADS,
    apply_in_loads,
    find_pending_files,
)
from fleettune.sources.scratch import materialize
from fleettune.sources.store import Draft, Release, Store

VERSIONS_APPLIED_TABLE = "versions_applied"

_ROWS = "{}_rows"
_FILES = "{}_files"
_VERSIONS = "{}_versions"
_LOADS = "{}_loads"
_CHANGE_LOG_KEY = "ledger"


def initialize_layouts(
    store: Store, layouts: Sequence[Layout], tables: Mapping[str, DataFrame]
) -> list[Layout]:
    """Build the layouts that are missing from the store or whose definition or source table has changed.

    Returns one layout per change log. Updating these also updates all the others.
    """
    marks = {layout.name: layout_mark(layout, tables) for layout in layouts}
    with store.publish() as draft:
        layouts_by_source = defaultdict(list)
        for layout in layouts:
            if not (
                matches_build_marker(draft, layout, marks[layout.name])
                and VERSIONS_APPLIED_TABLE in draft.marks[layout.name]
            ):
                layouts_by_source[
                    layout.table, layout.where, frozenset(layout.computed.items())
                ].append(layout)
        for group in layouts_by_source.values():
            _start(draft, group, group[0].source_rows(tables), marks)
    return list(
        {
            _get_change_log_name(draft, layout.name): layout for layout in layouts
        }.values()
    )


def keep_layout_current(
    store: Store,
    layout: Layout,
    tables: Mapping[str, DataFrame],
    versions: DataFrame,
    loads: int = DEFAULT_NUM_LOADS,
) -> DataFrame:
    """Merge the pending files of ``versions`` into the layout and return the stored result.

    The result has the layout's columns plus the row key and ``version_no``. If the layout is missing, or its definition
    or source table has changed, it is rebuilt first and all versions are reapplied. Layouts that share its change log
    are updated too.
    """
    initialize_layouts(store, [layout], tables)
    change_log = _get_change_log_name(store.current(), layout.name)
    apply_in_loads(
        store,
        _LOADS.format(change_log),
        versions,
        partial(merge_versions, layout),
        loads,
    )
    return store.read(layout.name)


def is_up_to_date(
    release: Release,
    layout: Layout,
    tables: Mapping[str, DataFrame],
    versions: DataFrame,
) -> bool:
    """Return whether the stored layout reflects the current source table and every file of ``versions``."""
    pending = find_pending_files(
        release, _LOADS.format(_get_change_log_name(release, layout.name)), versions
    )
    return (
        matches_build_marker(release, layout, layout_mark(layout, tables))
        and pending.isEmpty()
    )


def read_first_keys(release: Release, layout: Layout) -> DataFrame:
    """Return the stored ``first_key_per_file`` of an incrementally maintained layout, without scanning the layout."""
    return release.read(_FILES.format(layout.name))


def merge_versions(layout: Layout, draft: Draft, versions: DataFrame) -> None:
    """Apply one batch of inserts, updates and deletes to the layout and all layouts that share its change log.

    Idempotent: versions that were already applied are ignored.
    """
    change_log = _get_change_log_name(draft, layout.name)
    layouts = _get_layouts_for_change_log(draft, change_log)
    with unseen_rows(
        draft, _VERSIONS.format(change_log), versions, [VERSION]
    ) as new_versions:
        if not (count := new_versions.count()):
            return
        upserts = layout.source_rows(
            {layout.table: new_versions.filter(~F.col(DELETED))}
        )
        entries = upserts.select(
            *dict.fromkeys(
                name
                for target in layouts
                for name in _get_stored_columns(draft, target)
            ),
            DELETED,
        )
        # A version that produces no layout entry is treated as a delete.
        deletes = new_versions.select(
            *layout.row_key, VERSION, F.lit(True).alias(DELETED)
        )
        with replaced_rows(
            draft,
            _ROWS.format(change_log),
            union_all([entries, deletes]),
            layout.row_key,
        ) as moves:
            if not moves.isEmpty():
                run_concurrently(
                    draft.spark,
                    [
                        partial(_rewrite_files, draft, target, moves)
                        for target in layouts
                    ],
                )
    for target in layouts:
        marker = draft.marks[target.name]
        draft.marks[target.name] = marker | {
            VERSIONS_APPLIED_TABLE: marker[VERSIONS_APPLIED_TABLE] + count
        }


def _get_change_log_name(release: Release, name: str) -> str:
    return release.marks.get(name, {}).get(_CHANGE_LOG_KEY, name)


def _get_layouts_for_change_log(release: Release, change_log: str) -> list[Layout]:
    """Return the stored layouts that are maintained through the given change log."""
    names = [name for name in release.table_names() if _FILES.format(name) in release]
    marks = [
        release.marks.get(name, {})
        for name in names
        if _get_change_log_name(release, name) == change_log
    ]
    return [
        Layout.from_json(marker["definition"])
        for marker in marks
        if VERSIONS_APPLIED_TABLE in marker
    ]


def _start(
    draft: Draft, layouts: Sequence[Layout], rows: DataFrame, marks: Mapping[str, dict]
) -> None:
    """Write layouts that share source rows with a new change log, dropping old change logs that are now unused."""
    change_log = "-".join(layout.name for layout in layouts)
    previous_logs = {_get_change_log_name(draft, layout.name) for layout in layouts}
    draft.marks.update(
        {
            target.name: marks[target.name]
            | {_CHANGE_LOG_KEY: change_log, VERSIONS_APPLIED_TABLE: 0}
            for target in layouts
        }
    )
    for stale_log in [
        change_log,
        *[
            name
            for name in previous_logs
            if not _get_layouts_for_change_log(draft, name)
        ],
    ]:
        draft.drop(
            *[template.format(stale_log) for template in (_ROWS, _VERSIONS, _LOADS)]
        )

    def write_with_file_index(layout: Layout) -> None:
        columns = dict.fromkeys([*layout.entry_key, *layout.columns(rows)])
        entries = rows.select(*columns, F.lit(None).cast("long").alias(VERSION))
        write_layout(draft, layout, in_key_order(entries, layout.order()))
        files = first_key_per_file(draft.read(layout.name), layout.entry_key)
        draft.replace(_FILES.format(layout.name), files.hint("rebalance"))

    keys = rows.select(
        *dict.fromkeys(name for layout in layouts for name in layout.entry_key)
    )
    write_change_log = partial(
        start_versioned, draft, _ROWS.format(change_log), keys, layouts[0].row_key
    )
    run_concurrently(
        draft.spark,
        [
            write_change_log,
            *[partial(write_with_file_index, layout) for layout in layouts],
        ],
    )


def _rewrite_files(draft: Draft, layout: Layout, moves: DataFrame) -> None:
    """Rewrite the files that have inserted or deleted entries, and retain the rest unchanged.

    Adjacent affected files form a *run* and are sorted together. No new file spans two runs, so its key range never
    overlaps that of a retained file.
    """
    files = read_first_keys(draft, layout)
    is_file = F.col("path").isNotNull()
    moves = moves.select(*_get_stored_columns(draft, layout), SIGN)
    with_file_counts = with_preceding_aggregates(
        union_all([files, moves]),
        [],
        [*layout.order(), ~is_file],
        before=(F.sum, is_file.cast("int")),
    )
    # Entries that sort before every file are assigned to the first file.
    with_file_no = with_file_counts.withColumn(
        "file_no", F.greatest(zero_if_null("before") + is_file.cast("int"), F.lit(1))
    )
    file_status = with_file_no.groupBy("file_no").agg(
        F.max("path").alias("path"), F.bool_and(is_file).alias("is_kept")
    )
    file_runs = with_preceding_aggregates(
        file_status, [], ["file_no"], run=(F.sum, F.col("is_kept").cast("int"))
    )
    plan = materialize(file_runs.fillna(0, ["run"]))

    retained_files = files.join(plan.filter("is_kept"), "path", "left_semi")
    affected_files = plan.filter(~F.col("is_kept"))
    existing_rows = read_listed_files(
        affected_files.dropna(), draft.read_folders(layout.name).schema
    )
    existing_rows = existing_rows.select(
        "*", decode_metadata_path("_metadata.file_path")
    )
    unchanged_rows = join_aggregate(
        existing_rows, affected_files.select("path", "run"), ["path"]
    ).join(moves, layout.row_key, "left_anti")
    inserted_rows = with_file_no.filter(F.col(SIGN) > 0).join(
        affected_files.select("file_no", "run"), "file_no"
    )
    rows = union_all([unchanged_rows, inserted_rows]).select(
        *_get_stored_columns(draft, layout), "run"
    )

    write_layout(
        draft,
        layout,
        in_key_order(rows, [F.asc("run"), *layout.order()]),
        keep=retained_files,
        folder_by="run",
    )
    new_files = first_key_per_file(draft.read_folders(layout.name), layout.entry_key)
    draft.replace(
        _FILES.format(layout.name),
        retained_files.unionByName(new_files).hint("rebalance"),
    )


def _get_stored_columns(release: Release, layout: Layout) -> list[str]:
    return release.read_folders(layout.name).columns
