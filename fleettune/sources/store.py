"""A job's output directory: named Parquet tables that are committed atomically.

Plain Parquet has no transactions, so nothing is ever overwritten. Every write goes to a new directory, and a
numbered release manifest then lists the directories that make up each table::

    <root>/<table>/<release no>-<random>/part-*.parquet
    <root>/_releases/<release no>.json

Readers use the latest manifest. They see the previous snapshot until the new one is complete, and a job that fails
midway publishes nothing. A release also stores progress markers (``marks``), such as the last load applied, so data
and progress are committed together. Spark reads and writes all the data; this module only tracks the directories.
Individual files carried over from an earlier version of a table are listed in a separate Parquet table, never in the
manifest.

Only one application may write to a store at a time. This module never deletes data: directories that no retained
release references are left to the storage retention policy.
"""

import json
import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from fleettune.concurrency import run_concurrently
from fleettune.operators.joins import null_safe_semi_join
from fleettune.operators.ranking import first_per_group
from fleettune.sources.files import Folder, read_listed_files
from fleettune.sources.scratch import new_scratch_path

# Tombstone column for upserts: true deletes the row with that key.
REMOVED = "_removed"
# Number of directories merged per compaction of a table that grows by appends or upserts.
FAN_IN = 8

_WRITE_NO = "_write_no"


@dataclass
class _TableState:
    schema: dict
    paths: list[str]
    key: list[str] = field(default_factory=list)
    # Directory of the Parquet table that lists the carried-over files.
    listing: str | None = None
    # Number of appends or upserts since the table's first directory was written.
    additions: int = 0


class Release:
    """A point-in-time snapshot of a store's tables and progress markers."""

    def __init__(self, spark: SparkSession, root: str, number: int, content: Mapping):
        self.spark = spark
        self.number = number
        self.marks: dict = dict(content["marks"])
        self._root = root
        self._tables = {
            name: _TableState(**table) for name, table in content["tables"].items()
        }

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def table_names(self) -> list[str]:
        """Return the sorted names of all tables."""
        return sorted(self._tables)

    def paths(self, name: str) -> list[str]:
        """Return a table's data directories, excluding carried-over files."""
        return [
            path if _is_absolute(path) else f"{self._root}/{path}"
            for path in self._tables[name].paths
        ]

    def paths_in_use(self, name: str) -> Iterator[str]:
        """Yield every path needed to read a table: its directories, its carried-over files and their listing."""
        yield from self.paths(name)
        if listing := self._tables[name].listing:
            yield f"{self._root}/{listing}"
            yield from (path for (path,) in self._carried(name).toLocalIterator())

    def read(
        self,
        name: str,
        matching: DataFrame | None = None,
        lasting: Column | None = None,
    ) -> DataFrame:
        """Read a table, optionally semi-joined to ``matching`` on all of that DataFrame's columns.

        For an upserted table, ``matching`` must contain only key columns. Like filters on key columns, it is
        applied before row versions are deduplicated, so a lookup does not shuffle the whole table.
        ``lasting`` is also applied before deduplication. It may reference any column but must be monotonic:
        once true for a row, it stays true for all later versions.
        """
        table = self._tables[name]
        rows = self.read_folders(name)
        if table.listing:
            directories = self.spark.range(1, numPartitions=1).select(
                F.explode(F.lit(self.paths(name)))
            )
            rows = read_listed_files(
                self._carried(name).union(directories), rows.schema
            )
        if lasting is not None:
            rows = rows.filter(lasting)
        if matching is not None:
            rows = null_safe_semi_join(rows, matching)
        if not table.key:
            return rows
        if len(table.paths) > 1:
            rows = first_per_group(rows, table.key, [F.desc(_WRITE_NO)])
        return rows.filter(~F.col(REMOVED)).drop(_WRITE_NO, REMOVED)

    def read_folders(self, name: str) -> DataFrame:
        """Read the raw rows in a table's directories, excluding carried-over files."""
        return read_files(
            self.spark, self.paths(name), StructType.fromJson(self._tables[name].schema)
        )

    def _carried(self, name: str) -> DataFrame:
        return self.spark.read.schema("path string").parquet(
            f"{self._root}/{self._tables[name].listing}"
        )


class Draft(Release):
    """An uncommitted release. It reads its own writes, which are invisible to other readers."""

    def replace(
        self,
        name: str,
        rows: DataFrame,
        keep: DataFrame | None = None,
        folder_by: str | None = None,
        **options,
    ) -> None:
        """Replace a table's contents with ``rows`` plus the files in the ``path`` column of ``keep``.

        The kept files are carried over without copying. The output is partitioned by the column ``folder_by``,
        which is excluded from the table schema. ``options`` are passed to the Parquet writer.
        """
        schema = (rows.drop(folder_by) if folder_by else rows).schema
        self.link(
            name, [self._write(name, rows, partitionBy=folder_by, **options)], schema
        )
        if keep is not None:
            self._tables[name].listing = self._write(
                f"{name}/carried", keep.select("path")
            )

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace several tables, writing them concurrently."""
        run_concurrently(
            self.spark,
            [partial(self.replace, name, rows) for name, rows in tables.items()],
        )

    def adopt(self, name: str, path: str) -> None:
        """Register an external Parquet table as the table's contents, without copying it."""
        schema = (
            self.spark.read.option("recursiveFileLookup", True).parquet(path).schema
        )
        if self.spark.read.parquet(path).columns != schema.names:
            raise ValueError(
                f"{path} keeps columns in folder names; adopt each partition's folder as a table"
            )
        self.link(name, [Folder(self.spark, path).uri], schema)

    def link(
        self,
        name: str,
        paths: Sequence[str],
        schema: StructType,
        key: Sequence[str] = (),
    ) -> None:
        """Point a table at existing files or directories. All its columns must be stored in the files themselves."""
        # Keep paths inside the store relative so that the store can be relocated.
        relative_paths = [path.removeprefix(f"{self._root}/") for path in paths]
        self._tables[name] = _TableState(schema.jsonValue(), relative_paths, list(key))

    def drop(self, *names: str) -> None:
        """Drop any tables and progress markers with these names. No files are deleted."""
        for name in names:
            self._tables.pop(name, None)
            self.marks.pop(name, None)

    def append(self, name: str, rows: DataFrame, order: Sequence[str] = ()) -> None:
        """Append rows to a table, creating it if needed. Files are sorted by ``order`` to enable data skipping."""
        self._check_columns(name, rows, key=[])
        self._grow(
            name,
            self._write(name, _sort_within_partitions(rows, order)),
            rows.schema,
            order,
        )

    def append_by(
        self,
        routing_column: str,
        rows: DataFrame,
        tables: Mapping[str, Sequence[str]],
        index: str,
    ) -> None:
        """Append each row to the table named in its ``routing_column`` and to the table ``index``, in a single write.

        ``tables`` maps every table, including the index, to its columns. Files are sorted by the index's columns.
        """
        output_path = self._write(
            index,
            rows.sortWithinPartitions(routing_column, *tables[index]),
            partitionBy=routing_column,
        )
        root = Folder(self.spark, self._root)
        partition_paths = {
            name: path
            for name in tables
            if root.has(path := f"{output_path}/{routing_column}={name}")
        }
        for name, columns in tables.items():
            self._check_columns(name, table_df := rows.select(*columns), key=[])
            if name == index and partition_paths:
                self._grow(name, output_path, table_df.schema, order=columns)
            elif name in partition_paths:
                self._grow(name, partition_paths[name], table_df.schema, order=())
            elif name not in self:
                self.link(name, [], table_df.schema)

    def upsert(self, name: str, changes: DataFrame, key: Sequence[str]) -> None:
        """Insert, update or delete rows by key, using null-safe equality. Keys must be unique in ``changes``.

        Only the changes are written, sorted by key within each file to enable data skipping.
        """
        write_no = (
            self._tables[name].additions + 1
            if name in self and self._tables[name].paths
            else 0
        )
        is_removed = F.col(REMOVED) if REMOVED in changes.columns else F.lit(False)
        rows = changes.withColumns({REMOVED: is_removed, _WRITE_NO: F.lit(write_no)})
        self._check_columns(name, rows, list(key))
        self._grow(
            name,
            self._write(name, _sort_within_partitions(rows, key)),
            rows.schema,
            order=key,
            key=key,
        )

    def content(self) -> dict:
        """Return the contents of the release manifest."""
        return {
            "tables": {name: asdict(table) for name, table in self._tables.items()},
            "marks": self.marks,
        }

    def _grow(
        self,
        name: str,
        path: str,
        schema: StructType,
        order: Sequence[str],
        key: Sequence[str] = (),
    ) -> None:
        """Add a directory to a table, compacting small directories as they accumulate.

        Directories after the first use tiered compaction: every ``FAN_IN`` in one tier merge into one in the next.
        Both the directory count and the write amplification are logarithmic in the number of additions.
        """
        if name not in self or not self._tables[name].paths:
            self.link(name, [path], schema, key)
            return
        table = self._tables[name]
        table.paths, table.additions = [*table.paths, path], table.additions + 1
        tier_additions = table.additions
        while tier_additions % FAN_IN == 0:
            rows = read_files(self.spark, self.paths(name)[-FAN_IN:], schema)
            # Keep tombstones, since they may mask a row in an older directory.
            rows = first_per_group(rows, key, [F.desc(_WRITE_NO)]) if key else rows
            repartitioned = (
                rows.repartitionByRange(*map(F.asc_nulls_last, order))
                if order
                else rows.hint("rebalance")
            )
            table.paths = [
                *table.paths[:-FAN_IN],
                self._write(name, _sort_within_partitions(repartitioned, order)),
            ]
            tier_additions //= FAN_IN

    def _check_columns(self, name: str, rows: DataFrame, key: list[str]) -> None:
        if name not in self:
            return
        table = self._tables[name]
        stored_dtypes = {
            column.name: column.dataType.simpleString()
            for column in StructType.fromJson(table.schema)
        }
        if (stored_dtypes, table.key) != (dict(rows.dtypes), key):
            raise ValueError(
                f"{name} holds {stored_dtypes} with key {table.key}, not {rows.dtypes} with key {key}"
            )

    def _write(self, name: str, rows: DataFrame, **options) -> str:
        path = f"{name}/{self.number:06d}-{uuid.uuid4().hex[:12]}"
        rows.write.save(f"{self._root}/{path}", format="parquet", **options)
        return path


class Store:
    """A versioned output directory. ``root`` defaults to a new directory in shared scratch storage."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = Folder(spark, str(root or new_scratch_path(spark, "output"))).uri
        self._releases = Folder(spark, f"{self.root}/_releases")
        self._publishing = threading.Lock()
        self._last_seen = 0

    def current(self) -> Release:
        """Return the latest release, or an empty release numbered 0 if none has been published."""
        return Release(self.spark, self.root, *self._newest())

    def read(self, name: str) -> DataFrame:
        """Read a table as of the latest release."""
        return self.current().read(name)

    def declare(self, name: str, schema: StructType, key: Sequence[str]) -> None:
        """Create an empty table for upserts by ``key`` if it does not exist. No data files are written."""
        with self.publish() as draft:
            if name not in draft:
                metadata_fields = [
                    StructField(REMOVED, BooleanType()),
                    StructField(_WRITE_NO, IntegerType()),
                ]
                draft.link(name, [], StructType([*schema, *metadata_fields]), key)

    @contextmanager
    def publish(self) -> Iterator[Draft]:
        """Yield a draft of the next release, and commit it if the block exits without an error.

        Threads may write drafts concurrently, provided that they modify different tables and progress markers.
        """
        number, base = self._newest()
        draft = Draft(self.spark, self.root, number + 1, base)
        yield draft
        if draft.content() != base:
            with self._publishing:
                number, latest = self._newest()
                self._releases.create(
                    _release_file_name(number + 1),
                    json.dumps(_three_way_merge(base, draft.content(), latest)),
                )

    def _newest(self) -> tuple[int, dict]:
        """Return the latest release number and manifest.

        Release numbers are contiguous, which allows an exponential search from the last one seen.
        """
        number, step = self._last_seen, 1
        while step:
            if self._releases.has(_release_file_name(number + step)):
                number, step = number + step, 2 * step
            else:
                step //= 2
        self._last_seen = number
        return number, (
            json.loads(self._releases.read(_release_file_name(number)))
            if number
            else {"tables": {}, "marks": {}}
        )


def read_files(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Recursively read the Parquet files at ``paths``, without partition discovery."""
    if not paths:
        return (
            spark.range(1)
            .limit(0)
            .select(
                [
                    F.lit(None).cast(column.dataType).alias(column.name)
                    for column in schema
                ]
            )
        )
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)


def _three_way_merge(base: Mapping, draft: Mapping, latest: Mapping) -> dict:
    """Apply the changes between ``base`` and ``draft`` to the ``latest`` manifest, raising on a write conflict."""
    merged = {}
    for section, entries in draft.items():
        changed = [
            name
            for name in base[section] | entries
            if entries.get(name) != base[section].get(name)
        ]
        if conflicts := [
            name
            for name in changed
            if latest[section].get(name) != base[section].get(name)
        ]:
            raise RuntimeError(
                f"Another writer changed {conflicts} meanwhile; nothing was published"
            )
        unchanged = {
            name: entry
            for name, entry in latest[section].items()
            if name not in changed
        }
        merged[section] = unchanged | {
            name: entries[name] for name in changed if name in entries
        }
    return merged


def _sort_within_partitions(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    return rows.sortWithinPartitions(*map(F.asc_nulls_last, order)) if order else rows


def _release_file_name(number: int) -> str:
    return f"{number:012d}.json"


def _is_absolute(path: str) -> bool:
    return path.startswith("/") or ":/" in path
