"""Incremental processing of a growing table in batches, called loads.

Progress is tracked per file rather than by timestamp, so late-arriving files and clock skew do not affect it.
"""

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettune.functions.numeric import MICROS_PER_SECOND, integer_divide
from fleettune.functions.times import timestamp_literal, seconds_between
from fleettune.sources.files import (
    list_input_files,
    decode_metadata_path,
    read_listed_files,
)
from fleettune.sources.scratch import Stage, staging
from fleettune.sources.store import Draft, Release, Store

DEFAULT_NUM_LOADS = 3


def apply_in_loads(
    store: Store,
    name: str,
    source_df: DataFrame,
    apply_load: Callable[[Draft, DataFrame], None],
    loads: int = DEFAULT_NUM_LOADS,
) -> None:
    """Process the new or modified files of a Parquet table, split into ``loads`` ranges of ``received_at``.

    The new files are first recorded in the stored table ``name`` as one *delivery*. Each load is then committed
    atomically with the progress marker ``name``, which counts finished loads, so an interrupted run resumes after the
    last one. Nothing is written if there are no new files. Files may contain duplicates of earlier rows, which
    ``apply_load`` must ignore.
    """
    if loads < 1:
        raise ValueError(f"loads must be at least 1, not {loads}")
    _apply_pending_loads(store, name, source_df, apply_load)
    with store.publish() as draft:
        pending_files = find_pending_files(draft, name, source_df)
        if name not in draft or not pending_files.isEmpty():
            draft.append(
                name,
                pending_files.withColumn("delivery", F.lit(draft.number)),
                order=["delivery"],
            )
            draft.marks[name] = {
                "delivery": draft.number,
                "loads": loads,
                "finished": 0,
            }
    _apply_pending_loads(store, name, source_df, apply_load)


def find_pending_files(release: Release, name: str, source_df: DataFrame) -> DataFrame:
    """Return the source files whose current version is not part of any completed delivery."""
    files = list_input_files(source_df)
    if name not in release:
        return files
    progress = release.marks[name]
    is_applied = (F.col("delivery") < progress["delivery"]) | F.lit(
        progress["finished"] == progress["loads"]
    )
    return files.join(release.read(name).filter(is_applied), files.columns, "left_anti")


def _apply_pending_loads(
    store: Store,
    name: str,
    source_df: DataFrame,
    apply_load: Callable[[Draft, DataFrame], None],
) -> None:
    release = store.current()
    progress = release.marks.get(name)
    if not progress or progress["finished"] == progress["loads"]:
        return
    delivery_df = read_listed_files(
        release.read(name).filter(F.col("delivery") == progress["delivery"]),
        source_df.schema,
    )
    with staging(store.spark) as stage:
        read_load = _make_load_reader(delivery_df, progress["loads"], stage)
        for load_number in range(progress["finished"], progress["loads"]):
            with store.publish() as draft:
                apply_load(draft, read_load(load_number))
                draft.marks[name] = progress | {"finished": load_number + 1}


def _make_load_reader(
    df: DataFrame, loads: int, stage: Stage
) -> Callable[[int], DataFrame]:
    """Return a function that reads a load by number, scanning only the files whose time range overlaps that load.

    Spark does not push down filters on ``timestamp_ntz``, so without this pruning every load would scan every file.
    """
    if loads == 1:
        return lambda _: df
    by_file = df.groupBy(F.col("_metadata.file_path").alias("uri"))
    file_ranges = stage(
        by_file.agg(
            F.min("received_at").alias("first"), F.max("received_at").alias("last")
        )
    )
    load_number_at = partial(
        _load_number, *file_ranges.agg(F.min("first"), F.max("last")).first(), loads
    )
    # Break ties with a hash so that rows with the same timestamp can also be split across loads.
    row_load_number = load_number_at(
        "received_at", F.pmod(F.hash(df.columns[0]), F.lit(loads))
    )

    def read_load(load_number: int) -> DataFrame:
        files = file_ranges.filter(
            F.lit(load_number).between(
                load_number_at("first", 0), load_number_at("last", loads - 1)
            )
        )
        return read_listed_files(
            files.select(decode_metadata_path("uri")), df.schema
        ).filter(row_load_number == load_number)

    return read_load


def _load_number(
    first: datetime | None,
    last: datetime | None,
    loads: int,
    time: str,
    tie: Column | int,
) -> Column:
    """Return the zero-based load number, non-decreasing in ``(time, tie)``. ``tie`` must be less than ``loads``."""
    if first is None:
        return F.lit(0)
    elapsed_micros = seconds_between(timestamp_literal(first), time) * MICROS_PER_SECOND
    return integer_divide(
        elapsed_micros * loads + tie, (last - first) // timedelta(microseconds=1) + 1
    )
