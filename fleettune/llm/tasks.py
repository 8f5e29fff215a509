"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded batches."""

import hashlib
import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleettune.llm.arrays import differs_from_previous, lengths_to_offsets
from fleettune.sources.files import Folder
from fleettune.sources.scratch import new_scratch_path

# Intermediate arrays are many times larger than the input text, so batches are processed in slices of about this size.
SLICE_BYTES = 1024 * 1024
# Added to each row's size so that slices of empty texts are also bounded.
_ROW_OVERHEAD_BYTES = 64
# Spark and the worker each hold several copies of a batch, so batches are capped at about the largest slice size.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * SLICE_BYTES

Batches = Iterable[pa.RecordBatch]
# The columns of one output batch in schema order, as lists, NumPy arrays or Arrow arrays.
Columns = Sequence

_PACKAGE_DIR = Path(__file__).parents[1]
_distributed_files: WeakKeyDictionary = WeakKeyDictionary()
_distribution_lock = threading.Lock()


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], ddl: str
) -> DataFrame:
    """Apply ``func`` to each partition's batches and cast the columns it yields to the schema ``ddl``."""
    prepare_workers(df.sparkSession)
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches):
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        # Python workers are reused, and Arrow's memory pool would otherwise retain this task's allocations.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    spark: SparkSession, texts: Column, func: Callable[[pa.Array], pa.Array], ddl: str
) -> Column:
    """Apply ``func`` to ``texts`` as an Arrow UDF and return a column of type ``ddl``."""
    prepare_workers(spark)

    def apply_in_slices(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(part["text"])
                for part in rebatch_by_size([pa.record_batch({"text": batch})], "text")
            ]
        )

    return F.arrow_udf(apply_in_slices, ddl)(texts)


def rebatch_by_size(
    batches: Batches,
    column: str,
    target_bytes: int = SLICE_BYTES,
    group: str | None = None,
) -> Iterator[pa.RecordBatch]:
    """Rebatch the rows so that each output batch holds about ``target_bytes`` bytes of ``column``.

    If ``column`` is an integer column, its values are used as the row sizes. Rows are never split, and consecutive rows
    with the same value in the ``group`` column stay in the same batch.
    """
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        sizes = (
            buffer[column]
            if pa.types.is_integer(buffer[column].type)
            else pc.binary_length(buffer[column])
        )
        row_offsets = lengths_to_offsets(
            sizes.fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
        )
        boundaries = (
            differs_from_previous(buffer[group].to_numpy()).nonzero()[0]
            if group
            else np.arange(len(buffer))
        )
        start = 0
        boundary_offsets = row_offsets[boundaries]
        while (
            index := np.searchsorted(
                boundary_offsets, row_offsets[start] + target_bytes
            )
        ) < len(boundaries):
            yield buffer[start : boundaries[index]]
            start = boundaries[index]
        buffer = buffer[start:]
    if buffer is not None and len(buffer):
        yield buffer


def distribute_file(spark: SparkSession, suffix: str, content: bytes) -> str:
    """Distribute a file to every node, once per application, and return its name for ``SparkFiles.get``."""
    name = f"{hashlib.sha256(content).hexdigest()[:16]}-{suffix}"
    _distribute_once(spark, name, lambda: content, spark.sparkContext.addFile)
    return name


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and cap the Arrow batch size unless the session already sets it.

    If the package runs from an archive, that archive was submitted with the job and is not shipped again.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    if _PACKAGE_DIR.is_dir():
        _distribute_once(
            spark,
            f"{_PACKAGE_DIR.name}-modules.zip",
            _zip_package,
            spark.sparkContext.addPyFile,
        )


def _distribute_once(
    spark: SparkSession,
    name: str,
    get_content: Callable[[], bytes],
    add_file: Callable[[str], None],
) -> None:
    """Add a file once per SparkContext, staged in shared scratch storage so executors that start later can fetch it."""
    with _distribution_lock:
        distributed_names = _distributed_files.setdefault(spark.sparkContext, set())
        if name not in distributed_names:
            folder = Folder(spark, new_scratch_path(spark, "supplies"))
            folder.create(name, get_content())
            add_file(f"{folder.uri}/{name}")
            distributed_names.add(name)


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
    return buffer.getvalue()
