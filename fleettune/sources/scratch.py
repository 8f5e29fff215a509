"""Scratch storage that is shared by all executors and survives executor loss."""

import atexit
import itertools
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fleettune.session import is_local_mode
from fleettune.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Stage = Callable[[DataFrame], DataFrame]

_setup_lock = threading.Lock()


def get_scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A single-machine session without the setting gets a temporary folder, removed when Python exits. On a
    cluster such a folder would differ from machine to machine, so there the setting is required.
    """
    sc = spark.sparkContext
    with _setup_lock:
        root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if not root:
            root = _get_local_root(spark)
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(
    spark: SparkSession, prefix: str, parent: str | None = None
) -> str:
    """Return a unique directory path under ``parent``, which defaults to the scratch root."""
    return f"{parent or get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to scratch storage, freezing its contents and truncating its lineage."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def staging(spark: SparkSession, **write_options) -> Iterator[Stage]:
    """Yield a function that stages a DataFrame as a temporary Parquet table. The tables are deleted on exit.

    Unlike ``materialize``, this gives readers pruning and accurate size statistics for join planning, and a
    long-running job does not accumulate scratch files.
    """
    with Folder(spark, get_scratch_root(spark)).temporary_subfolder() as staging_dir:
        table_ids = itertools.count()

        def stage(rows: DataFrame) -> DataFrame:
            rows.write.options(**write_options).parquet(
                path := f"{staging_dir}/{next(table_ids)}"
            )
            return spark.read.schema(rows.schema).parquet(path)

        yield stage


@contextmanager
def staged(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Stage a single DataFrame as a temporary Parquet table that is deleted on exit."""
    with staging(spark) as stage:
        yield stage(rows)


def _get_local_root(spark: SparkSession) -> str:
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    root = tempfile.mkdtemp(prefix="fleettune-")
    atexit.register(shutil.rmtree, root, ignore_errors=True)
    return root
