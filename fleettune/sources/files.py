"""Helpers for control files, temporary folders and data file listings on any file system Spark is configured for."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleettune.functions import ColumnOrName
from fleettune.functions.numeric import decimal_sum


class Folder:
    """A folder accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._path).toString()

    def has(self, name: str) -> bool:
        """Return whether this folder contains a file or subfolder with the given name."""
        return self._fs.exists(self._new_path(self._path, name))

    def read(self, name: str) -> str:
        """Read a file as text."""
        stream = self._fs.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, content: str | bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        target_path = self._new_path(self._path, name)
        temp_path = self._new_path(self._path, f".pending-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(
                f"{target_path.toString()} was created by another writer"
            )

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a temporary subfolder, yield its path and delete it on exit."""
        temp_dir = self._new_path(self._path, f"temporary-{uuid.uuid4().hex}")
        self._fs.mkdirs(temp_dir)
        try:
            yield temp_dir.toString()
        finally:
            self._fs.delete(temp_dir, True)


def list_input_files(df: DataFrame) -> DataFrame:
    """List the ``path``, ``length`` and ``modified_at`` of a DataFrame's input files without opening them.

    Spark already holds a scan's file paths on the driver. Here and in ``read_listed_files`` they are passed between
    scans without leaving the JVM.
    """
    spark = df.sparkSession
    input_files = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    uris = spark._jsparkSession.createDataset(input_files, _string_encoder(spark))
    files = _load_files(
        spark.read.format("binaryFile"),
        DataFrame(uris.toDF(), spark).select(decode_metadata_path("value")),
    )
    return files.select(
        "path", "length", F.col("modificationTime").alias("modified_at")
    )


def read_listed_files(files: DataFrame, schema: StructType) -> DataFrame:
    """Read the Parquet files at or under each ``path`` in a file listing. No other files are opened."""
    return _load_files(files.sparkSession.read.format("parquet").schema(schema), files)


def decode_metadata_path(uri: ColumnOrName) -> Column:
    """Decode a URI-encoded ``_metadata`` path to match the paths in a file listing."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))).alias("path")


def compute_fingerprint(table: DataFrame) -> str:
    """Return a fingerprint for change detection, based on the table's file metadata, or its rows if it has no files."""

    def count_and_checksum(df: DataFrame) -> tuple:
        return df.agg(
            F.count("*"), decimal_sum(F.xxhash64(F.to_json(F.struct("*"))))
        ).first()

    file_count, checksum = count_and_checksum(
        list_input_files(table).withColumn("modified_at", F.unix_micros("modified_at"))
    )
    return (
        f"{file_count} files, {checksum}"
        if file_count
        else "{} rows, {}".format(*count_and_checksum(table))
    )


def _load_files(reader: DataFrameReader, files: DataFrame) -> DataFrame:
    paths = getattr(files.select("path")._jdf, "as")(
        _string_encoder(files.sparkSession)
    ).collect()
    return DataFrame(
        reader.option("recursiveFileLookup", True)._jreader.load(paths),
        files.sparkSession,
    )


def _string_encoder(spark: SparkSession):
    return spark._jvm.org.apache.spark.sql.Encoders.STRING()
