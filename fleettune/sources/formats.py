"""CSV, JSON Lines and Parquet exports that round-trip values losslessly."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Spark's default pattern drops microseconds.
_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"
# A doubled quote is the only escape sequence, so backslashes and NULs are literal. An explicit line separator stops
# the reader from normalizing line breaks inside values.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "timestampNTZFormat": _TIME_PATTERN,
}
_JSON_OPTIONS = {"timestampNTZFormat": _TIME_PATTERN}

_WRITE_OPTIONS = {
    "csv": {
        **_CSV_OPTIONS,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": _JSON_OPTIONS,
    "parquet": {},
}
_READ_OPTIONS = {
    # An unquoted empty field is null and a quoted one is the empty string. The reader only distinguishes them
    # when nullValue is non-empty, so use a random sentinel that no file contains.
    "csv": {
        **_CSV_OPTIONS,
        "multiLine": True,
        "enforceSchema": False,
        "nullValue": uuid.uuid4().hex,
        "mode": "FAILFAST",
    },
    "json": {**_JSON_OPTIONS, "mode": "FAILFAST"},
    "parquet": {},
}

FORMATS = tuple(_WRITE_OPTIONS)


def write_export(rows: DataFrame, path: str, file_format: str) -> None:
    """Write the rows to a new folder. CSV does not support nested columns."""
    _check_format(file_format)
    rows.write.save(path, format=file_format, **_WRITE_OPTIONS[file_format])


def read_export(
    spark: SparkSession, path: str, file_format: str, schema: StructType | str
) -> DataFrame:
    """Read export files with an explicit schema, failing on any record or header that does not match it."""
    _check_format(file_format)
    return spark.read.load(
        path, format=file_format, schema=schema, **_READ_OPTIONS[file_format]
    )


def _check_format(file_format: str) -> None:
    if file_format not in FORMATS:
        raise ValueError(
            f"Unknown export format {file_format!r}; choose from {FORMATS}"
        )
