"""Read and write latency per data file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettune.functions.numeric import one_if_zero, rounded_ratio, widen_to_decimal
from fleettune.sources.schemas import CAPTURE_KEY

MILLIS_PER_CENTISECOND = 10

_FILE_KEY = [*CAPTURE_KEY, "file_no"]


def file_io_latency(file_stats_df: DataFrame, data_files_df: DataFrame) -> DataFrame:
    """Return I/O counts and average latencies per file, sorted by descending total read time within each capture.

    The source reports centiseconds, which are easily mistaken for milliseconds, so averages are given in both units.
    """
    read_divisor = one_if_zero("phyrds")
    write_divisor = one_if_zero("phywrts")
    joined_df = file_stats_df.join(data_files_df.select(*_FILE_KEY, "name"), _FILE_KEY)
    return joined_df.orderBy(
        *CAPTURE_KEY, F.desc_nulls_first("readtim"), "export_id", "name"
    ).select(
        *_FILE_KEY,
        "name",
        "phyrds",
        "phywrts",
        "readtim",
        "writetim",
        rounded_ratio("readtim", read_divisor).alias("avg_read_cs"),
        rounded_ratio("writetim", write_divisor).alias("avg_write_cs"),
        rounded_ratio(
            widen_to_decimal("readtim") * MILLIS_PER_CENTISECOND, read_divisor
        ).alias("avg_read_ms"),
        rounded_ratio(
            widen_to_decimal("writetim") * MILLIS_PER_CENTISECOND, write_divisor
        ).alias("avg_write_ms"),
    )
