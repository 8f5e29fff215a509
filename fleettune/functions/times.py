"""Time zone-independent timestamp arithmetic.

``date_trunc``, ``timestamp_diff`` and Python datetime literals all depend on the session time zone
and give incorrect results around DST transitions. These expressions use ``timestamp_ntz`` throughout.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleettune.functions import ColumnOrName, as_column
from fleettune.functions.numeric import rounded_ratio

SECONDS_PER_DAY = 24 * 60 * 60

TimestampLike = datetime | str

# Default as_of for reports. Fixed so that results never depend on the system clock.
REPORTING_TIME = datetime(2025, 4, 1)


def timestamp_literal(value: TimestampLike) -> Column:
    """Build a ``timestamp_ntz`` literal from a naive datetime or an ISO string."""
    return F.lit(str(value)).cast("timestamp_ntz")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end`` at microsecond precision; negative if ``end`` is earlier."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)")


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return the exact number of seconds since the Unix epoch."""
    return seconds_between(timestamp_literal("1970-01-01"), timestamp)


def floor_epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return epoch seconds, rounded down. Unlike the timestamp, this value supports Parquet predicate pushdown."""
    return F.floor(epoch_seconds(timestamp)).cast("long")


def days_since(timestamp: ColumnOrName, as_of: TimestampLike) -> Column:
    """Return the time elapsed until ``as_of``, rounded to the nearest 24-hour day (36 hours rounds to 2)."""
    return rounded_ratio(
        seconds_between(timestamp, timestamp_literal(as_of)), SECONDS_PER_DAY, places=0
    ).cast("long")


def truncate_to_minute(timestamp: ColumnOrName) -> Column:
    """Truncate the timestamp to the start of the minute."""
    zero = F.lit(0)
    return as_column(timestamp) - F.make_dt_interval(
        zero, zero, zero, F.extract(F.lit("SECOND"), timestamp)
    )


def truncate_to_week(timestamp: ColumnOrName) -> Column:
    """Return the date of the Monday on or before the timestamp."""
    return F.trunc(as_column(timestamp).cast("date"), "week")
