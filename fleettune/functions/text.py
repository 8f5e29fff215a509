"""String expressions for names, case conversion and human-readable sizes."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleettune.functions import ColumnOrName, as_column

# Human-readable size units; each is 1024 times the previous one, starting from bytes.
SIZE_UNITS = ("kB", "MB", "GB", "TB", "PB")
# Switch to the next unit when the displayed value would reach this threshold.
SIZE_UNIT_LIMIT = 10 * 1024


def full_name(
    first: ColumnOrName = "first_name",
    last: ColumnOrName = "last_name",
    null_as_empty: bool = True,
) -> Column:
    """Concatenate first and last name with a single space, without trimming.

    SQL dialects differ on null handling: a null part is treated as empty by default, and otherwise the result is null.
    """
    parts = (first, F.lit(" "), last)
    return F.concat_ws("", *parts) if null_as_empty else F.concat(*parts)


def unicode_upper(text: ColumnOrName) -> Column:
    """Convert to uppercase using Unicode case mapping. Plain ``upper`` depends on the JVM's locale."""
    return F.upper(F.collate(text, "UNICODE")).cast("string")


def unicode_lower(text: ColumnOrName) -> Column:
    """Convert to lowercase using Unicode case mapping, independent of locale."""
    return F.lower(F.collate(text, "UNICODE")).cast("string")


def ascii_upper(text: ColumnOrName) -> Column:
    """Uppercase ASCII letters only, as SQL does for keywords and unquoted identifiers."""
    translated = F.translate(text, string.ascii_lowercase, string.ascii_uppercase)
    # Fast path: for ASCII-only text, upper() gives the same result and is many times faster.
    return F.when(F.length(text) == F.octet_length(text), F.upper(text)).otherwise(
        translated
    )


def format_size(size_bytes: ColumnOrName) -> Column:
    """Format a byte count as a string such as ``'10239 bytes'``, ``'10 kB'`` or ``'57 GB'``, rounded half up."""
    size_bytes = as_column(size_bytes)
    formatted = F.when(
        size_bytes < SIZE_UNIT_LIMIT,
        F.concat(size_bytes.cast("string"), F.lit(" bytes")),
    )
    for power, unit in enumerate(SIZE_UNITS, start=1):
        half_units = F.shiftright(size_bytes, 10 * power - 1)
        rounded_size = F.shiftright(half_units + 1, 1)
        fits_unit = (
            F.lit(True) if unit == SIZE_UNITS[-1] else rounded_size < SIZE_UNIT_LIMIT
        )
        formatted = formatted.when(
            fits_unit, F.concat(rounded_size.cast("string"), F.lit(f" {unit}"))
        )
    return formatted
