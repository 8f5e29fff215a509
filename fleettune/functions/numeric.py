"""Exact arithmetic on counters and monetary amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleettune.functions import ColumnOrName, as_column

BYTES_PER_MB = 1024 * 1024
MICROS_PER_MILLI = 1_000
MICROS_PER_SECOND = 1_000_000


def widen_to_decimal(counter: ColumnOrName) -> Column:
    """Cast a 64-bit counter to decimal so that addition and multiplication cannot overflow."""
    return as_column(counter).cast("decimal(20,0)")


def decimal_sum(counter: ColumnOrName) -> Column:
    """Sum a counter exactly as a decimal, for intermediate totals in a mean or ratio that may overflow 64 bits."""
    return F.sum(as_column(counter).cast("decimal(38,0)"))


def zero_if_null(value: ColumnOrName) -> Column:
    """Coalesce null to 0."""
    return F.coalesce(value, F.lit(0))


def false_if_null(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return F.coalesce(condition, F.lit(False))


def one_if_zero(count: ColumnOrName) -> Column:
    """Replace a zero divisor with 1, so a mean over zero executions or waits equals the total. Nulls are preserved."""
    count = as_column(count)
    return F.when(count == 0, 1).otherwise(count)


def integer_divide(dividend: ColumnOrName, divisor: ColumnOrName | int) -> Column:
    """Divide integers, truncating toward zero. Exact for all 64-bit values."""
    return F.call_function("div", as_column(dividend), as_column(divisor))


def rounded_ratio(
    dividend: ColumnOrName, divisor: ColumnOrName | int, places: int = 2
) -> Column:
    """Return ``dividend / divisor`` rounded half away from zero, as ``decimal(38, places)``; null for a 0 divisor.

    The divisor must be an integer. Both double and decimal division already round the quotient, which can
    turn 0.124999... into a false tie. Subtracting the remainder first truncates the quotient to ``places + 1``
    decimal places, which avoids double rounding.
    """
    if not 0 <= places <= 5:
        raise ValueError(f"places must be from 0 to 5, not {places}")
    dividend = as_column(dividend).cast("decimal(38,6)")
    divisor = as_column(divisor).cast("decimal(31,0)")
    remainder = F.try_mod(dividend, divisor * F.lit(Decimal(1).scaleb(-places - 1)))
    return F.round(F.try_divide(dividend - remainder, divisor), places).cast(
        f"decimal(38,{places})"
    )


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to 2 decimal places; null if ``total`` is 0."""
    return rounded_ratio(as_column(part).cast("decimal(30,0)") * 100, total)


def bytes_to_mb(size_bytes: ColumnOrName) -> Column:
    """Convert bytes to megabytes, rounded to 2 decimal places."""
    return rounded_ratio(size_bytes, BYTES_PER_MB)


def sum_money(amount: ColumnOrName) -> Column:
    """Return the exact sum of a monetary column; null if it has no non-null values."""
    return F.sum(amount).cast("decimal(38,2)")
