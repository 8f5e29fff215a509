"""Column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleettune.functions import ColumnOrName


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inlined in a lambda, it would be re-evaluated per element."""
    return F.transform(F.array(value), func)[0]


def utf8_bytes(text: ColumnOrName) -> Column:
    """Return the UTF-8 bytes of a string column. Nulls are treated as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")
