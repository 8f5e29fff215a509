"""Column expressions for the rounding, null handling and time conventions shared by all reports."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName | int) -> Column:
    """Convert a column name or integer literal to a Column; a Column is returned unchanged."""
    return F.col(value) if isinstance(value, str) else F.lit(value)


def as_list(names: str | Sequence[str]) -> list[str]:
    """Normalize one or more names to a list, without splitting a single string into characters."""
    return [names] if isinstance(names, str) else list(names)
