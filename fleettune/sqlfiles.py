"""Reference SQL implementations of the queries.

A query may have a file ``sql/<query name>.sql`` next to its module, written for DuckDB against views named after
the input tables. It is an independent, naive implementation, and the tests compare the two results.

In a SQL file, ``{{package/name}}`` includes the contents of ``package/sql/name.sql``, and
``{{package/name | a | b}}`` also substitutes the arguments for ``$1`` and ``$2``.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)/(\w+)(.*?)\}\}")


def load_equivalent_sql(query: Callable) -> str | None:
    """Return the query's rendered reference SQL, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return _render_sql_template(path) if path.exists() else None


def _render_sql_template(path: Path, *arguments: str) -> str:
    sql = path.read_text(encoding="utf-8").strip()
    for position, argument in enumerate(arguments, start=1):
        sql = sql.replace(f"${position}", argument.strip())
    return _INCLUDE_PATTERN.sub(_included_text, sql)


def _included_text(include: re.Match) -> str:
    package, name, arguments = include.groups()
    return _render_sql_template(
        _PACKAGE_DIR / package / "sql" / f"{name}.sql", *arguments.split("|")[1:]
    )
