"""DuckDB reference SQL that the tests use to verify query results.

A query's SQL is stored in ``<function name>.sql`` next to its module. Within a statement,
``$name`` expands to the shared fragment ``sql/<name>.sql``, and ``$name(x)`` expands to that
fragment with ``x`` substituted for ``$input``.
"""

import inspect
import itertools
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "sql"


def get_sql_path(query: Callable) -> Path:
    """Return the path of a query function's SQL file, which may not exist."""
    return Path(inspect.getfile(inspect.unwrap(query))).with_name(
        f"{query.__name__}.sql"
    )


def equivalent_sql(query: Callable) -> str:
    """Return a query function's expanded SQL, which reads views named after the dataset tables."""
    return expand_sql_fragments(get_sql_path(query).read_text(encoding="utf-8"))


def expand_sql_fragments(sql: str) -> str:
    """Replace each ``$name`` placeholder with its shared SQL fragment."""
    while placeholder := re.search(r"\$([a-z_]+)", sql):
        argument = _extract_leading_parens(sql[placeholder.end() :])
        fragment = (_SHARED_SQL_DIR / f"{placeholder[1]}.sql").read_text(
            encoding="utf-8"
        )
        rest = sql[placeholder.end() + len(argument) :]
        sql = f"{sql[: placeholder.start()]}(\n{fragment.replace('$input', argument[1:-1])}){rest}"
    return sql


def _extract_leading_parens(text: str) -> str:
    if not text.startswith("("):
        return ""
    depths = itertools.accumulate((char == "(") - (char == ")") for char in text)
    return text[: next(end for end, depth in enumerate(depths, start=1) if depth == 0)]
