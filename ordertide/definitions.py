"""Reference DuckDB SQL queries that the tests compare Spark job results against.

Each query is stored in the ``sql`` directory of the corresponding job's package. The queries favor
clear correctness over performance and read from views named after the input tables.
"""

from __future__ import annotations

import re
from importlib.resources import files


def load_sql(package: str, name: str) -> str:
    """Load a package's SQL query by name and expand its fragments."""
    return expand_sql_fragments(
        files("ordertide")
        .joinpath(package, "sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )


def expand_sql_fragments(sql: str) -> str:
    """Inline the matching file from ``plans/sql/fragments`` as a subquery for each ``{name}`` placeholder."""
    return re.sub(
        r"\{([a-z_]+)\}",
        lambda match: f"({load_sql('plans', 'fragments/' + match[1])})",
        sql,
    )
