"""Reference implementations of the queries in DuckDB SQL, used by the tests to verify results.

`<query>.sql` defines a query over the tables of a data folder. A `{name}` placeholder expands to
the shared subquery in `parts/<name>.sql`. For an approximate or predictive query,
`yardsticks/<query>.sql` computes the exact values that it is evaluated against.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL statement."""
    filenames = (entry.name for entry in _SQL_DIR.iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Load a query's SQL statement, recursively expanding shared subquery placeholders."""
    template = _SQL_DIR.joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z_]+)\}",
        lambda match: f"(\n{load_statement(f'parts/{match[1]}')})",
        template,
    )
