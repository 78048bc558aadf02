"""Reference DuckDB queries that independently compute expected job results from the input tables.

Each `sql` directory holds one file per result of the jobs in the same package. Within a file, `{{name}}`
expands to the query in `name.sql`.
"""

import re
from functools import cache
from pathlib import Path


def has_expected_sql(name: str) -> bool:
    """Return whether a result has a reference query. Results with surrogate keys, estimates or trained models don't."""
    return name in _load_sql_files()


def build_expected_sql(name: str) -> str:
    """Build a self-contained reference query by recursively expanding `{{name}}` placeholders."""
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{build_expected_sql(match[1])})",
        _load_sql_files()[name],
    )


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("**/sql/*.sql")
    }
