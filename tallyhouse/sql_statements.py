"""Reference SQL for the jobs, in DuckDB's dialect, over views named after the exports.

Each statement is named after its job and lives in the adjacent `sql` directory. Statements are
written for clarity, not scale, and the tests compare job output against them. `{{name}}` expands to
another statement or a shared fragment in `sql/parts`, and `{{name(column)}}` expands to a
parameterized expression from that directory.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

LIBRARY = Path(__file__).parent

_PLACEHOLDER = re.compile(r"\{\{(\w+)(?:\(([\w.]+)\))?\}\}")


@cache
def _files(*roots: Path) -> dict[str, Path]:
    return {
        file.stem: file
        for root in (LIBRARY, *roots)
        for file in sorted(root.rglob("*.sql"))
    }


def expand_sql(sql: str, *roots: Path) -> str:
    """Recursively expand placeholders using the SQL files in the library and under `roots`."""

    def expand_placeholder(match: re.Match[str]) -> str:
        name, argument = match.groups(default="")
        template = _files(*roots)[name].read_text(encoding="utf-8")
        return f"({expand_sql(template.replace('$1', argument), *roots)})"

    return _PLACEHOLDER.sub(expand_placeholder, sql.strip())


def sql_statements(*roots: Path) -> dict[str, str]:
    """Return the fully expanded SQL of every job that has a statement, keyed by job name."""
    return {
        name: expand_sql(file.read_text(encoding="utf-8"), *roots)
        for name, file in _files(*roots).items()
        if file.parent.name == "sql"
    }
