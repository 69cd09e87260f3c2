"""The DuckDB statements in ``sql``, which say what a query must return without sharing any of its code.

A file's line ``-- uses: a, b`` makes the statements ``a`` and ``b`` available to it as named subqueries.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files("hazeline.queries") / "sql"


def has_expected_sql(name: str) -> bool:
    """Whether SQL states the result of the query ``name``."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_expected_sql(name: str) -> str:
    """One self-contained DuckDB query over views named like the inputs."""
    subqueries = ",\n".join(
        f"{part} AS (\n{text})"
        for part, text in _load_sql_with_dependencies(name).items()
    )
    return f"WITH {subqueries}\nSELECT * FROM {name}"


def _load_sql_with_dependencies(name: str) -> dict[str, str]:
    text = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    parts: dict[str, str] = {}
    for line in re.findall(r"^-- uses: (.+)$", text, re.MULTILINE):
        for dependency in line.split(", "):
            parts |= _load_sql_with_dependencies(dependency)
    return parts | {name: text}
