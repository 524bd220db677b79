"""Load the reference SQL statements stored alongside the jobs.

Each ``NAME.sql`` defines the expected output of the job ``NAME`` in straightforward DuckDB SQL, and
the tests compare the two. A ``-- uses: a, b as c`` directive includes the statements ``a`` and ``b``,
in that order, as CTEs named ``a`` and ``c``.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
_DEPENDENCY_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_statement_names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(_SQL_FILES)


def load_statement(name: str) -> str:
    """Load the statement ``name`` as a query over the input tables, with its dependencies inlined as CTEs."""
    query = _SQL_FILES[name].read_text(encoding="utf-8")
    directive = _DEPENDENCY_PATTERN.search(query)
    if not directive:
        return query
    ctes = []
    for dependency in directive[1].split(", "):
        source, _, alias = dependency.partition(" as ")
        ctes.append(f"{alias or source} AS (\n{load_statement(source)})")
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})\n"
