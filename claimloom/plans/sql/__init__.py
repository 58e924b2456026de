"""Independent reference implementations of the built-in queries in DuckDB SQL.

Each query's SQL file is stored next to its Python code. Its ``-- needs:`` line lists files in this
folder, which define the CTEs shared by multiple statements.
"""

from __future__ import annotations

import re
from pathlib import Path

from claimloom.functions.text import NULL_TOKENS, WHITESPACE

_SHARED_SQL_DIR = Path(__file__).parent
_WHITESPACE_SQL = "(" + " || ".join(f"chr({ord(char)})" for char in WHITESPACE) + ")"
_NULL_TOKENS_SQL = "(" + ", ".join(f"'{token}'" for token in NULL_TOKENS) + ")"


def load_reference_sql() -> dict[str, str]:
    """Return fully expanded SQL statements keyed by query name. They query views of the data directory's tables."""
    paths = sorted(
        path
        for path in _SHARED_SQL_DIR.parent.glob("*/*.sql")
        if path.parent != _SHARED_SQL_DIR
    )
    return {
        path.stem: _expand_definitions(path.read_text(encoding="utf-8"))
        for path in paths
    }


def _expand_definitions(statement: str) -> str:
    needs_match = re.search(r"^-- needs: (.*)$", statement, re.MULTILINE)
    if needs_match:
        ctes = (
            (_SHARED_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
            for name in needs_match[1].split(", ")
        )
        statement = f"WITH\n{','.join(ctes)}SELECT * FROM (\n{statement})"
    return statement.replace("$WHITESPACE", _WHITESPACE_SQL).replace(
        "$NULL_TOKENS", _NULL_TOKENS_SQL
    )
