"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

Each statement lives in ``airwave/operators/sql/<job>.sql`` beside the operator
code and reads the stored tables as views named after them.  A statement may
name another one as ``{name}``; it is inlined as a subquery.  Shared pieces
that are not jobs themselves live in ``sql/parts/``.  The SQL is a
second, independent statement of each job's rules, used to check it.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent.parent / "operators" / "sql"
_REF = re.compile(r"\{([a-z_]+)\}")


def _raw(name: str) -> str:
    path = SQL_DIR / f"{name}.sql"
    if not path.exists():
        path = SQL_DIR / "parts" / f"{name}.sql"
    return path.read_text(encoding="utf-8")


def _expand(name: str, seen: tuple[str, ...] = ()) -> str:
    if name in seen:
        raise ValueError(f"SQL statement refers to itself: {' -> '.join(seen + (name,))}")
    text = "\n".join(line for line in _raw(name).splitlines() if not line.startswith("--"))
    return _REF.sub(lambda m: _expand(m.group(1), seen + (name,)), text).strip().rstrip(";")


@lru_cache(maxsize=None)
def oracle_statements() -> dict[str, str]:
    """Job name to its self-contained SQL statement."""
    return {p.stem: _expand(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))}
