"""Reference SQL queries for validating job results with DuckDB.

Each job's query is stored in ``sql/<job>.sql`` next to its module. It reads the input tables by
name and may use the typed documents and entries defined in ``sources/sql/parsed_exports.sql``.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"^ *-- include (\S+)$", re.MULTILINE)


def load_check_sql(job: Callable) -> str | None:
    """Load the reference query for ``job``, or None if its result is approximate or model-based."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return expand_includes(path.read_text("utf-8")) if path.exists() else None


def expand_includes(sql: str) -> str:
    """Recursively replace each ``-- include <package-relative path>`` line with that file's SQL."""
    return _INCLUDE_PATTERN.sub(
        lambda match: expand_includes((_PACKAGE_DIR / match[1]).read_text("utf-8")), sql
    )
