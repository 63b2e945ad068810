"""Reference SQL implementations of the jobs, in DuckDB's dialect.

Each ``.sql`` file is stored next to the code whose result it specifies. The statements favor
readability over speed and use the default dates; the tests compare job output against them.
A ``{{name}}`` placeholder is replaced with the statement in ``name.sql``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def names() -> set[str]:
    return set(_find_sql_files())


def load_statement(name: str) -> str:
    text = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"\n{load_statement(match[1])}", text)
