"""Reference SQL for the queries whose result SQL can state exactly.

Each ``sql/<query>.sql`` file is the final part of a statement over views named after
the raw tables (``gen_readings``, ``unit_register``, ...); it is prefixed with the shared
CTE chain in ``sql/resolved_marts.sql``. The statements are plain SQL in the DuckDB
dialect and serve as an independent statement of each rule, used by the test suite.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
BASE = "resolved_marts"


@cache
def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != BASE)


def reference_sql(name: str) -> str:
    """The full statement for query ``name``: shared CTEs, then the query's own part."""
    body = _read(name).strip()
    base = _read(BASE).strip()
    return f"WITH {base}\n{body}"
