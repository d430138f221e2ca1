"""Named jobs over a data folder: reports, stored-table builds and updates.

``plans/sql/<name>.sql`` holds, for many jobs, an independent statement of
the same result in plain SQL (DuckDB dialect, the raw tables as views).  The
tests compare each job with it.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def plain_sql(name: str) -> str:
    """The plain-SQL statement of job ``name``."""
    return (_SQL_DIR / f"{name}.sql").read_text()


def plain_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
