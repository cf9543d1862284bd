"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each statement lives in ``<job>.sql`` beside this module and reads the
tables as views named after them. The tests run each statement in DuckDB
and compare it with the Spark job's result.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def statement(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def all_statements() -> dict[str, str]:
    return {name: statement(name) for name in names()}
