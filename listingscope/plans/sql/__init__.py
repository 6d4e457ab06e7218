"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file is named for the job it checks and reads the stored tables as views
of the same names.  The tests run these statements and compare their rows with
the Spark jobs'.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))


def load(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {n: load(n) for n in names()}
