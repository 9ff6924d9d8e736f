"""DuckDB statements that state what some queries return, for testing.

Each ``sql/<query>.sql`` file reads the landed tables as views named after
them and computes one query's expected rows by plain SQL, independently of
the Spark code.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def load(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def all_statements() -> dict[str, str]:
    return {n: load(n) for n in names()}
