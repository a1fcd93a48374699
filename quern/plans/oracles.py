"""Reference SQL for the queries whose result plain SQL can state.

Each ``sql/<name>.sql`` file beside this module computes one result over the
line tables registered as views under their table names (``post_lines``,
``rating_lines``, ...). The SQL is written for DuckDB and serves as an
independent check of the Spark plans: the tests run both and compare rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load(name: str) -> str:
    """The text of ``sql/<name>.sql``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all reference SQL files."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
