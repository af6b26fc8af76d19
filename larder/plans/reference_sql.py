"""Reference SQL for report jobs whose result plain SQL can state.

Each ``sql/<name>.sql`` file computes what the job of the same name returns,
over views named after the tables (``staged_orders``, ``staged_order_lines``,
...). The files are written in portable SQL for an embedded engine such as
DuckDB and serve as an independent check of the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def load(name: str) -> str:
    """The reference SQL text for job ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    """Every reference query by job name."""
    return {name: load(name) for name in names()}
