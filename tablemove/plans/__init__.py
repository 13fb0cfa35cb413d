"""The jobs.  Each ``*_job(spark, root)`` reads the control tables stored
under ``root`` and returns a lazy DataFrame; the DataFrame-level function of
the same name does the work and can be fed any DataFrames of the same shape.

Some jobs also have a plain SQL statement of what they return, kept as
``<job>.sql`` beside this file.  It reads the control tables as views named
like the tables and serves as an independent check of the Spark plan.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def expected_sql(name: str) -> str | None:
    """The SQL statement of what job ``name`` returns, or None if none is written."""
    path = _HERE / f"{name}.sql"
    return path.read_text() if path.is_file() else None


def jobs_with_sql() -> list[str]:
    """Names of the jobs that have a SQL statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
