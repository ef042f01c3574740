"""Reference SQL: plain-join DuckDB statements of what jobs return.

Each ``<job>.sql`` file beside the job code states a job's expected result
over the raw tables, registered as views under their own names.  They are
written in the direct form (range joins, windows over raw rows) so that
they check the rewritten Spark plans independently.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"


def reference_sql(job: str) -> str:
    return (SQL_DIR / f"{job}.sql").read_text()


def reference_sql_by_job() -> dict[str, str]:
    if not SQL_DIR.is_dir():
        return {}
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
