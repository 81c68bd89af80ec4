"""DuckDB reference SQL for the jobs, used by the test suite as an independent check.

Each job with a statement-sized definition has a ``sql/<name>.sql`` file:
optional extra CTEs (each introduced by a comma) followed by the final
SELECT. ``reference_sql(name)`` prefixes the shared cleaned-feed CTEs, so
the statement runs over the raw feed tables registered under their names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    shared = (SQL_DIR / "_cleaned_feeds.sql").read_text()
    body = (SQL_DIR / f"{name}.sql").read_text()
    return f"WITH {shared}\n{body}"


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
