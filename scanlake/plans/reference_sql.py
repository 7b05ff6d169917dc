"""DuckDB SQL stating what several jobs return, used to test them.

Each ``sql/<job>.sql`` holds the job's final query over the common CTEs of
``sql/series_table.sql`` (the series table rebuilt independently from the raw
JSON with DuckDB's own JSON functions).  Views are named after the tables.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
COMMON = "series_table"


def reference_query(name: str) -> str:
    tail = (SQL_DIR / f"{name}.sql").read_text()
    body = "\n".join(line for line in tail.splitlines() if not line.startswith("--"))
    common = (SQL_DIR / f"{COMMON}.sql").read_text()
    common = "\n".join(line for line in common.splitlines() if not line.startswith("--"))
    return f"WITH {common.strip()}\n{body.strip()}"


def reference_sql() -> dict[str, str]:
    return {p.stem: reference_query(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if p.stem != COMMON}
