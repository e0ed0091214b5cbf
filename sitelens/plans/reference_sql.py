"""Reference SQL for the ready-made queries.

Each ``sql/<name>.sql`` states, over views named after the stored tables, what
one query returns.  The SQL is plain and engine-neutral where it can be (it is
run on an embedded engine in the tests), and serves as an independent
statement of each query's result, not as a way to run it.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    """The SQL text ``sql/<name>.sql``."""
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
