"""Reference SQL, one file per query, over the tables registered as views under their names.

These are independent statements of what a query returns, written for DuckDB,
and tests compare each query's result with its SQL.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Query name to SQL text, for every query that has a reference statement."""
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
