"""SQL statements of job results, for checking the Spark jobs against an independent engine.

Each ``sql/NAME.sql`` file states, in plain SQL over the raw tables
(``infobox_raw``, ``catalog_raw``, ``ratings``), what job ``NAME`` returns.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def oracle_queries() -> dict[str, str]:
    """Map of job name to its SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
