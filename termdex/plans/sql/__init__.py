"""Plain SQL statements of what several queries return, for DuckDB or any engine with
``regexp_extract_all`` and Unicode character classes.

Each file is named after the query it describes and reads the tables as views
named ``requests``, ``upload_lines``, ``term_counts``, ``df_snapshot``,
``cloud_files`` and ``documents``.  The test suite runs them next to the Spark
jobs and compares the rows.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def statements() -> dict[str, str]:
    """Query name -> SQL text."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(_HERE.glob("*.sql"))}
