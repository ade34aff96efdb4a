"""End-to-end jobs over a folder of Parquet tables.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables it needs from ``data_dir`` and returns its report lazily. Reference SQL
that states what a report returns sits beside its job as a ``.sql`` file of
the same name; :func:`reference_sql` reads it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The reference SQL text of report ``name`` (DuckDB dialect, tables as views)."""
    return (_HERE / f"{name}.sql").read_text()


def reports_with_sql() -> list[str]:
    """Names of the reports that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
