"""Jobs: functions of (spark, data_dir) that read the raw tables and return results.

Several jobs have an equivalent SQL text (DuckDB dialect, tables as views
under their names) in ``plans/sql``; the test suite runs both and compares.
"""

from __future__ import annotations

import os

_SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def sql_text(name: str) -> str:
    """The SQL that states what job ``name`` returns."""
    with open(os.path.join(_SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_SQL_DIR) if f.endswith(".sql"))
