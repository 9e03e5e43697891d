"""Reference SQL, one file per query, stating each result in DuckDB SQL.

Each ``<query>.sql`` reads the survey tables as views under their own names
(``responses``, ``spend_series``, ...) and returns the same rows as the
query of that name.  The test suite runs both and compares them.
"""

from __future__ import annotations

from importlib import resources


def load_sql_files() -> dict[str, str]:
    """Query name to SQL text for every bundled ``.sql`` file."""
    folder = resources.files(__name__)
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
