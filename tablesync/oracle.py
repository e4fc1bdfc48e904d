"""Reference SQL for the jobs, written for DuckDB over the same tables.

Each file in ``sql/`` states, in plain SQL, what the job of the same name returns;
the tests compare the two.  The tables are expected as views under their own names.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Map of job name to its reference SQL text."""
    folder = resources.files("tablesync") / "sql"
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
