"""Reference SQL for queries whose result SQL can state, one ``.sql`` file per query.

The statements run on DuckDB with each input table registered as a view under its own
name; tests compare them with the Spark queries.
"""

from __future__ import annotations

from importlib import resources


def oracle_statements() -> dict[str, str]:
    """``{query name: SQL}`` for every ``sql/<name>.sql`` beside this module."""
    folder = resources.files("tejido.plans").joinpath("sql")
    return {entry.name[:-4]: entry.read_text(encoding="utf-8")
            for entry in sorted(folder.iterdir(), key=lambda e: e.name) if entry.name.endswith(".sql")}
