"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

Each ``<query>.sql`` file beside the job modules reads the landing tables as views named
after them. Tests run these against the Spark jobs on the same tables.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL text."""
    folder = resources.files("dockcast.plans")
    return {
        f.name[: -len(".sql")]: f.read_text(encoding="utf-8")
        for f in folder.iterdir()
        if f.name.endswith(".sql")
    }
