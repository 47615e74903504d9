"""DuckDB SQL stating what some queries return, one ``<query name>.sql`` file each.

The statements read the raw tables as views named ``access_log``,
``small_loans`` and ``large_loans``; tests compare each query with its file.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The SQL text of query ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def all_queries() -> dict[str, str]:
    """Every query name with a SQL file, mapped to its text."""
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in resources.files(__name__).iterdir()
        if entry.name.endswith(".sql")
    }
