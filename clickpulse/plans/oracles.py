"""Reference SQL (DuckDB dialect) stating what a query returns, for testing.

Each ``.sql`` file in this package is named after the query it states and
reads the tables as views of the same names.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    folder = resources.files("clickpulse.plans")
    out = {}
    for entry in folder.iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return out
