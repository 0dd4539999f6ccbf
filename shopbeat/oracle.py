"""Reference SQL for DuckDB, kept beside the code of the query it checks.

Each ``<query>.sql`` file in the package states, over the stored tables
registered as views under their own names, exactly what the query of the
same name returns. Tests run it and compare the result with Spark's.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Map of query name to its reference SQL text."""
    found: dict[str, str] = {}
    root = resources.files("shopbeat")
    stack = [root]
    while stack:
        folder = stack.pop()
        for entry in folder.iterdir():
            if entry.is_dir():
                stack.append(entry)
            elif entry.name.endswith(".sql"):
                found[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(found.items()))
