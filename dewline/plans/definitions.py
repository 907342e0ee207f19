"""Reference implementations of the queries in plain DuckDB SQL, used by tests to compute expected results.

Each file in ``sql`` contains one SELECT over the input tables. A ``-- uses: a, b`` line declares dependencies
on other files, which the query references as tables.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from importlib.resources import files

_SQL_DIR = files("dewline.plans") / "sql"


def list_sql_definitions() -> set[str]:
    return {
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    }


def load_sql_definition(name: str) -> str:
    """Build a self-contained SQL statement for the named query, with its dependencies as CTEs."""
    deps, pending = {}, [name]
    while pending:
        cte = pending.pop()
        deps[cte] = [
            dep
            for line in re.findall(r"^-- uses: (.+)$", _read_sql_file(cte), re.M)
            for dep in line.split(", ")
        ]
        pending += [dep for dep in deps[cte] if dep not in deps]
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{_read_sql_file(cte)})"
        for cte in TopologicalSorter(deps).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _read_sql_file(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
