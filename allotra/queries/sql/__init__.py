"""DuckDB reference implementations of the queries that fit in a single SQL statement.

Each file is named after its query and may reference the input tables and other files by name. The
SQL is used only in tests, to verify the results of the Spark queries.
"""

import re
from graphlib import TopologicalSorter
from importlib.resources import files


def statements() -> dict[str, str]:
    """Return a self-contained SQL statement per query, with its dependencies inlined as CTEs."""
    sql_by_name = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sorted(files(__name__).iterdir(), key=str)
        if file.name.endswith(".sql")
    }
    dependencies = {
        name: [
            table
            for table in re.findall(r"(?:FROM|JOIN) (\w+)", sql)
            if table in sql_by_name
        ]
        for name, sql in sql_by_name.items()
    }
    ctes: dict[str, list[str]] = {}
    for name in TopologicalSorter(dependencies).static_order():
        ctes[name] = [
            *dict.fromkeys(cte for dep in dependencies[name] for cte in ctes[dep]),
            name,
        ]
    return {
        name: "WITH "
        + ",\n".join(f"{cte} AS (\n{sql_by_name[cte]})" for cte in ctes[name])
        + f"\nSELECT * FROM {name}"
        for name in sql_by_name
    }
