"""DuckDB SQL reference implementations used to test the built-in queries.

Each file defines one query and declares any dependencies in a ``-- uses:`` line.
"""

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def names() -> set[str]:
    """Return the names of all queries that have a SQL file."""
    filenames = (entry.name for entry in files(__name__).iterdir())
    return {name.removesuffix(".sql") for name in filenames if name.endswith(".sql")}


def build_statement(name: str) -> str:
    """Build a query's self-contained SQL statement over views named after the input tables."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (files(__name__) / f"{cte_name}.sql").read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    clauses = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {clauses}\nSELECT * FROM {name}"
