"""Reference SQL statements, in DuckDB's dialect, for validating job results on small datasets.

Each is stored in the ``sql`` directory next to its job and named after what it computes. A statement can
reference input tables and other statements by name. The statements favour clarity over performance.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def statement_names() -> list[str]:
    """Return the names of all statements."""
    return sorted(_load_statements())


def statement(name: str) -> str:
    """Return an executable statement with its dependencies prepended as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for dependency in re.findall(
            r"(?:FROM|JOIN)\s+(\w+)", _load_statements()[cte_name]
        ):
            if dependency in _load_statements() and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = _load_statements()[cte_name]

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
