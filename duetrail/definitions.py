"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each package keeps them in its `sql` folder. They are written for clarity rather than performance,
and the tests compare the Spark jobs' output against them. A file declares its dependencies in a
line such as `-- uses: kept_receipts, kept_ledger`.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_definitions() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(name: str) -> list[str]:
    ordered: list[str] = []
    for line in _USES_PATTERN.findall(_load_definitions()[name]):
        for dependency in line.split(", "):
            ordered += [*_resolve_dependencies(dependency), dependency]
    return list(dict.fromkeys(ordered))


def has_definition(name: str) -> bool:
    """Return whether the query `name` has a reference SQL definition."""
    return name in _load_definitions()


def build_definition_sql(name: str) -> str:
    """Build one SQL statement that computes `name` from views named after the source tables."""
    definitions = _load_definitions()
    # Materialize the CTEs, or DuckDB may reorder joins and self-join the ledger on a catch-all
    # reference first.
    ctes = [
        f"{cte} AS MATERIALIZED (\n{definitions[cte]})"
        for cte in [*_resolve_dependencies(name), name]
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
