"""Reference implementations of the queries in plain DuckDB SQL, not optimized for scale.

Each query has a `<query name>.sql` file in the adjacent `sql` directory. A file can reference input tables and other
SQL files by name, and `build_statement` inlines its dependencies as CTEs. Tests compare each query against its SQL.
"""

import re
from functools import cache
from pathlib import Path
from string import Template

from hearthbook.functions.text import WHITE_SPACE

# SQL literals shared across files, referenced as `$name` placeholders.
_SHARED_PARAMS = {
    "white_space": f"'{WHITE_SPACE}'",
    "plain_number": r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$'",
}


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def names() -> list[str]:
    """Return the sorted names of all SQL definitions, including shared CTEs."""
    return sorted(_load_sql_files())


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        ref
        for ref in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_sql_files()[name])
        if ref in _load_sql_files()
    ]
    return list(
        dict.fromkeys(
            dep for ref in direct_deps for dep in [*_resolve_dependencies(ref), ref]
        )
    )


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for a query, using the default dates and rules."""
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{_load_sql_files()[cte]})"
        for cte in [*_resolve_dependencies(name), name]
    )
    return Template(f"WITH {ctes}\nSELECT * FROM {name}").safe_substitute(
        _SHARED_PARAMS
    )
