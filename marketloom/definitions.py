"""Reference SQL definitions of the jobs, in DuckDB's dialect.

Each lives in the ``sql`` directory next to its job. They are not designed to scale; they document
the expected results, and the tests compare job output against them.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from pathlib import Path

_PACKAGE = Path(__file__).parent


def find_sql_files(extra_roots: Sequence[Path] = ()) -> dict[str, Path]:
    """Return a mapping from definition name to SQL file path."""
    roots = (_PACKAGE, *extra_roots)
    return {file.stem: file for root in roots for file in root.glob("*/sql/*.sql")}


def load_sql_definition(name: str, extra_roots: Sequence[Path] = ()) -> str:
    """Return the query in ``NAME.sql`` with its ``-- uses:`` dependencies prepended as CTEs.

    A ``{name}`` placeholder is expanded inline so that it can reference the enclosing CTEs.
    """
    files = find_sql_files(extra_roots)
    statements: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, flags=re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        expanded_sql = re.sub(
            r"\{([a-z_]+)\}",
            lambda match: load_sql_definition(match[1], extra_roots),
            sql,
        )
        statements.setdefault(cte_name, expanded_sql)

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} as (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"with {ctes}\nselect * from {name}"
