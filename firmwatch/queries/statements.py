"""DuckDB reference SQL that defines the expected query results independently of Spark."""

import re
from functools import cache
from pathlib import Path

_TABLE_REF_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_INLINE_REF_PATTERN = re.compile(r"(?<=FROM |JOIN )\{(\w+)\}")


@cache
def list_statement_files() -> dict[str, Path]:
    """Return a mapping from statement name to SQL file path."""
    return {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement that depends only on the input tables.

    Referenced statements are included as CTEs. A reference in braces is inlined as a subquery
    instead, so that it picks up any input table that the enclosing statement has redefined.
    """
    ctes: dict[str, str] = {}

    def add_cte(relation: str) -> None:
        if relation in list_statement_files() and relation not in ctes:
            sql = list_statement_files()[relation].read_text(encoding="utf-8")
            for dependency in _TABLE_REF_PATTERN.findall(sql):
                add_cte(dependency)
            ctes[relation] = _INLINE_REF_PATTERN.sub(
                lambda match: f"({build_statement(match[1])})", sql
            )

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{relation} AS MATERIALIZED (\n{sql})" for relation, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
