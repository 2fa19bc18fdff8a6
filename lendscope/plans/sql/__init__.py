"""Reference DuckDB SQL implementations of the predefined queries, written for clarity rather than scale.

The tests compare each query with its reference SQL. Statements read source tables by name and support two headers:

    -- after: table = statement, ...   replace each table, in order, with the result of a statement
    -- uses: statement, ...            make the results of these statements available as tables
"""

from __future__ import annotations

import re
from importlib.resources import files


def load_statement(name: str) -> str:
    """Load the statement in ``<name>.sql`` with all of its dependencies inlined."""
    return assemble_sql(_read_sql_file(name))


def assemble_sql(sql: str) -> str:
    """Return ``sql`` with the dependencies declared in its headers prepended as common table expressions."""
    result = _prepend_ctes(_resolve_dependencies(sql), sql)
    for override in reversed(_parse_header(sql, "after")):
        table, _, name = override.partition(" = ")
        result = _prepend_ctes(
            {f"next_{table}": load_statement(name), table: f"FROM next_{table}"}, result
        )
    return result


def _resolve_dependencies(sql: str) -> dict[str, str]:
    ctes: dict[str, str] = {}
    for name in _parse_header(sql, "uses"):
        query = _read_sql_file(name)
        ctes |= (
            {name: assemble_sql(query)}
            if _parse_header(query, "after")
            else {**_resolve_dependencies(query), name: query}
        )
    return ctes


def _prepend_ctes(tables: dict[str, str], sql: str) -> str:
    cte_sql = ",\n".join(f"{name} AS (\n{query}\n)" for name, query in tables.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{sql}\n)" if tables else sql


def _parse_header(sql: str, label: str) -> list[str]:
    match = re.search(rf"^-- {label}: (.+)$", sql, re.MULTILINE)
    return match.group(1).split(", ") if match else []


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
