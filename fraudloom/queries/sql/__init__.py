"""Reference implementations of the queries in plain DuckDB SQL over the input tables.

These statements favour simplicity over scalability, which makes them an independent check of the Spark code. A file
can depend on others in two ways. A first line ``-- uses: a, b`` makes their results available as tables, and
``{{a with b = c}}`` expands to the query ``a`` with table ``b`` replaced by ``c``.
"""

import re
from importlib import resources

_USES_PREFIX = "-- uses:"
_TEMPLATE_CALL_PATTERN = re.compile(r"\{\{(\w+) with (\w+) = (\w+)\}\}")


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    filenames = (entry.name for entry in resources.files(__name__).iterdir())
    return sorted(
        filename.removesuffix(".sql")
        for filename in filenames
        if filename.endswith(".sql")
    )


def statement(name: str, **replacements: str) -> str:
    """Render the named statement as self-contained SQL, with its dependencies as common table expressions."""
    sql_by_name = _resolve_dependencies(name, replacements)
    main_query = sql_by_name.pop(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{body}\n)" for cte_name, body in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{main_query}\n)" if ctes else main_query


def _resolve_dependencies(name: str, replacements: dict[str, str]) -> dict[str, str]:
    """Return the SQL for a statement and its transitive dependencies, keyed by name in topological order."""
    if name in replacements:
        return {name: f"SELECT * FROM {replacements[name]}"}
    body = (
        resources.files(__name__)
        .joinpath(f"{name}.sql")
        .read_text(encoding="utf-8")
        .strip()
    )
    sql_by_name = {}
    if body.startswith(_USES_PREFIX):
        header, _, body = body.partition("\n")
        for dependency in header.removeprefix(_USES_PREFIX).split(","):
            sql_by_name |= _resolve_dependencies(dependency.strip(), replacements)
    return sql_by_name | {
        name: _TEMPLATE_CALL_PATTERN.sub(
            lambda m: f"({statement(m[1], **{m[2]: m[3]})})", body
        )
    }
