"""DuckDB reference queries that produce each job's expected output for the tests.

They favour naive formulations, including self-joins and cross joins, and share no code with the Spark jobs.
A file declares its dependencies on lines like ``-- uses: first, second as table``; with ``as``, the dependency
shadows one of the dataset's tables. Dependencies on a ``-- nests: ...`` line are resolved in their own scope,
so their table overrides do not affect the outer query.
"""

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_NESTS_PATTERN = re.compile(r"^-- nests: (.+)$", re.MULTILINE)


def load_query(name: str) -> str:
    """Load ``NAME.sql`` with its dependencies inlined as CTEs. It expects views named after the dataset's tables."""
    ctes = _resolve_dependencies(name, name)
    query = ctes.pop(name)
    cte_sql = ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{query})" if ctes else query


def _resolve_dependencies(name: str, alias: str) -> dict[str, str]:
    sql = files(__name__).joinpath(f"{name}.sql").read_text()
    ctes = {
        nested: load_query(nested)
        for line in _NESTS_PATTERN.findall(sql)
        for nested in line.split(", ")
    }
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            dep_name, _, dep_alias = dependency.partition(" as ")
            ctes |= _resolve_dependencies(dep_name, dep_alias or dep_name)
    return ctes | {alias: sql}
