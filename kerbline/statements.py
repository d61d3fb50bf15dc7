"""DuckDB SQL reference implementations of the jobs, used by the tests to verify job output.

Each statement is stored in the `sql` folder next to its job and references the input tables by name. A
`-- uses: a, b` line declares dependencies on other statements, which are included as CTEs.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in sorted(Path(__file__).parent.glob("**/sql/*.sql"))
    }


def list_statement_names() -> list[str]:
    """Return the names of all statements."""
    return list(_load_sql_files())


def build_statement(name: str) -> str:
    """Build a single query from the named statement and its transitive dependencies."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    uses_match = re.search("^-- uses: (.+)$", _load_sql_files()[name], re.MULTILINE)
    direct_deps = uses_match[1].split(", ") if uses_match else []
    return [
        dep for direct_dep in direct_deps for dep in _resolve_dependencies(direct_dep)
    ] + [name]
