"""Reference SQL implementations of the queries, run with DuckDB against an archive's tables.

Each lives in the `sql` directory next to its query and favors readability over performance. Tests
compare the Spark results against them. A `-- uses: a, b` first line includes other statements as
CTEs, and `$rule(column)` expands to the parsing expression in `functions/sql/<rule>.sql`.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def build_sql_query(name: str) -> str:
    """Build a self-contained SELECT statement with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_render_sql(cte_name)}\n)"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    match = re.match(r"-- uses: (.+)", _SQL_FILES[name].read_text())
    deps = [
        dep
        for direct_dep in (match[1].split(", ") if match else [])
        for dep in _resolve_dependencies(direct_dep)
    ]
    return list(dict.fromkeys([*deps, name]))


def _render_sql(name: str) -> str:
    template = _SQL_FILES[name].read_text().strip()
    return re.sub(
        r"\$(\w+)\(([^()]+)\)",
        lambda match: f"({_render_sql(match[1]).replace('$text', match[2])})",
        template,
    )
