"""DuckDB SQL equivalents of the queries, which the tests compare with Spark's results.

A statement reads the input tables by name. Its first line may be ``-- uses: a, b`` to reference
other statements as CTEs. ``${a}`` inlines a statement and its dependencies as a subquery, so that
it resolves to any tables the enclosing statement has redefined.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def get_equivalent_sql(name: str) -> str:
    """Return self-contained SQL for the named statement, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{_render_sql(cte)})"
        for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def has_equivalent_sql(name: str) -> bool:
    return name in _SQL_FILES


def _render_sql(name: str) -> str:
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)}", lambda match: f"({get_equivalent_sql(match[1])})", template
    )


def _resolve_dependencies(name: str) -> list[str]:
    """Return the names of the statement and its transitive dependencies in topological order."""
    header = re.match(r"-- uses: (.*)", _SQL_FILES[name].read_text(encoding="utf-8"))
    direct_deps = header[1].split(", ") if header else []
    return list(
        dict.fromkeys(
            [*(cte for dep in direct_deps for cte in _resolve_dependencies(dep)), name]
        )
    )
