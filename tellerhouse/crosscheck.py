"""DuckDB reference SQL for cross-checking Spark query results against a second engine.

Each statement is a file in the ``sql`` directory of the package that defines the query. It reads the tables in a data
directory through views of the same name. A ``-- uses: a, b`` line declares other statements as named dependencies.
"""

import re
from collections.abc import Iterable
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def find_sql_files(extra_roots: Iterable[Path] = ()) -> dict[str, Path]:
    """Map statement names to SQL files, searching this package and ``extra_roots``."""
    roots = [Path(__file__).parent, *extra_roots]
    return {path.stem: path for root in roots for path in sorted(root.rglob("*.sql"))}


def build_crosscheck_sql(name: str, extra_roots: Iterable[Path] = ()) -> str:
    """Build a self-contained SQL statement for ``name``, with its transitive dependencies as CTEs."""
    files = find_sql_files(extra_roots)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8").strip()
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(","):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
