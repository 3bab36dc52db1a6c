"""Reference SQL definitions of the query results under the default settings.

Each definition is stored in a ``sql`` folder next to its query and is written in DuckDB SQL for clarity rather than
speed. The tests compare the Spark jobs against them. A definition can read others as tables by declaring them as
dependencies on its first line, in the form ``-- uses: one, another``.
"""

from collections.abc import Iterable
from pathlib import Path

USES_DIRECTIVE = "-- uses:"
PACKAGE_DIR = Path(__file__).parent


def find_definition_files(extra_dirs: Iterable[Path] = ()) -> dict[str, Path]:
    """Return the SQL files in this package and in ``extra_dirs``, keyed by definition name."""
    return {
        path.stem: path
        for root in (PACKAGE_DIR, *extra_dirs)
        for path in sorted(root.rglob("*.sql"))
    }


def build_definition_sql(name: str, extra_dirs: Iterable[Path] = ()) -> str:
    """Build a self-contained query over the source tables, including the definition's dependencies as CTEs."""
    files = find_definition_files(extra_dirs)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = files[cte_name].read_text(encoding="utf-8")
            if sql.startswith(USES_DIRECTIVE):
                for dependency in (
                    sql.splitlines()[0].removeprefix(USES_DIRECTIVE).split(",")
                ):
                    add_cte(dependency.strip())
            ctes[cte_name] = sql

    add_cte(name)
    cte_list = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_list}\nSELECT * FROM {name}"
