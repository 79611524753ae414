"""Plain SQL equivalents of the queries, stored in `sql/` directories next to their code.

They are written for DuckDB, are independent of the Spark code, and serve as reference implementations
in tests. A file declares its dependencies with a `-- uses: first, second` line. The name
`first_of_second` refers to `first` computed over the rows of `second` instead of the stored facts.
"""

from __future__ import annotations

from collections.abc import Mapping
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"
_LIBRARY = Path(__file__).resolve().parents[1]


def find_sql_files(package_dir: Path = _LIBRARY) -> dict[str, Path]:
    """Return the SQL files in a package's subpackages, keyed by query name."""
    return {file.stem: file for file in sorted(package_dir.glob("*/sql/*.sql"))}


def statement(
    name: str, files: Mapping[str, Path] | None = None, facts_table: str | None = None
) -> str:
    """Build a self-contained SQL statement for `name`, with all its dependencies as common table expressions."""
    files = files or find_sql_files()
    ctes = {"raw_events": f"FROM {facts_table}\n"} if facts_table else {}

    def add_cte(cte_name: str) -> None:
        if cte_name in ctes:
            return
        if cte_name not in files:
            model, source_name = cte_name.split("_of_")
            add_cte(source_name)
            ctes[cte_name] = statement(model, files, source_name)
            return
        sql = files[cte_name].read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_USES_DIRECTIVE):
                for dependency in line.removeprefix(_USES_DIRECTIVE).split(","):
                    add_cte(dependency.strip())
        ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
