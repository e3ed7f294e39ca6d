"""Assemble the packages' ``sql/*.sql`` files into complete DuckDB statements.

Each file is a plain SQL reference implementation of a query with its default parameters, used to
cross-check results in tests. A ``-- uses: a, b`` line declares a file's dependencies. Files whose
names start with an underscore are helper CTEs only.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_duckdb_statements(*, building_blocks: bool = False) -> dict[str, str]:
    """Return the statements by query name. Input tables must exist as views of the same names."""
    files = sorted(Path(__file__).parent.glob("**/sql/*.sql"))
    sql_by_name = {file.stem: file.read_text(encoding="utf-8") for file in files}

    def resolve_deps(name: str) -> list[str]:
        direct_deps = [
            dep
            for line in _USES_PATTERN.findall(sql_by_name[name])
            for dep in line.split(", ")
        ]
        return list(
            dict.fromkeys(
                cte for dep in direct_deps for cte in [*resolve_deps(dep), dep]
            )
        )

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS (\n{sql_by_name[cte]})" for cte in [*resolve_deps(name), name]
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {
        name: build_statement(name)
        for name in sql_by_name
        if building_blocks or not name.startswith("_")
    }
