"""Load the DuckDB reference queries stored alongside the jobs, which independently compute expected results for tests."""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def statement_files() -> dict[str, Path]:
    """Return a mapping of statement name to SQL file path."""
    return {path.stem: path for path in Path(__file__).parent.parent.rglob("*.sql")}


def _resolve_dependencies(path: Path) -> dict[str, str]:
    sql = path.read_text(encoding="utf-8")
    dependencies = {}
    for line in _USES_PATTERN.findall(sql):
        for name in line.split(", "):
            dependencies |= _resolve_dependencies(statement_files()[name])
    return dependencies | {path.stem: sql}


def load_sql(statement: str | Path) -> str:
    """Load a statement by name or path, prepending its ``-- uses:`` dependencies as CTEs."""
    path = statement if isinstance(statement, Path) else statement_files()[statement]
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})"
        for name, sql in _resolve_dependencies(path).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {path.stem}"
