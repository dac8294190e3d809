"""Reference SQL definitions of job results.

Each job with an exact result has a ``.sql`` file next to it that defines the result in DuckDB SQL,
written for simplicity rather than scale. The tests validate the Spark jobs against these queries.
Within a file, ``{{name}}`` expands to the contents of another file as a parenthesized subquery.
"""

import re
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent


def find_sql_files(*extra_dirs: Path) -> dict[str, Path]:
    """Return the SQL files in the package and ``extra_dirs``, keyed by file stem."""
    search_dirs = (PACKAGE_DIR, *extra_dirs)
    return {
        path.stem: path
        for folder in search_dirs
        for path in sorted(folder.rglob("*.sql"))
    }


def load_sql_definition(name: str, *extra_dirs: Path) -> str:
    """Load a SQL file and expand its includes into a self-contained query over the input tables."""
    paths = find_sql_files(*extra_dirs)

    def expand_includes(name: str) -> str:
        sql = paths[name].read_text(encoding="utf-8")
        return re.sub(
            r"\{\{(\w+)\}\}", lambda match: f"(\n{expand_includes(match[1])})", sql
        )

    return expand_includes(name)
