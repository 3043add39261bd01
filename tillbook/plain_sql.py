"""Independent reference implementations of the queries in plain DuckDB SQL.

Each SQL file is named after its query and stored in the `sql` directory of that query's package.
A `${name}` placeholder expands to the named statement, wrapped in parentheses.
"""

import re
from pathlib import Path

_PACKAGE_FOLDER = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def find_statement_files(root_dir: Path = _PACKAGE_FOLDER) -> dict[str, Path]:
    """Return the SQL file paths under `root_dir`, keyed by statement name."""
    return {path.stem: path for path in root_dir.glob("**/sql/*.sql")}


def read_statement(path: Path) -> str:
    """Read a SQL file and recursively expand its includes."""
    sql = path.read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{get_statement(match[1])})", sql)


def get_statement(name: str) -> str:
    """Return a bundled SQL statement by name, with its includes expanded."""
    return read_statement(find_statement_files()[name])
