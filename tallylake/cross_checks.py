"""DuckDB reference SQL for validating the results of the Spark jobs.

The statements are stored in each package's ``sql`` directory and reference the tables of a data
directory by name. They are written for clarity, not scalability. A ``{{name}}`` placeholder
references another statement.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def names(root: Path = _PACKAGE_DIR) -> set[str]:
    """Return the names of all SQL statements under ``root``."""
    return {path.stem for path in root.glob("*/sql/*.sql")}


def expand_sql_template(sql: str, root: Path = _PACKAGE_DIR) -> str:
    """Replace each ``{{name}}`` in ``sql`` with the named statement as a parenthesized subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{statement(match[1], root)})", sql
    )


def statement(name: str, root: Path = _PACKAGE_DIR) -> str:
    """Load and expand the statement ``name`` from ``root``, falling back to this package."""
    path = [*root.glob(f"*/sql/{name}.sql"), *_PACKAGE_DIR.glob(f"*/sql/{name}.sql")][0]
    return expand_sql_template(path.read_text(), root)
