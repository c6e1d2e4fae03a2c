"""Reference DuckDB SQL for each exact result, using its default parameters.

The statements are stored in an ``sql`` directory next to the corresponding code. They favor
simplicity over scalability and serve as a correctness check for the Spark implementation.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

from tillbook.catalog import COMMAND_PACKAGES


def load_sql_statements(*packages: str) -> dict[str, str]:
    """Load SQL by name from ``packages`` (default: the shop's), expanding ``${name}`` includes."""
    sql_dirs = (
        Path(__file__).parent / package / "sql"
        for package in packages or COMMAND_PACKAGES
    )
    files = sorted(file for sql_dir in sql_dirs for file in sql_dir.glob("*.sql"))
    templates = {file.stem: file.read_text(encoding="utf-8") for file in files}
    return {
        name: Template(sql).safe_substitute(templates)
        for name, sql in templates.items()
    }
