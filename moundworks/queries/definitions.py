"""Independent reference implementations of the queries, in DuckDB SQL over the data directory's tables.

Each statement is in a file in `sql/` named after its query. `{{name}}` inlines another file as a subquery.
"""

from __future__ import annotations

import re
from importlib import resources


def get_sql_definition(name: str) -> str:
    """Return the SQL for a query with all placeholders expanded recursively."""
    template = (
        resources.files(__spec__.parent)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{get_sql_definition(match[1])})", template
    )
