"""Independent reference implementations of the queries in plain DuckDB SQL over the input tables.

``<name>.sql`` corresponds to the query function of the same name; the tests compare their results.
Files in ``parts`` contain shared subqueries. A ``{{name}}`` placeholder expands to another file's
statement as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def has_reference_sql(query_name: str) -> bool:
    """Return whether the query has reference SQL. Approximate and fitted-model results can't be reproduced in SQL."""
    return (_SQL_DIR / f"{query_name}.sql").exists()


def reference_sql(query_name: str) -> str:
    """Return the query's reference SQL with subquery placeholders expanded recursively."""
    folder = _SQL_DIR if has_reference_sql(query_name) else _SQL_DIR / "parts"
    statement = (folder / f"{query_name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{reference_sql(match[1])})", statement
    )
