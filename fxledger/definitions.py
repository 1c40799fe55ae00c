"""Reference implementations of the jobs in plain DuckDB SQL.

The ``.sql`` files live next to the jobs and read the input tables by name. They favor clear correctness over
performance, and the tests compare each job's output with that of its reference query. Within a file, ``$name``
expands to the query in ``name.sql``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql_definition(name: str) -> bool:
    return name in _SQL_FILES


def read_sql_definition(name: str) -> str:
    """Return a job's reference query with all ``$name`` placeholders expanded."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$([a-z_]+)", lambda match: f"(\n{read_sql_definition(match[1])})", sql
    )
