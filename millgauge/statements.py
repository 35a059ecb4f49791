"""Independent DuckDB SQL reference queries that define each job's expected output from the input tables.

A job's query is in ``sql/<job>.sql`` next to its code. ``{{name}}`` is a placeholder for the subquery in
``plans/sql/parts/<name>.sql``. The queries favour readability over speed; the tests compare job output against them.
"""

import re
from importlib.resources import files


def load_statements() -> dict[str, str]:
    """Return the fully expanded SQL of every job that has a reference query, keyed by job name."""
    entries = [
        file
        for package in ("plans", "streaming")
        for file in (files("millgauge") / package / "sql").iterdir()
    ]
    return {
        file.name.removesuffix(".sql"): expand_sql_fragments(file.read_text("utf-8"))
        for file in entries
        if file.is_file()
    }


def expand_sql_fragments(sql: str) -> str:
    """Recursively replace each ``{{name}}`` placeholder in ``sql`` with its shared subquery."""
    fragments_dir = files("millgauge") / "plans" / "sql" / "parts"
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"({expand_sql_fragments((fragments_dir / f'{match[1]}.sql').read_text('utf-8'))})",
        sql,
    )
