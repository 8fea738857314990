"""Reference SQL implementations of the queries.

The statements target DuckDB and read views named after the input tables. They are unoptimised
(all-pairs joins, windows over a location's full history), so they suit small datasets only.
They serve as readable definitions and as an independent check of the Spark code.
"""

import re
from importlib.resources import files

_SQL_DIR = files("skytally.queries") / "sql"


def load_sql_definition(name: str) -> str:
    """Load `sql/<name>.sql`, recursively expanding each `{{other}}` placeholder into a subquery."""
    template = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql_definition(match[1])})", template
    )
