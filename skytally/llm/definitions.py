"""DuckDB reference SQL that specifies and independently verifies the results of some queries."""

from importlib.resources import files


def load_sql_definition(name: str) -> str:
    """Load `sql/<name>.sql`, a query over the `documents` view intended for small datasets."""
    return (files("skytally.llm") / "sql" / f"{name}.sql").read_text(encoding="utf-8")
