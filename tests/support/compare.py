"""Helpers for running DuckDB SQL on Parquet tables and comparing results, ignoring row order."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from skytally.sources.exports import get_current_revision


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    assert _get_column_types(actual) == _get_column_types(expected), (
        _get_column_types(actual),
        _get_column_types(expected),
    )
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or row == _approx_row(
            expected_row
        ), f"got {row}, wanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, wanted {len(expected_rows)}"


def values(df, *columns: str) -> list:
    """Collect the given columns in row order, as tuples or as scalars for a single column."""
    rows = [tuple(row[name] for name in columns) for row in df.collect()]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _approx_row(row: tuple) -> tuple:
    return tuple(
        pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v for v in row
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    # Compare dates as strings because Python cannot represent dates before year 1.
    columns = [
        c.cast(pa.string()) if pa.types.is_date(c.type) else c for c in table.columns
    ]
    return sorted(zip(*(column.to_pylist() for column in columns)), key=sort_key)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the current revision of an export as a downstream consumer would."""
    return spark.read.load(get_current_revision(spark, path), Path(path).suffix[1:])
