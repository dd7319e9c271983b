"""Helpers for comparing results."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect all rows of a DataFrame as dictionaries."""
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect rows into a dictionary indexed by the key columns, asserting the key is unique."""
    rows = collect_rows(df)
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(map(row.get, keys)): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{keys} is not unique"
    return rows_by_key


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of a DataFrame."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def run_sql(statement: str, data_dir: str) -> list[dict]:
    """Run a SQL statement in DuckDB, with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect(config={"threads": 1}) as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            source = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{source}')"
            )
        cursor = connection.execute(statement)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert rows and column order match, ignoring row order, with a float tolerance of 1e-10."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} are not {list(expected_row)}"
        differences = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_equal(actual_row[name], expected_row[name])
        }
        assert not differences, f"(actual, expected) = {differences} in {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row: dict) -> list[str]:
    return [str(value) for value in row.values() if not isinstance(value, float)]


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-10)
    return actual == expected
