"""Helpers for comparing Spark results with DuckDB results or expected rows."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

# Maps DuckDB type names to Spark type names where they differ.
_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp with time zone": "timestamp",
}


def _row_sort_key(row: tuple) -> tuple:
    """Sort nulls first and use floats only as tiebreakers, since engines may differ in the last digits."""
    exact_key = [
        (value is not None, 0 if value is None or isinstance(value, float) else value)
        for value in row
    ]
    return exact_key, [value for value in row if isinstance(value, float)]


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        ).to_pylist()
        for column in table.columns
    ]
    return sorted(zip(*columns), key=_row_sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with timestamps as naive UTC datetimes."""
    return _to_sorted_rows((df.select(*columns) if columns else df).toArrow())


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows_equal(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that both lists contain the same rows, including duplicates, in any order."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_in_duckdb(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a query on the tables in ``data_dir`` and return its (column name, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.execute(sql)
        types = [
            (name, str(data_type).lower()) for name, data_type, *_ in result.description
        ]
        return [
            (name, _SPARK_TYPES.get(data_type, data_type)) for name, data_type in types
        ], result.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame's columns, types and rows match the DuckDB query result."""
    columns, expected = run_in_duckdb(sql, data_dir)
    assert_rows_equal(collect_sorted_rows(df), expected)
    assert (
        df.dtypes == columns
    ), f"only one side has {sorted(set(df.dtypes) ^ set(columns))}"
