"""Helpers for comparing Spark results with each other, with expected rows and with DuckDB."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps converted to naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [_strip_timezone(column).to_pylist() for column in table.columns]
    return sort_rows(zip(*columns))


def records(df: DataFrame) -> list[dict]:
    """Return the output of ``rows`` as dictionaries keyed by column name."""
    return [dict(zip(df.columns, row)) for row in rows(df)]


def sort_rows(unsorted_rows) -> list[tuple]:
    """Sort rows with nulls first. Floats come last in the sort key because they may differ slightly."""

    def sort_key(row: tuple):
        exact_key = [(v is not None, 0 if isinstance(v, float) else v) for v in row]
        return exact_key, [v for v in row if isinstance(v, float)]

    return sorted(map(tuple, unsorted_rows), key=sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert row-by-row equality, comparing floats with a tolerance of 1e-9."""
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB result of ``sql``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    assert [_strip_timezone(c).type for c in actual.columns] == [
        c.type for c in expected.columns
    ]
    assert_same_rows(rows(actual), rows(expected))


def utc(iso_timestamp: str) -> datetime:
    """Parse an ISO 8601 string as a timezone-aware UTC datetime for building input rows."""
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def _strip_timezone(column: pa.ChunkedArray) -> pa.ChunkedArray:
    return (
        column.cast(pa.timestamp("us"))
        if pa.types.is_timestamp(column.type)
        else column
    )


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
