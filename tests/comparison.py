"""Compare Spark results with DuckDB results or plain Python rows, ignoring row order."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

TABLES = (
    "bronze_claims",
    "silver_claims",
    "claim_messages",
    "member_coverage",
    "quality_rules",
)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against an extract's tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            # Use a table, not a view: Parquet statistics omit NaN, which breaks range filter pushdown.
            connection.execute(f"CREATE TABLE {table} AS FROM '{files}'")
        return pa.table(connection.sql(query).arrow())


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: str) -> int:
    """Assert that column names, types and rows match the query result, and return the row count."""
    expected = run_sql(query, data_dir)
    assert (
        actual_df.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(rows_of(actual_df), _to_tuples(expected))
    return expected.num_rows


def rows_of(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` (all by default) as sorted tuples, with timestamps as naive UTC."""
    return sorted(_to_tuples(frame.select(*columns or "*").toArrow()), key=_sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert multiset equality, treating NaNs as equal and comparing floats with a tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(
        zip(
            *(
                [_normalize_value(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def _normalize_value(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime)
        else value
    )


def _sort_key(row: tuple) -> list[tuple]:
    def value_sort_key(value) -> tuple:
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.7g}"))
        if isinstance(value, list | dict):
            return (1, repr(value))
        return (0, 0) if value is None else (1, value)

    return [value_sort_key(value) for value in row]


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=2e-9)
    return got == wanted
