"""Test helpers for comparing DataFrames with SQL results and plain Python rows."""

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillroll.sources.tables import Table


def run_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the Parquet tables in `data_dir` and return column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in statement:
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(file_pattern)).create_view(path.stem)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, converting timestamps to naive UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(
        zip(*[map(_normalise_value, column.to_pylist()) for column in table.columns])
    )


def count_rows_per_day(table: Table) -> dict:
    """Count rows per partition by loading the table path directly, bypassing `Table.read`."""
    stored_df = table.spark.read.load(
        table.path, table.file_format.name, **table.file_format.options
    )
    return dict(stored_df.groupBy(table.partition).count().collect())


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=lambda row: [_sort_key(value) for value in row])


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, counting duplicates, with a float tolerance of 1e-12."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows where {len(expected)} are expected"


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that the DataFrame matches the SQL result on the columns the query returns."""
    columns, expected = run_sql(statement, data_dir)
    assert [name for name in df.columns if name in columns] == columns
    assert_same_rows(collect_sorted_rows(df, *columns), expected)


def _normalise_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(value):
    if value is None:
        return (0, 0)
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.10g}"))
    return (1, repr(value) if isinstance(value, list | dict) else value)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-12)
    return actual == expected
