"""Helpers for comparing Spark results against DuckDB reference queries on the same tables."""

from __future__ import annotations

import math
from collections.abc import Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from moundworks.queries.definitions import get_sql_definition

Tables = str | Mapping[str, DataFrame]


def run_sql(query: str, tables: Tables) -> pa.Table:
    """Run a DuckDB query on a Parquet data directory or a mapping of table names to DataFrames."""
    with duckdb.connect() as connection:
        if isinstance(tables, str):
            for path in Path(tables).glob("*.parquet"):
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        else:
            for name, df in tables.items():
                connection.register("arriving", df.toArrow())
                connection.execute(f"CREATE TABLE {name} AS FROM arriving")
        return connection.sql(query).to_arrow_table()


def run_sql_definition(name: str, tables: Tables) -> list[dict]:
    return run_sql(get_sql_definition(name), tables).to_pylist()


def assert_matches_definition(result_df: DataFrame, name: str, tables: Tables) -> None:
    expected = run_sql(get_sql_definition(name), tables)
    assert_same_rows(result_df.select(*expected.column_names).toArrow(), expected)


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding errors."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    sort_columns = [
        field.name
        for field in sorted(
            actual.schema, key=lambda field: pa.types.is_floating(field.type)
        )
    ]

    def sort_rows(table: pa.Table) -> list[dict]:
        return sorted(
            table.to_pylist(),
            key=lambda row: [_sort_key(row[name]) for name in sort_columns],
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def _sort_key(value: object) -> tuple:
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (2, round(value, 9))
    return (0,) if value is None else (2, value)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-10)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right
