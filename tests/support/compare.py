"""Compare Spark results with DuckDB results or with each other, ignoring row order."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable
from datetime import datetime, timezone

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from ringside.schemas import INPUT_TABLES


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run `sql` in DuckDB with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[dict]:
    """Collect all rows as dictionaries, with timestamps in UTC regardless of the local time zone."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        {
            name: (
                value.astimezone(timezone.utc) if isinstance(value, datetime) else value
            )
            for name, value in row.items()
        }
        for row in table.to_pylist()
    ]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` (all by default) as a sorted list of tuples. Nulls sort first."""
    rows = (
        tuple(row.values()) for row in collect_rows(df.select(*columns or df.columns))
    )
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _collect_sorted_rows(
    result: DataFrame | pa.Table, free_json: Iterable[str]
) -> list[dict]:
    rows = collect_rows(result)
    for name in free_json:
        for row in rows:
            row[name] = json.dumps(
                json.loads(row[name], parse_int=float), sort_keys=True
            )

    def floats_last_key(row: dict) -> tuple:
        values = row.values()
        return [repr(value) for value in values if not isinstance(value, float)], [
            value for value in values if isinstance(value, float)
        ]

    return sorted(rows, key=floats_last_key)


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    free_json: Iterable[str] = (),
) -> None:
    """Assert that columns and rows match. Doubles use a tolerance because summation order affects rounding."""
    assert (
        actual.schema.names == expected.schema.names
    ), f"{actual.schema.names} instead of {expected.schema.names}"
    actual_rows = _collect_sorted_rows(actual, free_json)
    expected_rows = _collect_sorted_rows(expected, free_json)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        for name, value in actual_row.items():
            both_doubles = isinstance(value, float) and isinstance(
                expected_row[name], float
            )
            is_equal = (
                math.isclose(value, expected_row[name], abs_tol=1e-9)
                if both_doubles
                else value == expected_row[name]
            )
            assert (
                is_equal
            ), f"{name} is {value!r} instead of {expected_row[name]!r} in {expected_row}"
