"""Run DuckDB queries against a snapshot directory and compare the results with Spark's."""

import json
from datetime import datetime
from fractions import Fraction
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest


def run_sql(statement: str, snapshot_dir) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(snapshot_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(actual: pa.Table, statement: str, snapshot_dir) -> None:
    """Assert rows match on the query's columns, in any order. Compare payloads as JSON and floats approximately."""
    expected = run_sql(statement, snapshot_dir)
    actual_rows = _sorted_rows(actual.select(expected.column_names))
    expected_rows = _sorted_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        approx_row = [
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        ]
        assert actual_row == approx_row, f"{actual_row} instead of {expected_row}"


def parse_json_lossless(text: str):
    """Parse JSON without losing numeric precision."""
    return json.loads(text, parse_int=Fraction, parse_float=Fraction)


def _sorted_rows(table: pa.Table) -> list[list]:
    rows = [
        [_normalize_value(name, value) for name, value in row.items()]
        for row in table.to_pylist()
    ]
    return sorted(
        rows,
        key=lambda row: [repr(value) for value in row if not isinstance(value, float)],
    )


def _normalize_value(column_name: str, value):
    if column_name == "payload":
        return json.dumps(
            parse_json_lossless(value or "null"), sort_keys=True, default=repr
        )
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value
