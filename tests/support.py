"""Shared test helpers."""

from __future__ import annotations

import csv
import json
import math
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest

from lendscope.plans.sql import load_statement


class SimulatedFailure(Exception):
    """Raised to simulate a failure partway through a job."""


@contextmanager
def stop_at(step: str):
    """Patch the function named by ``step`` to raise SimulatedFailure and assert that the block raises it."""
    with mock.patch(step, side_effect=SimulatedFailure), pytest.raises(
        SimulatedFailure
    ):
        yield


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_sql(sql: str, data_dir) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def run_named_sql(name: str, data_dir) -> pa.Table:
    """Run one of the library's SQL statements in DuckDB and return the result."""
    return run_sql(load_statement(name), data_dir)


def assert_same_rows(actual, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order.

    Doubles are compared with a tolerance, and snapshot payloads are compared as parsed JSON.
    """
    actual = actual if isinstance(actual, pa.Table) else actual.toArrow()
    assert [(field.name, _normalize_type(field.type)) for field in actual.schema] == [
        (field.name, _normalize_type(field.type)) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _values_equal(
            actual_row, expected_row
        ), f"\n{actual_row}\n{expected_row}"


def collect_by_key(df, key: str = "loan_id") -> dict:
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def read_csv_rows(report_dir) -> list[dict[str, str]]:
    """Read a report's rows with the standard library CSV parser."""
    rows = []
    for path in sorted(Path(report_dir).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            rows.extend(csv.DictReader(file))
    return rows


def get_executed_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_stats(df) -> list[tuple[set[str], int]]:
    """Return the columns and row count of each shuffle.

    Runs with adaptive query execution disabled, since it would remove some shuffles from the plan.
    """
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = df.select("*")
        df.toArrow()
    shuffles = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        nodes += map(node.children().apply, range(node.children().size()))
        if node.nodeName() == "Exchange":
            shuffles.append(
                (
                    set(node.schema().fieldNames()),
                    node.metrics().apply("shuffleRecordsWritten").value(),
                )
            )
    return shuffles


def _normalize_type(dtype: pa.DataType) -> str:
    return f"list<{dtype.value_type}>" if pa.types.is_list(dtype) else str(dtype)


def _sorted_rows(table: pa.Table) -> list[dict]:
    sort_columns = [
        field.name
        for field in table.schema
        if "double" not in _normalize_type(field.type)
    ]
    rows = sorted(
        table.to_pylist(), key=lambda row: [repr(row[name]) for name in sort_columns]
    )
    for row in rows:
        if "snapshot_payload" in row:
            row["snapshot_payload"] = _try_parse_json(row["snapshot_payload"])
    return rows


def _try_parse_json(text):
    try:
        return json.loads(text, parse_constant=str)
    except (TypeError, ValueError):
        return text


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            _values_equal(left[name], right[name]) for name in left
        )
    return left == right
