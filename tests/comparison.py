"""Helpers for comparing Spark results with DuckDB or expected rows, and inspecting query plans."""

from __future__ import annotations

import math
from functools import partial
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from hiremart import Warehouse
from hiremart.session import run_concurrently

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "VARCHAR[]": "array<string>",
    "INTEGER[]": "array<int>",
    "BIGINT[]": "array<bigint>",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB with a view for each ``<table>.parquet`` in ``data_dir``."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{pattern}'")
    return connection


def _sort_key(row: tuple) -> tuple[str, list[float]]:
    """Sort by non-float values first, so that floating-point error can't change the order."""
    exact_values = [value for value in row if not isinstance(value, float)]
    return repr(exact_values), [value for value in row if isinstance(value, float)]


def rows_of(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``frame``, or only the given columns, as tuples in a deterministic order."""
    return sorted(
        map(tuple, frame.select(*(columns or ["*"])).collect()), key=_sort_key
    )


def _same_value(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-9)
    return left == right


def assert_rows(frame: DataFrame, expected: list[tuple]) -> None:
    """Assert that ``frame`` contains exactly the ``expected`` rows, in any order."""
    actual = rows_of(frame)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(frame: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``frame`` has the schema and rows of ``query`` run in DuckDB on ``data_dir``."""
    with connect(data_dir) as connection:
        result = connection.sql(query)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        assert frame.dtypes == list(zip(result.columns, types))
        assert_rows(frame, result.fetchall())


def sql_rows(query: str, data_dir: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(query).fetchall()


def collect_tables(warehouse: Warehouse) -> dict[str, list[tuple]]:
    """Collect the declared columns of every table in a small warehouse, keyed by table name."""
    read_tasks = [
        partial(rows_of, warehouse.table(table), *table.columns)
        for table in warehouse.layout
    ]
    return dict(
        zip(
            [table.name for table in warehouse.layout],
            run_concurrently(warehouse.spark, read_tasks),
        )
    )


def explain_plan(frame: DataFrame) -> str:
    """Return the query plan that ``frame.explain("formatted")`` prints."""
    return frame.sparkSession._jvm.PythonSQLUtils.explainString(
        frame._jdf.queryExecution(), "formatted"
    )


def components_of(edges: list[tuple[int, int]]) -> dict[int, set[int]]:
    """Map each node to its connected component, which includes the node itself."""
    components: dict[int, set[int]] = {}
    for a, b in edges:
        if b not in components.setdefault(a, {a}):
            merged = components[a] | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
    return components
