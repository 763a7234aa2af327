"""Helpers for comparing Spark results with reference SQL run by DuckDB on the same tables."""

import math
from collections.abc import Iterable, Sequence
from functools import cache

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "yellow_trips",
    "green_trips",
    "taxi_zones",
    "listing_pages",
    "products",
    "shop_users",
    "shop_orders",
    "reviews",
    "dump_lines",
)

_SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


@cache
def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection loaded with the tables in ``data_dir``.

    Uses tables rather than views because Parquet scans rely on statistics that exclude NaN.
    """
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(
            f"CREATE TABLE {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def query(data_dir: str, sql: str) -> list[tuple]:
    """Run a SQL query against the tables in ``data_dir`` and return its rows."""
    return connect(data_dir).cursor().sql(sql).fetchall()


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the SQL result, ignoring row order."""
    expected = connect(data_dir).cursor().sql(sql)
    types = [
        _SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
        for dtype in expected.types
    ]
    assert actual.dtypes == list(zip(expected.columns, types, strict=True))
    assert_same_rows(actual.collect(), expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates.

    NaNs compare equal, and other floats use a tolerance to allow for summation order.
    """
    if isinstance(actual, DataFrame):
        actual = actual.collect()
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"
    for got, wanted in zip(actual, expected, strict=True):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.9e}" if isinstance(value, float) else "" for value in row
    ]
