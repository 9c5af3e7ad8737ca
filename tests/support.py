"""Shared test helpers for comparing DataFrame results."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import duckdb
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.schemas import EXPORT_SCHEMAS


def rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def column(df: DataFrame, name: str) -> list:
    return [row[0] for row in df.select(name).collect()]


def with_read_counter(df: DataFrame, counter: Accumulator) -> DataFrame:
    """Return the rows of `df` unchanged, incrementing `counter` each time a row is read."""

    def count_read() -> bool:
        counter.add(1)
        return True

    return df.filter(F.udf(count_read, "boolean").asNondeterministic()())


def run_duckdb_query(export_dir: str, sql: str) -> duckdb.DuckDBPyConnection:
    """Run SQL in DuckDB against the Parquet exports in `export_dir`."""
    connection = duckdb.connect()
    for name in EXPORT_SCHEMAS:
        connection.read_parquet(f"{export_dir}/{name}.parquet").create_view(name)
    return connection.execute(sql)


def _sort_rows(records: Sequence[Sequence]) -> list[Sequence]:
    """Sort by non-float values first so floating-point error does not affect the order."""

    def sort_key(row: Sequence) -> tuple:
        exact_values = ["" if isinstance(value, float) else str(value) for value in row]
        return exact_values, [
            f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted(records, key=sort_key)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual: DataFrame, expected: Sequence[Sequence]) -> None:
    """Assert that rows match in any order, comparing floats to eight significant digits."""
    actual_rows = rows(actual)
    assert len(actual_rows) == len(
        expected
    ), f"{len(actual_rows)} rows instead of {len(expected)}"
    for row, expected_row in zip(_sort_rows(actual_rows), _sort_rows(expected)):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"


def assert_matches_sql(actual: DataFrame, export_dir: str, sql: str) -> None:
    result = run_duckdb_query(export_dir, sql)
    assert actual.columns == [name for name, *_ in result.description]
    assert_same_rows(actual, result.fetchall())


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
