"""Tests for profiling, sampling and approximate aggregates, using invariants and error bounds."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tallyhouse.operators import profiling, ranking
from tallyhouse.operators.combining import union_all
from tallyhouse.plans import buyers, deliveries, profiles
from tallyhouse.sources.schemas import EXPORT_SCHEMAS, RAW_EXPORTS
from tallyhouse.sql_statements import expand_sql
from tests.support import assert_same_rows, column, run_duckdb_query, rows


@pytest.fixture(params=["odd", "sample"])
def folder(request):
    return request.getfixturevalue(request.param)


def get_non_missing_values(data_dir, table_names):
    """Map each (table, column) to its row count and values, excluding null, NaN and infinity."""
    result = {}
    for table in table_names:
        for column_name, values in (
            pq.read_table(f"{data_dir}/{table}.parquet").to_pydict().items()
        ):
            non_null = [value for value in values if value is not None]
            non_missing = [
                x for x in non_null if not isinstance(x, float) or math.isfinite(x)
            ]
            result[table, column_name] = len(values), non_missing
    return result


def assert_close_count(estimate, exact):
    assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_column_profile(spark, folder):
    expected = get_non_missing_values(folder, RAW_EXPORTS)
    for row in profiles.column_profile(spark, folder).collect():
        row_count, values = expected.pop((row.table_name, row.column_name))
        assert f"{row.column_name} {row.data_type}" in EXPORT_SCHEMAS[row.table_name]
        assert (row.row_count, row.null_count) == (row_count, row_count - len(values))
        assert row.null_pct == pytest.approx(100 - 100 * len(values) / row_count)
        assert row.is_time_column == (
            "date" in row.column_name or "time" in row.column_name
        )
        if "id" in row.column_name:
            assert row.distinct_count == len(set(values))
            assert row.unique_pct == pytest.approx(100 * len(set(values)) / len(values))
        else:
            assert row.distinct_count is row.unique_pct is None
        truncated = Counter(
            value[:50] if isinstance(value, str) else value for value in values
        )
        assert (
            len(row.examples) == 3
            and Counter(map(type(values[0]), row.examples)) <= truncated
        )
    assert not expected


def test_column_examples_finds_sparse_values_at_end_of_table(spark):
    df = spark.range(5000).selectExpr(
        "IF(id > 4997, id, NULL) AS rare", "int(NULL) AS void"
    )
    assert profiling.column_examples(df) == {"rare": ["4998", "4999"], "void": []}


def test_id_uniqueness_is_zero_for_all_null_column(spark):
    df = spark.range(4).selectExpr("id % 2 AS a_id", "string(NULL) AS b_id")
    expected = [("a_id", 4, 2, 50.0), ("b_id", 0, 0, 0.0)]
    assert_same_rows(profiling.id_uniqueness(df, ["a_id", "b_id"]), expected)
    assert_same_rows(profiling.approx_id_uniqueness(df), expected)


def test_missing_value_report(spark, folder):
    expected = [
        (*key, row_count - len(values), 100 - 100 * len(values) / row_count)
        for key, (row_count, values) in get_non_missing_values(
            folder, EXPORT_SCHEMAS
        ).items()
        if len(values) < row_count
    ]
    assert_same_rows(profiles.missing_value_report(spark, folder), expected)


def test_top_values_counts_nulls_when_dropna_is_false(spark):
    df = spark.createDataFrame([(None,), (None,), ("b",), ("a",)], "x string")
    assert rows(ranking.top_values(df, "x", k=2, dropna=False)) == [
        (None, 2, 1),
        ("a", 1, 2),
    ]


def test_sample_orders_returns_distinct_source_rows(spark, odd):
    sql = "SELECT order_id, customer_id, order_status, purchase_date FROM {{parsed_orders}}"
    orders = set(run_duckdb_query(odd, expand_sql(sql)).fetchall())
    assert len(set(rows(profiles.sample_orders(spark, odd))) & orders) == 10
    assert set(rows(profiles.sample_orders(spark, odd, n=1000))) == orders


def test_sample_rows_is_uniform_and_independent_of_partitioning(spark):
    df = spark.range(10, numPartitions=1).selectExpr("string(id) AS id")
    shuffled_df = df.repartition(5)
    assert rows(ranking.sample_rows(df, "id", 3)) == rows(
        ranking.sample_rows(shuffled_df, "id", 3)
    )
    samples_df = union_all(ranking.sample_rows(df, "id", 5, seed) for seed in range(60))
    id_counts = Counter(column(samples_df, "id"))
    assert len(id_counts) == 10 and all(
        18 <= count <= 42 for count in id_counts.values()
    )


def test_approx_id_uniqueness(spark, folder):
    expected = get_non_missing_values(folder, RAW_EXPORTS)
    actual = rows(profiles.approx_id_uniqueness(spark, folder))
    assert len(actual) == 13
    for table, column_name, count, estimate, pct in actual:
        _, values = expected[table, column_name]
        assert estimate <= count == len(values) and pct == pytest.approx(
            100 * estimate / count
        )
        assert_close_count(estimate, len(set(values)))


def test_approx_monthly_buyers(spark, folder):
    sql = """SELECT customer_state, month_start, count(*), count(DISTINCT customer_unique_id)
             FROM {{period_orders}} JOIN raw_customers USING (customer_id)
             WHERE customer_state NOT NULL AND customer_unique_id NOT NULL
             GROUP BY CUBE (customer_state, month_start)"""
    expected = {
        row[:2]: row[2:] for row in run_duckdb_query(folder, expand_sql(sql)).fetchall()
    }
    for state, month, order_count, estimate in rows(
        buyers.approx_monthly_buyers(spark, folder)
    ):
        exact_order_count, exact_buyer_count = expected.pop((state, month))
        assert order_count == exact_order_count
        assert_close_count(estimate, exact_buyer_count)
    assert not expected


def test_approx_delivery_quantiles(spark, folder):
    sql = """SELECT customer_state, list(delivery_days ORDER BY delivery_days)
             FROM {{parsed_orders}} LEFT JOIN raw_customers USING (customer_id)
             WHERE delivery_days NOT NULL GROUP BY 1"""
    expected = dict(run_duckdb_query(folder, expand_sql(sql)).fetchall())
    for state, n, *estimates in rows(
        deliveries.approx_delivery_quantiles(spark, folder)
    ):
        days = expected.pop(state)
        assert (
            n == len(days)
            and estimates == sorted(estimates)
            and set(estimates) <= set(days)
        )
        for percentile, estimate in zip(deliveries.PERCENTILES, estimates):
            min_rank = bisect_left(days, estimate) + 1
            max_rank = bisect_right(days, estimate)
            rank_tolerance = 0.005 * n + 1
            assert (
                min_rank - rank_tolerance
                <= percentile / 100 * n
                <= max_rank + rank_tolerance
            )
    assert not expected
