"""Check that every job with a reference SQL query returns the same result as that query."""

from __future__ import annotations

import pytest

from tallyhouse.catalog import all_jobs
from tallyhouse.sql_statements import sql_statements
from tests.support import assert_matches_sql

JOBS = all_jobs()
REFERENCE_QUERIES = sql_statements()

# Physical operators that run outside the JVM or compare every pair of rows.
UNSCALABLE_OPERATORS = (
    "EvalPython",
    "InPandas",
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
)

# Jobs that return rows even when the input is empty.
FIXED_SHAPE_JOBS = (
    "build_economic_indicators",
    "category_lookup_audit",
    "day_24_attribution",
    "day_24_segment_boxes",
    "delivery_performance",
    "describe_numeric",
    "geolocation_duplicate_profile",
    "geolocation_duplicate_summary",
    "metro_coverage",
    "order_time_range",
    "payday_lift_study",
    "payment_summary",
    "refresh_and_validate_warehouse",
    "uncategorised_product_completeness",
    "warehouse_summary",
    "zip_coverage",
)


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_matches_sql_on_edge_cases(spark, odd, name):
    assert_matches_sql(JOBS[name](spark, odd), odd, REFERENCE_QUERIES[name])


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_matches_sql_on_sample_exports_with_scalable_plan(
    spark, small_sample, name, capsys
):
    result_df = JOBS[name](spark, small_sample)
    assert_matches_sql(result_df, small_sample, REFERENCE_QUERIES[name])
    result_df.explain()
    plan = capsys.readouterr().out
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []


@pytest.mark.parametrize("name", FIXED_SHAPE_JOBS)
def test_matches_sql_on_empty_exports(spark, empty, name):
    result_df = JOBS[name](spark, empty)
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, empty, REFERENCE_QUERIES[name])
