"""Tests for cleaning, delivery metrics, constraints and data quality checks on handwritten rows."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from tallyhouse.operators import checks, cleaning, constraints
from tallyhouse.operators.constraints import ForeignKey, PrimaryKey
from tallyhouse.operators.delivery import add_delivery_metrics
from tallyhouse.operators.states import enrich_states
from tallyhouse.period import Period
from tallyhouse.sources.schemas import EXPORT_SCHEMAS
from tests.support import assert_same_rows, column, rows


def test_delivery_metrics_around_estimated_delivery_date(spark):
    estimated_delivery = "2018-01-10 00:00:00"
    cases = {
        ("2018-01-03 01:00:00", estimated_delivery): (1, -7, 1),
        ("2018-01-09 18:00:00", estimated_delivery): (7, -1, 1),
        ("2018-01-10 23:59:00", estimated_delivery): (9, 0, 1),
        ("2018-01-11 00:00:00", estimated_delivery): (9, 1, 0),
        ("2018-01-01 20:00:00", estimated_delivery): (None, -9, 1),
        ("2018-01-03 01:00:00", None): (1, None, 0),
        (None, estimated_delivery): (None, None, None),
    }
    raw_orders = [
        ("o", "c", "delivered", "2018-01-01 23:00:00", None, None, *case)
        for case in cases
    ]
    metrics = add_delivery_metrics(
        spark.createDataFrame(raw_orders, EXPORT_SCHEMAS["raw_orders"])
    )
    assert [row[-3:] for row in rows(metrics)] == list(cases.values())


def test_strict_parsing_accepts_null_and_raises_on_malformed_timestamp(spark):
    df = spark.createDataFrame([(None,), ("soon",)], "due string")
    assert rows(
        cleaning.parse_timestamps(df.filter("due IS NULL"), ["due"], strict=True)
    )
    with pytest.raises(PySparkException, match="Unreadable time in due: soon"):
        cleaning.parse_timestamps(df, ["due"], strict=True).collect()


def test_conform_columns_renames_adds_and_drops_columns(spark):
    df = spark.createDataFrame(
        [(1, "2017-05-06", "x")], "n int, day string, extra string"
    )
    conformed = cleaning.conform_columns(
        df, "date date, gap int, n bigint", {"day": "date"}
    )
    assert conformed.dtypes == [("date", "date"), ("gap", "int"), ("n", "bigint")]
    assert rows(conformed) == [(date(2017, 5, 6), None, 1)]


def test_enrich_states_joins_statistics_from_separate_tables(spark):
    states = spark.createDataFrame(
        [("SP", 10), ("XA", 8)], ["state_code", "population_2017"]
    )
    areas = spark.createDataFrame([("SP", 4.0)], "state_code string, area_km2 double")
    gdp = spark.createDataFrame(
        [("XA", 30.0)], "state_code string, gdp_per_capita_2017 double"
    )
    assert_same_rows(
        enrich_states(states, areas, gdp),
        [
            ("SP", 10, 4.0, None, 2.5, "Lower-Middle", 1),
            ("XA", 8, None, 30.0, None, "Upper-Middle", 0),
        ],
    )


def test_violations_are_reported_once_and_nulls_pass_check_constraints(spark):
    cases = {
        (1, "a", 3): [],
        (2, None, None): ["score"],
        (3, "a", 1): ["primary_key"],
        (3, "z", 9): ["primary_key", "kind", "score"],
        (None, "a", 5): ["primary_key"],
    }
    rules = [
        PrimaryKey(("id",)),
        ForeignKey("kind", "kinds", "name"),
        constraints.one_of("kind", ("a", "b")),
        constraints.not_null("score"),
        constraints.in_range("score", 1, 5),
    ]
    df = spark.createDataFrame(list(cases), "id int, kind string, score int")
    parent_tables = {"kinds": spark.createDataFrame([("a",)], "name string")}
    validated_df = constraints.enforce_constraints(df, rules, parent_tables.get)
    assert_same_rows(
        validated_df, [(*row, violations) for row, violations in cases.items()]
    )


def test_each_check_type_passes_valid_data_and_flags_invalid_data(spark):
    schema = "id int, parent int, score int, seen timestamp_ntz"
    valid_rows = [(1, 1, 5, datetime(2017, 12, 31, 23, 59)), (2, 1, None, None)]
    invalid_rows = [
        (1, None, 6, datetime(2018, 1, 1)),
        (1, 7, 0, None),
        (2, 1, 3, None),
    ]
    tables = {
        "good": spark.createDataFrame(valid_rows, schema),
        "bad": spark.createDataFrame(invalid_rows, schema),
    }

    def build_suite(table_name):
        return [
            checks.check_row_count(table_name, 2, 2),
            checks.check_orphans(table_name, ForeignKey("parent", "good", "id")),
            checks.check_not_null(table_name, "parent"),
            checks.check_unique_key(table_name, "id"),
            checks.check_value_range(table_name, "score", 1, 5),
            checks.check_outlier_budget(table_name, "id", 2, 9, budget=2),
            checks.check_date_range(
                table_name, "seen", Period.parse("2017-01-01..2017-12-31")
            ),
        ]

    assert (
        column(checks.run_checks(spark, tables.get, build_suite("good")), "status")
        == ["PASS"] * 7
    )
    assert_same_rows(
        checks.run_checks(spark, tables.get, build_suite("bad")),
        [
            ("row_count", "bad", 3, "FAIL"),
            ("orphans", "bad.parent", 2, "FAIL"),
            ("nulls", "bad.parent", 1, "FAIL"),
            ("duplicates", "bad.id", 1, "FAIL"),
            ("range", "bad.score", 2, "FAIL"),
            ("range", "bad.id", 2, "REVIEW"),
            ("range", "bad.seen", 1, "REVIEW"),
        ],
    )


def test_duplicate_and_null_parent_keys_do_not_affect_orphan_count(spark):
    ids = {"parent": [1, 1, 1, 2, None], "child": [1, 1, 3, 3, None], "childless": []}
    tables = {
        name: spark.createDataFrame(list(zip(ids[name])), "id int") for name in ids
    }
    foreign_key = ForeignKey("id", "parent", "id")
    suite = [
        checks.check_unique_key("parent", "id"),
        checks.check_orphans("child", foreign_key),
        checks.check_orphans("childless", foreign_key),
    ]
    assert column(checks.run_checks(spark, tables.get, suite), "observed") == [3, 3, 0]
