"""Edge-case tests for column expressions."""

from __future__ import annotations

import math
import sys
from datetime import date, datetime
from decimal import Decimal
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import distributions, geo, numbers, times
from tallyhouse.functions.text import fold_text
from tallyhouse.period import Period
from tests import brute_force
from tests.marketplace import MALFORMED_TIMESTAMPS
from tests.support import column


@pytest.fixture
def evaluate(spark):
    def evaluate(function, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
        return [row[0] for row in df.select(function("x")).collect()]

    return evaluate


def test_parse_time_accepts_only_valid_timestamps_in_exact_format(evaluate):
    assert set(evaluate(times.parse_time, [None, *MALFORMED_TIMESTAMPS])) == {None}
    leap_day = datetime(2016, 2, 29, 23, 59, 59)
    assert evaluate(times.parse_time, ["2016-02-29 23:59:59"]) == [leap_day]


def test_whole_days_between_rounds_down_and_ignores_dst(evaluate):
    start = times.parse_time(F.lit("2017-10-14 00:30:00"))
    cases = {
        "2017-10-13 18:30:00": -1,
        "2017-10-15 00:29:59": 0,
        "2017-10-15 00:30:00": 1,
        "2017-10-16 00:30:00": 2,
    }
    actual = evaluate(
        lambda x: times.whole_days_between(start, times.parse_time(x)), cases
    )
    assert actual == list(cases.values())


def test_parse_day_first_date_accepts_only_valid_dd_mm_yyyy(evaluate):
    texts = ["02/03/2017", "2/3/2017", "31/02/2017", "2017-03-02"]
    assert evaluate(times.parse_day_first_date, texts) == [
        date(2017, 3, 2),
        None,
        None,
        None,
    ]


def test_parse_number_accepts_only_finite_decimal_or_scientific_values(evaluate):
    assert evaluate(numbers.parse_number, ["-1.5", "2E3", ".5", "0"]) == [
        -1.5,
        2000,
        0.5,
        0,
    ]
    invalid_values = ["", "NaN", "Infinity", "1e999", "1,5", "1d", "0x10", None]
    assert set(evaluate(numbers.parse_number, invalid_values)) == {None}


def test_parse_whole_number_preserves_precision(evaluate):
    texts = ["4.0", "-3", "9007199254740993.0", "4.5", "x"]
    assert evaluate(numbers.parse_whole_number, texts) == [
        4,
        -3,
        9007199254740993,
        None,
        None,
    ]


def test_money_rounds_half_away_from_zero_and_treats_missing_as_zero(evaluate):
    amounts = [1.005, -1.005, None, math.nan, math.inf]
    expected = [Decimal("1.01"), Decimal("-1.01"), 0, 0, 0]
    assert evaluate(numbers.money, amounts, "double") == expected


def test_fold_text_matches_unicode_decomposition_for_every_character(evaluate):
    characters = "".join(
        chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c <= 0xDFFF
    )
    texts = [
        characters[start : start + 256] for start in range(0, len(characters), 256)
    ]
    assert evaluate(fold_text, texts) == [brute_force.fold(text) for text in texts]


def test_normal_quantile_is_accurate_in_centre_and_tails(spark):
    probabilities = [1e-15, 1e-9, 0.01, 0.075, 0.3, 0.5, 0.93, 1 - 1e-12]
    expected = [NormalDist().inv_cdf(p) for p in probabilities]
    df = spark.createDataFrame(zip(probabilities), "share double")
    actual = column(distributions.with_normal_quantile(df, "z", F.col("share")), "z")
    assert actual == pytest.approx(expected, rel=1e-14)


@pytest.mark.parametrize("freedom", [(1, 1), (1, 700), (6, 40)])
def test_f_upper_tail_matches_numerical_integration(evaluate, freedom):
    values = [0.0, 1e-9, 0.4, 1.0, 3.7, 25.0]
    dof_between, dof_within = map(F.lit, freedom)
    actual = evaluate(
        lambda f: distributions.f_upper_tail(f, dof_between, dof_within),
        values,
        "double",
    )
    assert actual == pytest.approx(
        [brute_force.f_survival_function(f, *freedom) for f in values], rel=1e-9
    )


def test_t_p_value_converges_to_normal_for_large_samples(evaluate):
    actual = evaluate(
        lambda t: distributions.t_two_sided_p_value(t, F.lit(10**10)),
        [0.1, -2.0],
        "double",
    )
    assert actual == pytest.approx(
        [2 * NormalDist().cdf(-t) for t in (0.1, 2.0)], rel=1e-5
    )


def test_great_circle_distance_along_equator(evaluate):
    zero = F.lit(0)
    actual = evaluate(
        lambda x: geo.great_circle_km(zero, zero, zero, x), [0, 90, 180, None], "int"
    )
    quarter_circumference = math.pi * geo.EARTH_RADIUS_KM / 2
    assert actual == pytest.approx(
        [0, quarter_circumference, 2 * quarter_circumference, None]
    )


def test_period_is_inclusive_and_rejects_end_before_start():
    assert Period.parse("2016-09-04..2018-10-17").days == 774
    with pytest.raises(ValueError, match="before it starts"):
        Period.parse("2018-01-02..2018-01-01")
