"""Tests for calendar rules, daily time series gap filling and derived features."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from dateutil.easter import easter
from pyspark.sql import functions as F

from tallyhouse.functions import series
from tallyhouse.operators import calendar, holidays, indicators
from tallyhouse.period import Period
from tallyhouse.plans.dimensions import build_economic_indicators
from tallyhouse.plans.indicators import indicator_observations
from tests.marketplace import feed
from tests.support import assert_same_rows, column, rows

FIRST_WEEK = Period.parse("2017-01-01..2017-01-07")


@pytest.fixture
def daily(spark):
    """Return a factory that builds a single time series from values on consecutive days."""

    def make_daily_series(values, start=FIRST_WEEK.start):
        records = [
            ("s", start + timedelta(days=n), value) for n, value in enumerate(values)
        ]
        return spark.createDataFrame(
            records, "series_name string, date date, value double"
        )

    return make_daily_series


def test_calendar_flag_totals_for_analysis_period(spark):
    calendar_df = calendar.build_calendar_with_candidates(
        holidays.national_holidays(spark)
    )
    totals = dict(
        rows(calendar.summarize_calendar(calendar_df).select("feature", "day_count"))
    )
    assert sum(totals.pop(season) for season in calendar.SEASONS) == 774
    assert totals == {
        "is_holiday": 24,
        "is_carnival": 4,
        "is_weekend": 221,
        "is_friday": 110,
        "christmas_season": 62,
        "is_back_to_school": 42,
        "is_first_3_days": 75,
        "is_day_1": 25,
        "is_mid_month": 78,
        "is_last_3_days": 75,
        "is_day_24_non_december": 23,
        "is_major_event": 33,
        "is_shopping_holiday": 8,
    }


def test_shopping_holidays_use_default_rules_unless_overridden(spark):
    date_spine = calendar.build_date_spine(
        spark, Period.parse("2019-01-01..2019-12-31")
    )

    def get_flagged_dates(dates):
        flagged_df = calendar.shopping_holidays(date_spine, dates).filter(
            "is_shopping_holiday = 1"
        )
        return [f"{day:%m-%d}" for day in column(flagged_df, calendar.DATE)]

    assert get_flagged_dates(None) == ["05-12", "08-11", "11-22", "12-25"]
    assert get_flagged_dates([date(2019, 11, 29)]) == ["11-29"]


def test_easter_matches_dateutil_for_five_centuries(spark):
    years = holidays.with_easter(spark.range(1800, 2300).selectExpr("int(id) AS year"))
    assert rows(years) == [(year, easter(year)) for year in range(1800, 2300)]


def test_holidays_on_same_date_are_merged(spark):
    holiday_rows = rows(holidays.national_holidays(spark, 2000, 2000))
    assert len(holiday_rows) == 10
    assert (date(2000, 4, 21), "Good Friday; Tiradentes' Day") in holiday_rows


SERIES_WITH_GAPS = [None, 3.0, None, None, 6.0, None]


@pytest.mark.parametrize(
    ("feature", "values", "expected"),
    [
        (series.forward_fill, SERIES_WITH_GAPS, [None, 3, 3, 3, 6, 6]),
        (series.backward_fill, SERIES_WITH_GAPS, [3, 3, 6, 6, 6, None]),
        (series.interpolate_linear, SERIES_WITH_GAPS, [None, 3, 4, 5, 6, 6]),
        (series.pct_change, [2.0, 3.0, 3.0, 0.0, 1.0], [None, 0.5, 0, -1, None]),
        (
            series.rolling_std,
            [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0],
            [None] * 6 + [2.160247],
        ),
        (series.rolling_std, [0.1] * 7 + [None], [None] * 6 + [0, None]),
        (series.rolling_mean, [2.0] * 30 + [32.0], [None] * 29 + [2, 3]),
        (series.change_flag, [14.0, 14.0, 13.0], [1, 0, 1]),
        (series.above_median, [1.0, 2.0, 2.0, 10.0], [0, 0, 0, 1]),
    ],
)
def test_series_features(daily, feature, values, expected):
    result_df = daily(values).withColumn("feature", feature("value")).orderBy("date")
    assert column(result_df, "feature") == pytest.approx(expected)


@pytest.mark.parametrize(
    ("frequency", "fill"),
    [("daily", series.interpolate_linear), ("monthly", series.forward_fill)],
)
def test_fill_daily_gaps_matches_separate_align_and_fill_steps(daily, frequency, fill):
    observations = (
        daily(SERIES_WITH_GAPS).dropna().withColumn("frequency", F.lit(frequency))
    )
    aligned = indicators.align_daily_series(observations, FIRST_WEEK)
    assert column(aligned.orderBy("date"), "value") == [*SERIES_WITH_GAPS, None]
    for fill_fn in (fill, series.backward_fill):
        aligned = aligned.withColumn("value", fill_fn("value"))
    filled = indicators.fill_daily_gaps(observations, FIRST_WEEK)
    assert_same_rows(filled["date", "value"], rows(aligned["date", "value"]))


def test_asof_series_uses_pre_period_observations_only_when_seeded(daily):
    observations = daily(
        [1.0, 2.0, None, None, None, 5.0], start=date(2016, 12, 29)
    ).dropna()

    def get_asof_values(df):
        return column(indicators.asof_series(df, FIRST_WEEK).orderBy("date"), "value")

    assert get_asof_values(observations) == [None, None, 5, 5, 5, 5, 5]
    assert get_asof_values(indicators.seed_from_history(observations, FIRST_WEEK)) == [
        2,
        2,
        5,
        5,
        5,
        5,
        5,
    ]


def test_keeps_latest_valid_revision_and_reports_failed_feeds(spark, exports, caplog):
    revised = feed(
        "revised", "daily", *(("02/01/2017", value) for value in ("1", 2.5, "n/d"))
    )
    export_dir = exports(
        indicator_feeds=[revised, feed("typo", "daily", ("31/02/2017", "1"))]
    )
    actual = rows(indicator_observations(spark, export_dir))
    assert actual == [("revised", date(2017, 1, 2), 7, "daily", 2.5)]
    assert "Skipped 1 failed series" in caplog.text
    report_path = caplog.text.partition("listed in ")[2].split()[0]
    assert rows(
        spark.read.option("recursiveFileLookup", True).parquet(report_path)
    ) == [("typo", "failed")]


def test_missing_series_has_null_features_and_is_logged(spark, exports, caplog):
    export_dir = exports(
        indicator_feeds=[feed("selic_target", "irregular", ("03/01/2017", "13"))]
    )
    result_df = build_economic_indicators(spark, export_dir, period=FIRST_WEEK).orderBy(
        "date"
    )
    assert column(result_df, "selic_changed") == [1, 0, 0, 0, 0, 0, 0]
    assert column(result_df, "usd_brl_high") == [None] * 7
    assert "usd_brl_rate lacks 7 values" in caplog.text
