"""Tests for calendar and indicator reports, using synthetic rows and hand-computed results."""

from __future__ import annotations

from datetime import date

import pytest

from tallyhouse.plans import indicators, sales, seasonality
from tests.marketplace import feed, make_item, make_daily_orders, write_exports
from tests.support import assert_same_rows, rows

DATE_BEFORE_PERIOD = date(2016, 1, 24)
TUESDAY = date(2017, 1, 24)
WEDNESDAY = date(2018, 1, 24)
SUNDAY = date(2017, 2, 26)
HOLIDAY = date(2017, 11, 15)

ORDERS_IN_PERIOD = {TUESDAY: 2, WEDNESDAY: 4, SUNDAY: 1, HOLIDAY: 3}
PERIOD_DAYS = 774


@pytest.fixture(scope="module")
def days(tmp_path_factory) -> str:
    return write_exports(
        tmp_path_factory.mktemp("days"),
        public_holidays=[(HOLIDAY, "Kite Day")],
        raw_orders=make_daily_orders({DATE_BEFORE_PERIOD: 5, **ORDERS_IN_PERIOD}),
        raw_order_items=[
            make_item(f"{HOLIDAY}-0", 10.0),
            make_item(f"{TUESDAY}-0", 773.0),
        ],
    )


def test_date_outside_period_keeps_order_count_with_null_calendar_features(spark, days):
    assert_same_rows(
        seasonality.daily_order_summary(spark, days),
        [
            (DATE_BEFORE_PERIOD, 5, *[None] * 7, 0),
            (TUESDAY, 2, 1, 1, 24, 0, 0, 0, 0, 1),
            (WEDNESDAY, 4, 2, 1, 24, 0, 0, 0, 0, 1),
            (SUNDAY, 1, 6, 2, 26, 0, 1, 0, 1, 0),
            (HOLIDAY, 3, 2, 11, 15, 1, 0, 1, 0, 0),
        ],
    )


def test_orders_are_enriched_with_calendar_features(spark, days):
    enriched_df = seasonality.orders_with_calendar(spark, days)
    assert_same_rows(
        enriched_df.groupBy(
            "purchase_date", "is_holiday", "is_day_24_non_december"
        ).count(),
        [
            (DATE_BEFORE_PERIOD, None, None, 5),
            (TUESDAY, 0, 1, 2),
            (WEDNESDAY, 0, 1, 4),
            (SUNDAY, 0, 0, 1),
            (HOLIDAY, 1, 0, 3),
        ],
    )


def test_only_year_and_month_counts_include_orders_outside_period(spark, days):
    parts = {
        "year": {2016: 5, 2017: 6, 2018: 4},
        "month": {1: 11, 2: 1, 11: 3},
        "day_of_month": {15: 3, 24: 6, 26: 1},
        "weekday": {1: 2, 2: 7, 6: 1},
    }
    expected = [
        (part, *entry) for part, counts in parts.items() for entry in counts.items()
    ]
    assert_same_rows(seasonality.orders_by_calendar_part(spark, days), expected)


def test_month_day_matrix_zero_fills_days_without_orders(spark, days):
    expected = [
        (
            order_date.replace(day=1),
            *(count * (day == order_date.day) for day in range(1, 32)),
        )
        for order_date, count in ORDERS_IN_PERIOD.items()
    ]
    assert_same_rows(seasonality.month_day_matrix(spark, days), expected)


def test_intra_month_profile_averages_over_all_months_with_orders(spark, days):
    profile_df = seasonality.intra_month_profile(spark, days)
    assert_same_rows(profile_df, [(15, 3, 4, 0.75), (24, 6, 4, 1.5), (26, 1, 4, 0.25)])


def test_day_24_by_month_aggregates_across_years(spark, days):
    assert rows(seasonality.day_24_by_month(spark, days)) == [(1, "Jan", 2, 3.0)]


def test_holiday_impact_baseline_includes_days_without_sales(spark, days):
    impact_df = sales.holiday_sales_impact(spark, days).filter("flag = 'is_holiday'")
    assert_same_rows(impact_df, [("unknown", "is_holiday", 1, 10.0, 1.0, 10.0)])


def test_only_daily_series_are_interpolated(spark, exports):
    points = ("10/01/2017", "1"), ("12/01/2017", "3")
    source = exports(
        indicator_feeds=[feed(name, name, *points) for name in ("daily", "monthly")]
    )
    filled = sorted(rows(indicators.indicator_daily_fill(spark, source)))
    assert len(filled) == 2 * PERIOD_DAYS
    before = [(1, "backward"), (1, "observed")]
    after = [(3, "observed"), (3, "forward")]
    actual = [
        row[2:] for row in filled if date(2017, 1, 9) <= row[1] <= date(2017, 1, 13)
    ]
    assert actual == [
        *before,
        (2, "interpolated"),
        *after,
        *before,
        (1, "forward"),
        *after,
    ]


def test_orders_one_week_after_indicator_spike_are_perfectly_correlated_at_lag_7(
    spark, exports
):
    points = ("01/01/2017", "0"), ("01/03/2017", "1"), ("02/03/2017", "0")
    source = exports(
        indicator_feeds=[feed("pulse", "irregular", *points)],
        raw_orders=make_daily_orders({date(2017, 3, 8): 3}),
    )
    # Two n-day series that each spike once, on different days, have correlation -1 / (n - 1).
    assert_same_rows(
        indicators.indicator_demand_correlation(spark, source),
        [
            ("pulse", 0, 774, -1 / 773),
            ("pulse", 7, 767, 1.0),
            ("pulse", 30, 744, -1 / 743),
        ],
    )
