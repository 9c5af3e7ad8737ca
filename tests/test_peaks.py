"""Tests for peak detection on demand with an upward trend and weekly seasonality."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from tallyhouse.period import ANALYSIS_PERIOD
from tallyhouse.plans.seasonality import demand_peaks_by_state, holiday_run_up
from tallyhouse.sql_statements import sql_statements
from tests.marketplace import make_daily_orders
from tests.support import assert_matches_sql, assert_same_rows, rows

BLACK_FRIDAY = date(2017, 11, 24)
HOLIDAY = date(2017, 6, 15)
EVE = date(2017, 6, 14)


@pytest.fixture
def planted(exports) -> str:
    dates = [ANALYSIS_PERIOD.start + timedelta(n) for n in range(ANALYSIS_PERIOD.days)]
    counts = {
        day: (20 + n // 20) * (3 if day.weekday() == 0 else 1)
        for n, day in enumerate(dates)
    }
    counts |= {BLACK_FRIDAY: counts[BLACK_FRIDAY] * 4, EVE: counts[EVE] * 3, HOLIDAY: 0}
    return exports(
        raw_orders=make_daily_orders(counts),
        raw_customers=[("c", "buyer", 1000, "vale", "SP")],
        public_holidays=[(HOLIDAY, "Lantern Day")],
    )


def test_detects_only_injected_peaks_and_labels_known_calendar_events(spark, planted):
    peaks_df = demand_peaks_by_state(spark, planted)
    assert_matches_sql(peaks_df, planted, sql_statements()["demand_peaks_by_state"])
    expected = [(BLACK_FRIDAY, "shopping holiday"), (EVE, None)]
    assert_same_rows(peaks_df.select("purchase_date", "occasion"), expected)


def test_holiday_run_up_reports_prior_day_spike_and_zero_order_holiday(spark, planted):
    lifts = dict(
        rows(holiday_run_up(spark, planted, days=1).select("days_after", "lift_pct"))
    )
    assert lifts == pytest.approx({-1: 200, 0: -100, 1: 0}, abs=5)
