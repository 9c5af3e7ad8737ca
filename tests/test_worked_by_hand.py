"""Small synthetic cases with expected results computed by hand, independently of any SQL."""

from __future__ import annotations

import math
from datetime import date, timedelta
from decimal import Decimal
from itertools import combinations

import pytest

from tallyhouse.period import Period
from tallyhouse.plans import (
    audits,
    buyers,
    deliveries,
    duplicates,
    indicators,
    loads,
    sales,
)
from tallyhouse.plans.seasonality import holiday_run_up
from tallyhouse.stats.exact_ranks import with_exact_p_value
from tallyhouse.streaming.jobs import stream_geolocation_dedup
from tests.marketplace import feed, make_item, order, make_daily_orders
from tests.support import assert_same_rows, column, rows


def test_late_arriving_revision_is_not_backdated(spark, exports):
    late_feed = feed(
        "late", "daily", ("02/01/2017", "1"), ("04/01/2017", "2"), ("02/01/2017", "9")
    )
    timely_feed = feed(
        "timely", "daily", ("01/12/2016", "1"), ("03/01/2017", ""), ("01/12/2016", "9")
    )
    source = exports(indicator_feeds=[late_feed, timely_feed])
    period = Period.parse("2017-01-01..2017-01-04")
    actual_df = indicators.indicator_values_in_force(spark, source, period=period)
    assert sorted(
        rows(actual_df.selectExpr("series_name", "day(date)", "value", "age_days"))
    ) == [
        *(("late", *row) for row in [(2, 1, 0), (3, 1, 1), (4, 2, 0)]),
        *(("timely", *row) for row in [(1, 1, 31), (2, 1, 32), (3, 9, 33), (4, 9, 34)]),
    ]


def test_inflation_dated_before_period_start_deflates_same_month_revenue(
    spark, exports
):
    source = exports(
        raw_orders=[order("a", "2016-09-10"), order("b", "2016-10-10")],
        raw_order_items=[make_item("a", 110.0), make_item("b", 330.0)],
        indicator_feeds=[
            feed(
                "ipca_inflation", "monthly", ("01/09/2016", "10"), ("01/10/2016", "50")
            ),
            feed("usd_brl_rate", "daily", ("05/09/2016", "2")),
        ],
    )
    assert_same_rows(
        sales.real_revenue_trend(
            spark, source, period=Period.parse("2016-09-04..2016-10-31")
        ),
        [
            (date(2016, 9, 1), Decimal("110.00"), 55.0, 1.1, 100.0),
            (date(2016, 10, 1), Decimal("330.00"), 165.0, 1.65, 200.0),
        ],
    )


def test_holiday_baseline_is_robust_to_spike_in_following_week(spark, exports):
    holiday = date(2017, 11, 17)
    counts = {holiday + timedelta(weeks=n): 332 if n == 1 else 50 for n in range(-4, 5)}
    source = exports(
        raw_orders=make_daily_orders(counts), public_holidays=[(holiday, "Kite Day")]
    )
    assert rows(holiday_run_up(spark, source, days=0)) == [
        ("Kite Day", 0, 1, 50, 50, 0)
    ]


def test_deduplication_treats_nan_and_infinite_coordinates_as_null(spark, exports):
    duplicate_rows = [
        (1000, lat, 2.0, "vale", None) for lat in (None, math.nan, math.inf)
    ]
    source = exports(
        raw_geolocation=[*duplicate_rows, (1000, -math.inf, 2.0, "itá", None)]
    )
    for job in (loads.load_geolocation, stream_geolocation_dedup):
        assert_same_rows(
            job(spark, source), [duplicate_rows[0], (1000, None, 2.0, "itá", None)]
        )
    assert duplicates.geolocation_duplicate_profile(spark, source).first()[:3] == (
        4,
        2,
        1,
    )
    conflicts_df = duplicates.geolocation_key_conflicts(spark, source)
    assert rows(conflicts_df) == [(1000, -math.inf, 2.0, "itá", None)]


def test_backlog_tracks_orders_from_purchase_to_delivery(spark, exports):
    orders = [
        order("late", "2016-12-20", delivered=14, promised=13),
        order("waiting", "2017-01-02", status=None, promised=2),
        order("canceled", "2017-01-01", status="canceled"),
        order("impossible", "2017-01-02", delivered=-1),
    ]
    lookup_tables = {
        "raw_customers": [("c", "b", 1000, "vale", "SP")],
        "state_figures": [("SP",)],
    }
    actual_df = deliveries.order_backlog_by_state(
        spark,
        exports(raw_orders=orders, **lookup_tables),
        period=Period.parse("2017-01-01..2017-01-04"),
    )
    daily_counts = [row[2:] for row in sorted(rows(actual_df))]
    assert daily_counts == [(0, 0, 1, 0), (1, 0, 2, 1), (0, 1, 1, 0), (0, 0, 1, 1)]


def test_buyers_with_tied_metrics_get_equal_scores(spark, exports):
    source = exports(
        raw_customers=[(buyer_id, buyer_id) for buyer_id in "abcde"],
        raw_orders=[
            order(f"o{n}", f"2018-01-0{n}", buyer_id)
            for n, buyer_id in enumerate("aabcde", 1)
        ],
        raw_order_items=[
            make_item("o3", 5.0),
            make_item("o4", 5.0),
            make_item("o5", 9.0),
        ],
    )
    segments = column(
        buyers.buyer_value_segments(spark, source).orderBy(buyers.BUYER), "segment"
    )
    assert segments == ["151", "213", "313", "415", "511"]


def test_key_relationships_are_inferred_from_values(spark, exports):
    source = exports(
        raw_orders=[("a",), ("b",)], raw_payments=[("a", 1), ("a", 2), ("x", 1)]
    )
    assert_same_rows(
        audits.key_relationships(spark, source),
        [
            (
                "raw_orders.order_id",
                "raw_payments.order_id",
                2,
                1,
                50.0,
                1,
                2,
                "one_to_many",
            ),
            (
                "raw_payments.order_id",
                "raw_orders.order_id",
                2,
                1,
                50.0,
                2,
                2,
                "many_to_one",
            ),
        ],
    )


def test_exact_p_values_match_exhaustive_enumeration(spark):
    expected = [(1, 10**9 - 1, 24.0, 50 / 10**9), (9, 9, 3.0, None)]
    for m, n in [(1, 1), (2, 40), (3, 25), (4, 9), (5, 30), (6, 6), (7, 9), (8, 11)]:
        u_stats = [
            sum(ranks) - m * (m - 1) // 2 for ranks in combinations(range(m + n), m)
        ]
        for u in {0, 1, m * n // 3, m * n // 2, m * n}:
            tail_prob = sum(u_stat <= min(u, m * n - u) for u_stat in u_stats) / len(
                u_stats
            )
            expected.append((n, m, float(u), min(2 * tail_prob, 1.0)))
    # With an odd number of pairs, the lower half of the U range has probability exactly 0.5.
    expected.append((7, 100_001, 350_003.0, 1.0))
    input_df = spark.createDataFrame(
        [row[:3] for row in expected], "n1 long, n0 long, u_stat double"
    )
    assert_same_rows(with_exact_p_value(input_df), expected)


def test_sellers_with_small_untied_samples_use_exact_test(spark, exports):
    order_specs = {
        "a": ("12", 5),
        "b": ("12", 4),
        "c": ("03", 1),
        "d": ("03", 2),
        "e": ("03", 4),
    }
    orders = [
        order(order_id, f"2017-{month}-01", approved=0, handed=days)
        for order_id, (month, days) in order_specs.items()
    ]
    orders_by_seller = {"few": "aabcd", "tied": "be", "spring": "cd"}
    items = [
        make_item(order_id, 1.0, seller=seller)
        for seller, order_ids in orders_by_seller.items()
        for order_id in order_ids
    ]
    source = exports(raw_orders=orders, raw_order_items=items)
    assert_same_rows(
        deliveries.seller_december_handling_test(spark, source),
        [("few", 2, 2, 4.0, "exact", 1 / 3), ("tied", 1, 1, 0.5, "normal", None)],
    )
