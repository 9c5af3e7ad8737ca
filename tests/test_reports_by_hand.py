"""Tests for sales, delivery and audit reports, using synthetic rows and hand-computed results."""

from __future__ import annotations

from datetime import date
from itertools import product

import pytest

from tallyhouse.plans import (
    audits,
    buyers,
    deliveries,
    duplicates,
    geography,
    indicators,
    loads,
    profiles,
    sales,
)
from tests.marketplace import feed, make_item, order, write_exports
from tests.support import assert_same_rows, column

JANUARY = date(2017, 1, 1)
STATES = [("SP", "Upland", "Coast"), ("RJ", "Bay", "Coast")]


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    """Write exports with two orders from one seller: one on time (toy, book), one late (toy)."""
    return write_exports(
        tmp_path_factory.mktemp("shop"),
        state_figures=STATES,
        raw_customers=[("c", "buyer", 2000, "porto", "RJ")],
        raw_sellers=[("s", 1000, "vale", "SP"), ("idle", 1000, "vale", "SP")],
        raw_products=[("p", "toys"), ("q", "books")],
        raw_orders=[
            order("a", "2017-01-05", approved=1, handed=2, delivered=4, promised=5),
            order("b", "2017-01-06", approved=2, handed=1, delivered=8, promised=5),
        ],
        raw_order_items=[
            make_item("a", 10.0, freight=1.0),
            make_item("a", 25.0, "q", place=2, freight=3.0),
            make_item("b", 5.0),
        ],
        raw_payments=[
            ("a", 1, "card", 1, 20.0),
            ("a", 2, "CARD", 4, 10.0),
            ("b", 1, None, 1, 10.0),
        ],
        raw_reviews=[
            (1, "r", "a", 5),
            (2, "r", "a", 1),
            (3, "t", "b", 2),
            (4, "u", "b", 9),
        ],
    )


def test_revenue_cube_totals_count_multi_category_order_once(spark, shop):
    category_totals = [
        ("toys", 2, 2, 15, 1),
        ("books", 1, 1, 25, 3),
        (None, 2, 3, 40, 4),
    ]
    cells = product((JANUARY, None), ("Coast", None), category_totals)
    actual = {tuple(row) for row in sales.revenue_cube(spark, shop).collect()}
    assert actual == {(month, region, *totals) for month, region, totals in cells}


def test_seller_scorecard_counts_each_order_and_valid_first_review_once(spark, shop):
    actual = {row[0]: row[1:] for row in sales.seller_scorecard(spark, shop).collect()}
    assert actual == {"s": (3, 40, 2, 50.0, 2, 3.5), "idle": (0, 0, 0, None, 0, None)}


def test_route_performance_averages_over_orders_not_items(spark, shop):
    result_df = deliveries.delivery_route_performance(spark, shop)
    assert_same_rows(result_df, [("SP", "RJ", 2, 6.0, 50.0, 10.0)])


def test_negative_stage_durations_are_excluded(spark, shop):
    expected_stages = [
        ("approval", 2, 36.0, 45.6),
        ("handling", 1, 24.0, 24.0),
        ("transit", 2, 108.0, 156.0),
    ]
    result_df = deliveries.delivery_stage_durations(spark, shop)
    assert_same_rows(result_df, [(JANUARY, *stage) for stage in expected_stages])


def test_payment_types_are_case_insensitive(spark, shop):
    actual = {
        row[1]: row[2:] for row in sales.payment_method_mix(spark, shop).collect()
    }
    assert actual == {"card": (2, 2.5, 30, 75.0), "unknown": (1, 1.0, 10, 25.0)}


def test_association_rules_count_baskets_and_exclude_pairs_below_min_support(
    spark, exports
):
    baskets = {"a": "pq", "b": "ppq", "c": "pr", "d": "r"}
    source = exports(
        raw_products=[("p", "toys"), ("q", "books"), ("r", "tools")],
        raw_order_items=[
            make_item(order_id, 1.0, product_id, place=item_number)
            for order_id, product_ids in baskets.items()
            for item_number, product_id in enumerate(product_ids, 1)
        ],
    )
    assert_same_rows(
        sales.basket_category_rules(spark, source),
        [
            ("toys", "books", 2, 3, 2, 2 / 3, 4 / 3),
            ("books", "toys", 2, 2, 3, 1.0, 4 / 3),
        ],
    )


def test_valid_items_are_loaded_and_rejections_are_counted_per_rule(spark, exports):
    source = exports(
        state_figures=STATES,
        raw_sellers=[("s", 1000, "vale", "SP")],
        raw_products=[("p", None)],
        raw_order_items=[
            make_item("good", 1.0),
            make_item("twice", 1.0),
            make_item("twice", 2.0),
            make_item("no product", 1.0, product="gone"),
            make_item("no seller", 1.0, seller="gone"),
            ("two faults", 1, "p", "gone", "soon", 1.0, 0.0),
        ],
    )
    assert column(loads.load_order_items(spark, source), "order_id") == ["good"]
    summary = audits.load_rejection_summary(spark, source).collect()
    assert {row.table_name for row in summary} == {"dim_order_items"}
    assert {row.rule: (row.rejected_rows, row.sole_cause_rows) for row in summary} == {
        "primary_key": (2, 2),
        "product_id": (1, 1),
        "seller_id": (2, 1),
        "shipping_limit_date": (1, 0),
    }


def test_duplicate_examples_list_first_groups_per_class_with_city_spellings(
    spark, exports
):
    exact_duplicates = [
        (prefix, 1.0, 1.0, "vale", "SP") for prefix in (1004, 1003, 1002, 1001)
    ] * 2
    spelling_variants = [(2000, 1.0, 1.0, city, "SP") for city in ("são", "sao")]
    conflicts = [(3000, 1.0, 1.0, city, "SP") for city in ("vale", "porto")]
    source = exports(raw_geolocation=exact_duplicates + spelling_variants + conflicts)
    result_df = duplicates.geolocation_duplicate_examples(spark, source)
    assert_same_rows(
        result_df.select("geolocation_zip_code_prefix", "cities", "place"),
        [
            *((1000 + rank, ["vale"], rank) for rank in (1, 2, 3)),
            (2000, ["sao", "são"], 1),
            (3000, ["porto", "vale"], 1),
        ],
    )


def test_unparseable_timestamps_are_grouped_by_pattern(spark, exports):
    timestamps = ["31/01/2018", "01/02/2018", "pending", "2018-01-31 10:00:00", None]
    source = exports(
        raw_orders=[(f"o{i}", "c", "created", ts) for i, ts in enumerate(timestamps)]
    )
    result_df = profiles.unreadable_time_patterns(spark, source)
    assert_same_rows(
        result_df.select("pattern", "row_count", "example"),
        [("99/99/9999", 2, "01/02/2018"), ("a", 1, "pending")],
    )


def test_state_is_validated_against_most_common_state_for_zip_prefix(spark, exports):
    addrs = [
        ("fits", 1000, "SP"),
        ("odd", 1000, "RJ"),
        ("blank", 1000, None),
        ("new", 2000, "RJ"),
    ]
    source = exports(
        raw_geolocation=[
            (1000, 1.0, 1.0, "vale", state) for state in ("SP", "SP", "RJ", None)
        ],
        raw_customers=[
            (name, "buyer", prefix, "vale", state) for name, prefix, state in addrs
        ],
        raw_sellers=[("s", 1000, "vale", "sp")],
    )
    assert_same_rows(
        geography.zip_state_mismatches(spark, source).select(
            "party", "party_id", "zip_state"
        ),
        [("customer", "odd", "SP"), ("customer", "blank", "SP"), ("seller", "s", "SP")],
    )


def test_fill_accuracy_prefers_interpolation_for_ramp_and_forward_fill_for_step(
    spark, exports
):
    ramp = feed(
        "ramp", "daily", ("02/01/2017", "1"), ("03/01/2017", "2"), ("05/01/2017", "4")
    )
    step = feed(
        "step", "daily", ("02/01/2017", "1"), ("03/01/2017", "1"), ("04/01/2017", "5")
    )
    assert_same_rows(
        indicators.indicator_fill_accuracy(
            spark, exports(indicator_feeds=[ramp, step])
        ),
        [
            ("ramp", "daily", 1, 1.0, 0.0, 2.0, "interpolated"),
            ("step", "daily", 1, 0.0, 2.0, 4.0, "forward"),
        ],
    )


def test_state_metrics_linear_in_demand_are_perfectly_correlated(spark, exports):
    sizes = {"AA": 1, "BB": 2, "CC": 3}
    source = exports(
        state_figures=[
            (s, s, "Coast", 100_000, 10.0 * n, 80.0 - 20 * n) for s, n in sizes.items()
        ],
        raw_customers=[(state, state, 1000, "vale", state) for state in sizes],
        raw_orders=[
            order(f"{s}{i}", "2017-01-05", s)
            for s, n in sizes.items()
            for i in range(n)
        ],
    )
    assert_same_rows(
        buyers.state_demand_correlation(spark, source).filter("state_count > 0"),
        [
            ("gdp_per_capita_2017", 3, 1.0, 0.1),
            ("internet_penetration_pct", 3, -1.0, -0.05),
        ],
    )


def test_coordinate_outliers_are_classified_by_likely_cause(spark, exports):
    inliers = [(-23.5 + i / 1000, -46.6 + i / 1000) for i in range(21)]
    outliers = {
        (0.0, 0.0): "placeholder",
        (-95.0, -46.6): "off_globe",
        (23.5, -46.6): "wrong_sign",
        (-46.6, -23.5): "swapped",
        (-10.0, -40.0): "far",
    }
    source = exports(
        raw_geolocation=[(1000, *pt, "vale", "SP") for pt in [*inliers, *outliers]]
    )
    actual = geography.stray_address_points(spark, source).collect()
    assert {(row.lat, row.lng): row.fault for row in actual} == outliers
