"""Test catalogue, order and address reports on synthetic rows against hand-calculated results."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tallyhouse.plans import (
    audits,
    buyers,
    deliveries,
    duplicates,
    geography,
    loads,
    profiles,
    sales,
)
from tests.marketplace import make_item, order, write_exports
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def catalogue(tmp_path_factory) -> str:
    """Write six products: two toys, two uncategorised and two with a category not in the lookup."""
    return write_exports(
        tmp_path_factory.mktemp("catalogue"),
        category_names=[("toys", "playthings")],
        raw_products=list(
            zip("pqrtuv", ["toys", "Toys", None, None, "toys", "pc_gamer"])
        ),
        raw_order_items=[
            *[make_item("a", 10.0, "p")] * 2,
            make_item("b", 20.0, "u"),
            make_item("b", 3.0, "r"),
            make_item("c", None, "r"),
            make_item("c", 99.0, "ghost"),
        ],
    )


@pytest.fixture(scope="module")
def ledger(tmp_path_factory) -> str:
    """Write order exports where only "a" is valid and "e" appears only as an orphan order item."""
    return write_exports(
        tmp_path_factory.mktemp("ledger"),
        state_figures=[
            ("SP", "Upland", "Hills"),
            ("RJ", "Bay", "Coast", 200_000, 1.0, 25.0),
        ],
        category_names=[("toys", "playthings")],
        raw_products=[("p", "toys")],
        raw_customers=[("c", "buyer", 2000, "porto", "RJ")],
        raw_sellers=[("s", 1000, "Porto", "SP"), ("idle", 2000, None, "SP")],
        # Three degrees apart on the equator, which is 334 km.
        raw_geolocation=[(1000, 0.0, 10.0), (2000, 0.0, 13.0)],
        raw_orders=[
            order("a", "2017-01-05", approved=1, handed=1, delivered=4),
            order("b", "2017-01-06", approved=2, handed=1, delivered=8),
            order("c", "2017-01-06", customer="ghost", status="Delivered"),
            ("d", None, None, "soon"),
        ],
        raw_order_items=[
            make_item("a", 10.0, freight=1.0),
            make_item("b", 5.0, freight=3.0),
            make_item("c", 5.0),
            make_item("e", 7.0),
        ],
        raw_payments=[
            ("a", 1, "card", 1, 11.0),
            *[("b", 1, "card", 1, 8.0)] * 2,
            ("c", 1, "card", 1, 4.99),
        ],
    )


@pytest.fixture(scope="module")
def addresses(tmp_path_factory) -> str:
    return write_exports(
        tmp_path_factory.mktemp("addresses"),
        raw_geolocation=[
            *[(1000, 1.0, 10.0, "São Vale", "SP")] * 2,
            (1000, 2.0, 20.0, "São Vale", "SP"),
            (1000, 2.0, 20.0, "sao vale", "SP"),
            (1000, 0.0, 0.0, "porto", "RJ"),
            (1000, 0.0, 0.0, "porto", "SP"),
            (2000, 95.0, 1.0, None, None),
            *[(None, 1.0, 1.0, None, None)] * 2,
        ],
    )


def test_load_products_accepts_null_category_and_rejects_case_mismatch(
    spark, catalogue
):
    loaded_df = loads.load_products(spark, catalogue)
    expected_names = ["playthings", "unknown", "unknown", "playthings", "pc_gaming"]
    names_df = loaded_df.select("product_id", "product_category_name_english")
    assert_same_rows(names_df, list(zip("prtuv", expected_names)))


def test_category_gap_sales_includes_unsold_products(spark, catalogue):
    assert_same_rows(
        audits.category_gap_sales(spark, catalogue),
        [
            (None, 2, 2, 1, 3, 3.0),
            ("Toys", 1, 0, 0, 0, None),
            ("pc_gamer", 1, 0, 0, 0, None),
        ],
    )


def test_top_products_breaks_revenue_ties_by_id(spark, catalogue):
    assert_same_rows(
        sales.top_products_by_category(spark, catalogue),
        [
            ("toys", 1, "p", 2, 20, 50.0),
            ("toys", 2, "u", 1, 20, 50.0),
            ("unknown", 1, "r", 2, 3, 100.0),
        ],
    )


def test_order_status_audit_is_case_sensitive(spark, ledger):
    assert_same_rows(
        audits.order_status_audit(spark, ledger),
        [("delivered", 2, 50.0, 1), ("Delivered", 1, 25.0, 0), (None, 1, 25.0, 0)],
    )


def test_unknown_and_null_keys_are_orphans(spark, ledger):
    assert_same_rows(
        audits.orphan_keys(spark, ledger),
        [
            ("raw_orders", "customer_id", "ghost", 1),
            ("raw_orders", "customer_id", None, 1),
            ("raw_order_items", "order_id", "e", 1),
        ],
    )


def test_first_and_last_orders_overlap_on_small_input_and_break_ties_by_id(
    spark, ledger
):
    result_df = profiles.first_and_last_orders(spark, ledger).select(
        "side", "place", "order_id"
    )
    ids_by_side = {"first": "abc", "last": "cba"}
    expected = [
        (side, *ranked_id)
        for side, ids in ids_by_side.items()
        for ranked_id in enumerate(ids, 1)
    ]
    assert_same_rows(result_df, expected)


def test_payments_are_reconciled_to_the_cent(spark, ledger):
    assert_same_rows(
        audits.order_payment_reconciliation(spark, ledger),
        [
            ("a", 1, 1, 1, 1, 11, 11, 0, "matched"),
            ("b", 1, 1, 1, 2, 8, 16, 8, "overpaid"),
            ("c", 1, 1, 1, 1, 5, Decimal("4.99"), Decimal("-0.01"), "underpaid"),
            ("d", 1, 0, 0, 0, 0, 0, 0, "no_items"),
            ("e", 0, 1, 1, 0, 7, 0, -7, "no_payments"),
        ],
    )


def test_timeline_audit_allows_equal_timestamps_and_flags_handover_before_approval(
    spark, ledger
):
    violations_df = audits.order_timeline_audit(spark, ledger)
    assert_same_rows(violations_df, [("b", "approval", "carrier", 86_400)])


def test_locations_shared_by_customers_and_sellers_are_deduplicated(spark, ledger):
    locations = {
        "zip": ("1000", "2000"),
        "state": ("RJ", "SP"),
        "city": ("Porto", "porto"),
    }
    expected = [
        (kind, value, 2) for kind, values in locations.items() for value in values
    ]
    assert_same_rows(geography.combined_place_domain(spark, ledger), expected)


def test_distance_band_is_null_for_items_with_unknown_customer(spark, ledger):
    bands_df = deliveries.shipping_distance_bands(spark, ledger)
    assert_same_rows(bands_df, [(250, 2, 2.0, 6.0), (None, 2, 0.0, None)])


def test_market_penetration_is_null_without_population(spark, ledger):
    assert_same_rows(
        buyers.state_market_penetration(spark, ledger),
        [("RJ", "Coast", 2, 1, 15, 1.0, 2.0), ("SP", "Hills", 0, 0, 0, None, None)],
    )


def test_duplicate_points_are_classified_as_identical_variant_or_conflicting(
    spark, addresses
):
    assert_same_rows(
        duplicates.geolocation_duplicate_groups(spark, addresses),
        [
            (1000, 1.0, 10.0, 2, ["São Vale"], ["SP"], "identical"),
            (1000, 2.0, 20.0, 2, ["São Vale", "sao vale"], ["SP"], "city_variations"),
            (1000, 0.0, 0.0, 2, ["porto"], ["RJ", "SP"], "different_locations"),
        ],
    )


def test_city_name_variants_share_a_key_only_within_a_state(spark, addresses):
    assert_same_rows(
        geography.city_name_keys(spark, addresses),
        [
            ("SP", "sao vale", 4, 2, "São Vale"),
            ("SP", "porto", 1, 1, "porto"),
            ("RJ", "porto", 1, 1, "porto"),
        ],
    )


def test_zip_location_is_median_of_valid_coordinates(spark, addresses):
    assert_same_rows(
        geography.zip_location_lookup(spark, addresses),
        [(1000, 1.5, 15.0, 2, "SP", "São Vale"), (2000, None, None, 0, None, None)],
    )


def test_zip_prefix_with_one_in_500_rows_is_a_heavy_hitter(spark, exports):
    zip_counts = {1000: 1995, 2000: 4, 3000: 1, None: 50}
    folder = exports(
        raw_geolocation=[(code,) for code, n in zip_counts.items() for _ in range(n)]
    )
    heavy_hitters_df = geography.approx_heavy_zips(spark, folder)
    assert_same_rows(heavy_hitters_df, [(1000, 1995, 2000), (2000, 4, 2000)])
