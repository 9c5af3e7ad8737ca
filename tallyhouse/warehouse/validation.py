"""Data quality checks for the warehouse."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.checks import (
    QualityCheck,
    check_date_range,
    check_not_null,
    check_orphans,
    check_outlier_budget,
    check_row_count,
    check_unique_key,
    check_value_range,
    check_view,
    run_checks,
)
from tallyhouse.operators.constraints import ForeignKey
from tallyhouse.period import Period
from tallyhouse.sources.schemas import CATEGORY, PURCHASED
from tallyhouse.warehouse.loading import LoadCounts
from tallyhouse.warehouse.store import Warehouse
from tallyhouse.warehouse.tables import TABLES
from tallyhouse.warehouse.views import VIEWS

log = logging.getLogger(__name__)

EXPECTED_STATE_COUNT = 27
TRANSLATED_CATEGORY_COUNT = 71

# Exclusive lower bounds on the row counts expected from a complete export.
MIN_ROW_COUNTS = {
    "dim_customers": 90_000,
    "dim_sellers": 3_000,
    "dim_products": 30_000,
    "fact_orders": 90_000,
    "dim_order_items": 100_000,
    "dim_payments": 100_000,
    "dim_reviews": 90_000,
    "dim_holidays": 700,
    "dim_economic_indicators": 700,
    "dim_geolocation": 700_000,
}

PLAUSIBLE_PURCHASE_PERIOD = Period(date(2016, 1, 1), date(2019, 12, 30))

_TABLES_WITH_FOREIGN_KEYS = (
    "fact_orders",
    "dim_customers",
    "dim_sellers",
    "dim_products",
    "dim_order_items",
)
_ORDERS_FOREIGN_KEY = ForeignKey("order_id", "fact_orders", "order_id")

# Foreign keys that reports join on. Those referencing orders are not enforced at load time,
# because an item, payment or review may be exported before its order.
FOREIGN_KEYS = (
    *(
        (name, fk)
        for name in _TABLES_WITH_FOREIGN_KEYS
        for fk in TABLES[name].foreign_keys
    ),
    *(
        (name, _ORDERS_FOREIGN_KEY)
        for name in ("dim_order_items", "dim_payments", "dim_reviews")
    ),
)

VALIDATION_SUITE = (
    check_row_count("dim_states", EXPECTED_STATE_COUNT, EXPECTED_STATE_COUNT),
    check_row_count("dim_product_categories", TRANSLATED_CATEGORY_COUNT),
    *(
        check_row_count(name, threshold + 1)
        for name, threshold in MIN_ROW_COUNTS.items()
    ),
    *(check_orphans(name, fk) for name, fk in FOREIGN_KEYS),
    check_not_null("fact_orders", "customer_id"),
    check_not_null("fact_orders", "order_status"),
    check_not_null("fact_orders", PURCHASED),
    check_not_null("dim_products", CATEGORY),
    check_not_null("dim_customers", "customer_state"),
    check_unique_key("fact_orders", "order_id"),
    check_unique_key("dim_reviews", "review_id"),
    check_unique_key("dim_products", "product_id"),
    check_value_range("dim_reviews", "review_score", 1, 5),
    check_outlier_budget("fact_orders", "delivery_days", 0, 100, budget=100),
    check_date_range("fact_orders", PURCHASED, PLAUSIBLE_PURCHASE_PERIOD),
    *map(check_view, VIEWS),
)

ROW_COUNT_CHECKS = tuple(check_row_count(name, at_least=0) for name in TABLES)

# Load invariants, verified before a version is published.
LOAD_CHECKS = (
    *ROW_COUNT_CHECKS,
    check_row_count("vw_order_analysis", at_least=0),
    *(check_orphans("fact_orders", fk) for fk in TABLES["fact_orders"].foreign_keys),
    *(
        check_unique_key(name, *TABLES[name].key)
        for name in ("fact_orders", "dim_customers", "dim_sellers", "dim_products")
    ),
)


def verify_load(
    written: Warehouse,
    counts: Sequence[LoadCounts],
    checks: Sequence[QualityCheck] = LOAD_CHECKS,
) -> None:
    """Raise if the written tables have row count mismatches, duplicate keys or orphaned orders.

    The load prevents all of these, so a failure indicates corrupt files rather than bad input.
    """
    expected_counts = {count.table_name: count.rows_loaded for count in counts}
    expected_counts["vw_order_analysis"] = expected_counts["fact_orders"]
    report = run_checks(written.spark, written.table, checks)
    failures = {
        (check, subject): observed
        for check, subject, observed, _ in report.collect()
        if observed != (expected_counts[subject] if check == "row_count" else 0)
    }
    if failures:
        raise RuntimeError(
            f"The written warehouse differs from what was loaded: {failures}"
        )
    log.info("Verified the written warehouse by %d checks", len(checks))


def validate_warehouse(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Run the validation suite on a published warehouse, without loading anything."""
    return run_checks(
        spark, Warehouse.open(spark, warehouse_dir).table, VALIDATION_SUITE
    )
