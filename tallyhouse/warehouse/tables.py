"""Warehouse table definitions: sources, cleaning steps and constraints."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.calendar import (
    FEATURE_FLAG_COLUMNS,
    SEASONS,
    calendar_dimension,
)
from tallyhouse.operators.categories import (
    fill_unknown_category,
    add_missing_categories,
)
from tallyhouse.operators.cleaning import dedup_exact, dedup_reviews, parse_timestamps
from tallyhouse.operators.constraints import (
    Check,
    ForeignKey,
    Rule,
    in_range,
    not_null,
    one_of,
)
from tallyhouse.operators.delivery import add_delivery_metrics
from tallyhouse.operators.indicators import build_indicator_dimension
from tallyhouse.operators.states import BOTTOM_TIER, TIER_FLOORS, enrich_states
from tallyhouse.period import Period
from tallyhouse.sources.feeds import (
    WAREHOUSE_SERIES,
    extract_observations,
    parse_feeds,
    filter_warehouse_feeds,
)
from tallyhouse.sources.schemas import (
    CATEGORY,
    ITEM_TIMES,
    ORDER_TIMES,
    PURCHASED,
    REVIEW_TIMES,
)

ORDER_STATUSES = (
    "delivered",
    "shipped",
    "processing",
    "unavailable",
    "canceled",
    "approved",
    "invoiced",
    "created",
)
VALID_PURCHASE_PERIOD = Period(date(2016, 1, 1), date(2018, 12, 30))

# Struct of the source values overwritten during cleaning. Kept only for quarantined rows.
RAW_COLUMN = "raw"


class LoadMetric(NamedTuple):
    """An aggregate of a SQL expression over a table's loaded rows, reported in the log."""

    label: str
    aggregate: str
    expression: str


@dataclass(frozen=True)
class TableSpec:
    """Specification for building one warehouse table.

    `clean` transforms the source `export` before validation. All rows with a duplicate `key` are
    rejected; `unique_once_cleaned` skips that uniqueness check. `stamped` adds a load timestamp.
    `by_purchase` partitions the table by purchase month and sorts it by purchase time, enabling
    partition pruning and row group skipping.
    """

    export: str
    key: tuple[str, ...] = ()
    clean: Callable[[DataFrame, Period], DataFrame] | None = None
    rules: tuple[Rule, ...] = ()
    unique_once_cleaned: bool = False
    drops_repeats: bool = False
    stamped: bool = True
    figures: tuple[LoadMetric, ...] = ()
    by_purchase: bool = False

    @property
    def foreign_keys(self) -> list[ForeignKey]:
        return [rule for rule in self.rules if isinstance(rule, ForeignKey)]


def _with_raw_values(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumn(RAW_COLUMN, F.struct(*columns))


def _build_parse_check(column: str) -> Check:
    return Check(column, f"{column} IS NOT NULL OR {RAW_COLUMN}.{column} IS NULL")


def _build_state_foreign_key(column: str) -> ForeignKey:
    return ForeignKey(column, "dim_states", "state_code")


def _build_flag_checks(*columns: str) -> tuple[Check, ...]:
    return tuple(one_of(column, (0, 1)) for column in columns)


def _build_indicators(feeds: DataFrame, period: Period) -> DataFrame:
    return build_indicator_dimension(
        extract_observations(parse_feeds(filter_warehouse_feeds(feeds), period)), period
    )


def _items(items: DataFrame, _: Period) -> DataFrame:
    return parse_timestamps(_with_raw_values(items, *ITEM_TIMES), ITEM_TIMES)


def _clean_reviews(reviews: DataFrame, _: Period) -> DataFrame:
    deduplicated = dedup_reviews(reviews).drop("source_row")
    return parse_timestamps(_with_raw_values(deduplicated, *REVIEW_TIMES), REVIEW_TIMES)


TABLES = {
    "dim_states": TableSpec(
        export="state_figures",
        key=("state_code",),
        clean=lambda states, _: enrich_states(states),
        rules=(
            not_null("state_name"),
            not_null("region"),
            one_of("economic_tier", (*TIER_FLOORS, BOTTOM_TIER)),
            *_build_flag_checks("is_major_metro"),
        ),
    ),
    "dim_holidays": TableSpec(
        export="public_holidays",
        key=("purchase_date",),
        clean=calendar_dimension,
        unique_once_cleaned=True,
        rules=(
            in_range("weekday", 0, 6),
            in_range("month", 1, 12),
            in_range("day_of_month", 1, 31),
            one_of("season", SEASONS),
            *_build_flag_checks(*FEATURE_FLAG_COLUMNS),
        ),
    ),
    "dim_economic_indicators": TableSpec(
        export="indicator_feeds",
        key=("date",),
        clean=_build_indicators,
        unique_once_cleaned=True,
        rules=_build_flag_checks(
            "usd_brl_high", "usd_brl_low", "selic_changed", "high_interest_period"
        ),
        figures=tuple(
            LoadMetric(f"days_without_{name}", "count_if", f"{name} IS NULL")
            for name in WAREHOUSE_SERIES
        ),
    ),
    "dim_product_categories": TableSpec(
        export="category_names",
        key=(CATEGORY,),
        clean=lambda categories, _: add_missing_categories(categories),
    ),
    "dim_geolocation": TableSpec(
        export="raw_geolocation",
        clean=lambda points, _: dedup_exact(points),
        rules=(_build_state_foreign_key("geolocation_state"),),
        unique_once_cleaned=True,
        drops_repeats=True,
        stamped=False,
    ),
    "dim_customers": TableSpec(
        export="raw_customers",
        key=("customer_id",),
        rules=(_build_state_foreign_key("customer_state"),),
    ),
    "dim_sellers": TableSpec(
        export="raw_sellers",
        key=("seller_id",),
        rules=(_build_state_foreign_key("seller_state"),),
    ),
    "dim_products": TableSpec(
        export="raw_products",
        key=("product_id",),
        clean=lambda products, _: fill_unknown_category(
            _with_raw_values(products, CATEGORY)
        ),
        rules=(ForeignKey(CATEGORY, "dim_product_categories", CATEGORY),),
        figures=(
            LoadMetric(
                "null_categories_replaced",
                "count_if",
                f"{RAW_COLUMN}.{CATEGORY} IS NULL",
            ),
        ),
    ),
    "dim_reviews": TableSpec(
        export="raw_reviews",
        key=("review_id",),
        clean=_clean_reviews,
        rules=(
            not_null("order_id"),
            in_range("review_score", 1, 5),
            *map(_build_parse_check, REVIEW_TIMES),
        ),
        unique_once_cleaned=True,
        drops_repeats=True,
    ),
    "dim_payments": TableSpec(
        export="raw_payments",
        key=("order_id", "payment_sequential"),
    ),
    "dim_order_items": TableSpec(
        export="raw_order_items",
        key=("order_id", "order_item_id"),
        clean=_items,
        rules=(
            _build_parse_check("shipping_limit_date"),
            ForeignKey("product_id", "dim_products", "product_id"),
            ForeignKey("seller_id", "dim_sellers", "seller_id"),
        ),
    ),
    "fact_orders": TableSpec(
        export="raw_orders",
        key=("order_id",),
        clean=lambda orders, _: add_delivery_metrics(
            _with_raw_values(orders, *ORDER_TIMES)
        ),
        rules=(
            not_null("customer_id"),
            ForeignKey("customer_id", "dim_customers", "customer_id"),
            not_null("order_status"),
            one_of("order_status", ORDER_STATUSES),
            not_null(PURCHASED),
            Check(PURCHASED, VALID_PURCHASE_PERIOD.contains_sql(f"date({PURCHASED})")),
            in_range("delivery_days", 0, 365),
            in_range("delivery_vs_estimate", -365, 365),
            *_build_flag_checks("on_time_delivery"),
        ),
        figures=(
            LoadMetric("mean_delivery_days", "avg", "delivery_days"),
            LoadMetric("on_time_rate", "avg", "on_time_delivery"),
        ),
        by_purchase=True,
    ),
}


def _build_prepared_spec(name: str, dataset: str) -> TableSpec:
    return replace(TABLES[name], export=dataset, clean=None, unique_once_cleaned=False)


# Variant of TABLES that reads four tables from the datasets published by the dimension jobs.
TABLES_FROM_PREPARED = TABLES | {
    "dim_states": _build_prepared_spec("dim_states", "states"),
    "dim_holidays": _build_prepared_spec("dim_holidays", "calendar"),
    "dim_economic_indicators": _build_prepared_spec(
        "dim_economic_indicators", "economic_indicators"
    ),
    "fact_orders": replace(TABLES["fact_orders"], export="orders_with_date"),
}
