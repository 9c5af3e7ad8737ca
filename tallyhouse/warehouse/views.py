"""Analytical views over the warehouse tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.combining import broadcast_lookup
from tallyhouse.sources.schemas import PURCHASED

TableResolver = Callable[[str], DataFrame]

_CUSTOMER_COLUMNS = ("customer_state", "customer_city")
_CALENDAR_COLUMNS = (
    "weekday",
    "month",
    "season",
    "is_holiday",
    "is_weekend",
    "is_shopping_holiday",
    "christmas_season",
)
_ECONOMIC_COLUMNS = ("usd_brl_rate", "selic_target", "usd_brl_volatility")
_STATE_COLUMNS = (
    "region",
    "gdp_per_capita_2017",
    "economic_tier",
    "internet_penetration_pct",
)


def order_analysis(table: TableResolver) -> DataFrame:
    """Enrich orders with customer, calendar, economic and state attributes, null if unmatched.

    Only the customer join shuffles. The daily dimensions have one row per date in the period.
    """
    customers = table("dim_customers").select("customer_id", *_CUSTOMER_COLUMNS)
    calendar = table("dim_holidays").selectExpr(
        "purchase_date AS order_date", *_CALENDAR_COLUMNS
    )
    indicators = table("dim_economic_indicators").selectExpr(
        "date AS order_date", *_ECONOMIC_COLUMNS
    )
    states = table("dim_states").selectExpr(
        "state_code AS customer_state", *_STATE_COLUMNS
    )
    return (
        table("fact_orders")
        .join(customers, "customer_id", "left")
        .withColumn("order_date", F.col(PURCHASED).cast("date"))
        .join(F.broadcast(calendar), "order_date", "left")
        .join(F.broadcast(indicators), "order_date", "left")
        .join(broadcast_lookup(states), "customer_state", "left")
        .select(
            "order_id",
            "customer_id",
            "order_status",
            PURCHASED,
            "order_date",
            *_CUSTOMER_COLUMNS,
            *_CALENDAR_COLUMNS,
            *_ECONOMIC_COLUMNS,
            *_STATE_COLUMNS,
            "delivery_days",
            "on_time_delivery",
        )
    )


def regional_performance(
    table: TableResolver, customer_key: str = "customer_id"
) -> DataFrame:
    """Return each state's order count, ordering customer count and economic attributes.

    A customer id identifies one checkout; use "customer_unique_id" to count people instead.
    Orders are aggregated by customer and then by state, so no task processes an entire state.
    """
    per_customer = (
        table("fact_orders").groupBy("customer_id").agg(F.count("*").alias("orders"))
    )
    customer_count = (
        F.count("*")
        if customer_key == "customer_id"
        else F.count_distinct(customer_key)
    )
    per_state = (
        per_customer.join(table("dim_customers"), "customer_id")
        .groupBy(F.col("customer_state").alias("state_code"))
        .agg(F.sum("orders").alias("orders"), customer_count.alias("customers"))
    )
    return (
        table("dim_states")
        .join(per_state, "state_code", "left")
        .selectExpr(
            "region",
            "state_code",
            "state_name",
            "coalesce(orders, 0) AS total_orders",
            "coalesce(customers, 0) AS unique_customers",
            "population_2017",
            "gdp_per_capita_2017",
            "economic_tier",
        )
    )


VIEWS = {
    "vw_order_analysis": order_analysis,
    "vw_regional_performance": regional_performance,
}
