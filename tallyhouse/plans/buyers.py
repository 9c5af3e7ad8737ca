"""Buyer analytics jobs. A buyer is identified by `customer_unique_id`, not the per-checkout ID."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import (
    correlation,
    finite_or_null,
    percentage,
    sum_money,
)
from tallyhouse.functions.sketches import distinct_sketch
from tallyhouse.functions.times import month_start
from tallyhouse.operators.calendar import DATE
from tallyhouse.operators.demand import get_orders_in_period, with_customer
from tallyhouse.operators.ranking import quantile_scores
from tallyhouse.operators.states import enrich_states
from tallyhouse.period import ANALYSIS_PERIOD, Period
from tallyhouse.sources.exports import Exports, Source
from tallyhouse.sources.workspace import materialize

BUYER = "customer_unique_id"
STATE = "customer_state"

STATE_METRICS = (
    "gdp_per_capita_2017",
    "internet_penetration_pct",
    "higher_education_pct",
    "urbanization_rate",
    "population_density",
)


def state_market_penetration(spark: SparkSession, source: Source) -> DataFrame:
    """Report orders, buyers and revenue by state, with rates per 100,000 residents or internet users."""
    exports = Exports(spark, source)
    order_revenue = exports.items.groupBy("order_id").agg(
        sum_money("price").alias("revenue")
    )
    orders = exports.orders.join(order_revenue, "order_id", "left")
    state_totals = (
        with_customer(orders, exports.customers, STATE, BUYER, required=False)
        .groupBy(F.col(STATE).alias("state_code"))
        .agg(
            F.count("*").alias("order_count"),
            F.count_distinct(BUYER).alias("buyer_count"),
            sum_money("revenue").alias("revenue"),
        )
    )
    metric_cols = state_totals.columns[1:]
    population_100k = F.col("population_2017") / 100_000
    internet_users_100k = (
        population_100k * finite_or_null("internet_penetration_pct") / 100
    )
    return (
        exports.states.join(state_totals, "state_code", "left")
        .fillna(0, metric_cols)
        .select(
            "state_code",
            "region",
            *metric_cols,
            F.try_divide("order_count", population_100k).alias("orders_per_100k"),
            F.try_divide("buyer_count", internet_users_100k).alias(
                "buyers_per_100k_online"
            ),
        )
    )


def state_demand_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Correlate each economic metric with orders per capita, across states that have both values.

    `slope` is the change in orders per 100,000 residents per unit of the metric.
    """
    states = enrich_states(Exports(spark, source).states)
    regression_cols = F.col("orders_per_100k"), finite_or_null("value")
    return (
        states.unpivot("state_code", list(STATE_METRICS), "figure", "value")
        .join(state_market_penetration(spark, source), "state_code")
        .groupBy("figure")
        .agg(
            F.regr_count(*regression_cols).alias("state_count"),
            correlation(*regression_cols).alias("correlation"),
            F.regr_slope(*regression_cols).alias("slope"),
        )
    )


def repeat_buyer_cohorts(
    spark: SparkSession, source: Source, *, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Compute monthly retention for buyer cohorts defined by first purchase month.

    Orders are aggregated by buyer and month first, so each buyer's window has one row per month.
    """
    exports = Exports(spark, source)
    activity = (
        with_customer(
            get_orders_in_period(exports.orders_in(period), period),
            exports.customers,
            BUYER,
        )
        .groupBy(BUYER, month_start(DATE).alias("month"))
        .agg(F.count("*").alias("orders"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy(BUYER)))
    )
    month_offset = F.expr(
        "12 * (year(month) - year(cohort_month)) + month(month) - month(cohort_month)"
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return (
        activity.groupBy("cohort_month", month_offset.alias("months_since"))
        .agg(F.sum("orders").alias("order_count"), F.count("*").alias("active_buyers"))
        .withColumn("cohort_size", F.first("active_buyers").over(cohort_window))
        .withColumn("retention_pct", percentage("active_buyers", "cohort_size"))
    )


def approx_monthly_buyers(
    spark: SparkSession, source: Source, *, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Estimate distinct buyers by state and month, with totals that count each buyer once.

    The totals merge the per-group HLL sketches, so the orders are aggregated only once.
    """
    exports = Exports(spark, source)
    estimate = F.hll_sketch_estimate(F.hll_union_agg("buyers"))
    return (
        get_orders_in_period(exports.orders_in(period), period)
        .transform(with_customer, exports.customers, STATE, BUYER)
        .groupBy(STATE, month_start(DATE).alias("month_start"))
        .agg(F.count("*").alias("orders"), distinct_sketch(BUYER).alias("buyers"))
        .cube(STATE, "month_start")
        .agg(
            F.sum("orders").alias("order_count"),
            F.least(estimate, F.sum("orders")).alias("approx_buyers"),
        )
    )


def buyer_value_segments(
    spark: SparkSession, source: Source, *, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Assign each buyer an RFM segment by concatenating 1-5 recency, frequency and spend scores."""
    exports = Exports(spark, source)
    order_revenue = exports.items.groupBy("order_id").agg(
        sum_money("price").alias("revenue")
    )
    orders = get_orders_in_period(exports.orders_in(period), period).join(
        order_revenue, "order_id", "left"
    )
    buyers = materialize(
        with_customer(orders, exports.customers, BUYER)
        .groupBy(BUYER)
        .agg(
            F.datediff(F.lit(period.end), F.max(DATE)).alias("recency_days"),
            F.count("*").alias("order_count"),
            sum_money("revenue").alias("revenue"),
        )
    )
    rfm_metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("order_count"),
        "spend_score": F.col("revenue"),
    }
    scored = buyers.withColumns(quantile_scores(buyers, rfm_metrics, levels=5))
    return scored.withColumn(
        "segment", F.concat(*(F.col(name).cast("string") for name in rfm_metrics))
    )
