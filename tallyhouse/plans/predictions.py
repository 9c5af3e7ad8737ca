"""Model training jobs. Predictions are returned with actual values for evaluation."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.models.categories import predict_categories
from tallyhouse.models.forecast import forecast_by_state
from tallyhouse.models.lateness import predict_lateness
from tallyhouse.models.regression import fit_least_squares
from tallyhouse.operators import demand
from tallyhouse.operators.calendar import DATE, build_calendar_with_candidates
from tallyhouse.operators.categories import UNKNOWN_CATEGORY
from tallyhouse.operators.delivery import add_delivery_metrics
from tallyhouse.period import ANALYSIS_PERIOD, Period
from tallyhouse.sources.exports import Exports, Source
from tallyhouse.sources.schemas import CATEGORY, ESTIMATED
from tallyhouse.sources.tables import literal_table
from tallyhouse.warehouse.staging import Staging

DEMAND_FEATURES = (
    "day_index",
    "is_holiday",
    "is_weekend",
    "is_friday",
    "christmas_season",
    "is_major_event",
    "is_shopping_holiday",
    "is_mid_month",
    "is_last_3_days",
    "is_day_24_non_december",
    "usd_brl_rate",
    "selic_target",
)

LATENESS_CUTOFF = date(2018, 5, 1)

# Product IDs are hexadecimal, so splitting on these last digits gives a 3/16 holdout set.
HOLDOUT_DIGITS = ("0", "1", "2")


def daily_demand_regression(
    spark: SparkSession, source: Source, *, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Regress daily order counts on trend, calendar and economic features.

    Constant features get a null coefficient. If features are collinear, all coefficients are null.
    """
    staging = Staging(Exports(spark, source), period)
    indicators = staging.cleaned("dim_economic_indicators").withColumnRenamed(
        "date", DATE
    )
    train_df = (
        demand.add_daily_order_counts(
            staging.exports.orders, staging.cleaned("dim_holidays"), period
        )
        .join(F.broadcast(indicators), DATE, "left")
        .withColumn("day_index", F.datediff(DATE, F.lit(period.start)))
    )
    fit = fit_least_squares(train_df, demand.DAILY_ORDERS, DEMAND_FEATURES)
    estimates = {"intercept": fit.intercept, **fit.coefficients} if fit.unique else {}
    r_squared = fit.r_squared if fit.unique else None
    rows = [
        (term, estimates.get(term), r_squared)
        for term in ("intercept", *DEMAND_FEATURES)
    ]
    return literal_table(
        spark, rows, "term string, coefficient double, r_squared double"
    )


def state_demand_forecast(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = ANALYSIS_PERIOD,
    days: int = 28,
) -> DataFrame:
    """Forecast orders per state for the period's last `days` days, training on earlier dates."""
    exports = Exports(spark, source)
    orders = demand.with_customer(
        demand.get_orders_in_period(exports.orders_in(period), period),
        exports.customers,
        "customer_state",
    ).withColumnRenamed("customer_state", "state_code")
    return forecast_by_state(
        demand.daily_orders(orders, by=["state_code"]),
        exports.states,
        build_calendar_with_candidates(exports.holidays, period),
        last_known=period.end - timedelta(days=days),
    )


def late_delivery_model(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = ANALYSIS_PERIOD,
    cutoff: date = LATENESS_CUTOFF,
) -> DataFrame:
    """Predict late-delivery risk for orders on or after `cutoff`, using purchase-time features."""
    exports = Exports(spark, source)
    orders = demand.get_orders_in_period(exports.orders_in(period), period)
    orders = add_delivery_metrics(orders).dropna(subset=ESTIMATED)
    return predict_lateness(
        orders, exports.customers, exports.items, exports.sellers, cutoff
    )


def product_category_model(spark: SparkSession, source: Source) -> DataFrame:
    """Predict categories for unlabelled products, and for a holdout set to evaluate the model."""
    products = Exports(spark, source).products.withColumn(
        "actual_category", F.nullif(CATEGORY, F.lit(UNKNOWN_CATEGORY))
    )
    split = (
        F.when(F.col("actual_category").isNull(), "unlabelled")
        .when(F.right("product_id", F.lit(1)).isin(*HOLDOUT_DIGITS), "holdout")
        .otherwise("training")
    )
    train_df = products.filter(split == "training")
    scoring_df = products.filter(split != "training")
    return predict_categories(train_df, scoring_df, label="actual_category").select(
        "product_id", split.alias("role"), "actual_category", "predicted_category"
    )
