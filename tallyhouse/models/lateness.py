"""Predict at purchase time whether an order will miss its estimated delivery date.

Late orders are rare, but every delivered order provides a delivery duration. The model is
therefore a regression on log duration, and the late probability is the probability that the
duration exceeds the time allowed.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import finite_or_null, flag, zero_if_null
from tallyhouse.functions.times import SECONDS_PER_DAY, seconds_between
from tallyhouse.operators.calendar import DECEMBER
from tallyhouse.operators.combining import join_aggregate, stored_lookup
from tallyhouse.operators.demand import with_customer
from tallyhouse.session import map_concurrently
from tallyhouse.sources.schemas import DELIVERED, ESTIMATED, PURCHASED
from tallyhouse.sources.workspace import materialize_with_metrics

# Grouping keys for the features that target-encode historical delivery durations.
HISTORY_GROUP_KEYS = {
    "state_history": ["customer_state"],
    "route_history": ["customer_state", "seller_state"],
    "seller_history": ["seller_id"],
}
# Smoothing pseudo-count: shrinks each group toward the global mean by this many average orders.
PRIOR_ORDERS = 5

_ORDER_FEATURES = {
    "log_freight": "ln(1 + greatest(freight, 0))",
    "no_freight": "IF(freight > 0, 0, 1)",
    "crosses_states": "coalesce(double(customer_state != seller_state), 0.5D)",
    "in_december": f"IF(month({PURCHASED}) = {DECEMBER}, 1, 0)",
}

_MIN_DURATION_DAYS = 0.25
_MIN_STDDEV = 0.05
# With this slope, the logistic function approximates the standard normal CDF to within 0.01.
_LOGISTIC_SLOPE = 1.702


def _log_days(seconds: Column) -> Column:
    return F.ln(F.greatest(seconds / SECONDS_PER_DAY, F.lit(_MIN_DURATION_DAYS)))


def _get_shipment_features(items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Return each order's highest freight charge (a proxy for distance) and that item's seller."""
    freight_and_seller = F.struct(
        finite_or_null("freight_value").alias("freight"), "seller_id"
    )
    return (
        items.groupBy("order_id")
        .agg(F.max(freight_and_seller).alias("dearest"))
        .select("order_id", "dearest.*")
        .join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
    )


def _with_history_features(examples: DataFrame, global_mean: float) -> DataFrame:
    """Add each group's smoothed mean excess log duration, using leave-one-out to avoid leakage."""
    examples = examples.withColumn("excess", F.col("log_duration") - global_mean)

    def build_history_lookup(keys: list[str]) -> DataFrame:
        totals = F.sum("excess").alias("group_excess"), F.count("excess").alias(
            "group_orders"
        )
        return stored_lookup(examples.groupBy(*keys).agg(*totals))

    leave_one_out_sum = zero_if_null("group_excess") - zero_if_null("excess")
    leave_one_out_count = F.col("group_orders") - flag(F.col("excess").isNotNull())
    lookups = map_concurrently(
        examples.sparkSession, build_history_lookup, HISTORY_GROUP_KEYS.values()
    )
    enriched = examples
    for (feature, keys), lookup in zip(
        HISTORY_GROUP_KEYS.items(), lookups, strict=True
    ):
        enriched = (
            join_aggregate(enriched, lookup, keys)
            .withColumn(
                feature, leave_one_out_sum / (leave_one_out_count + PRIOR_ORDERS)
            )
            .drop("group_excess", "group_orders")
        )
    return enriched


def _with_late_probability(examples: DataFrame) -> DataFrame:
    """Fit on known durations and add each order's probability of exceeding the time allowed."""
    features = ["log_allowed", *_ORDER_FEATURES, *HISTORY_GROUP_KEYS]
    assembled = VectorAssembler(inputCols=features, outputCol="features").transform(
        examples
    )
    regression = LinearRegression(
        labelCol="log_duration", solver="normal", regParam=1e-6
    )
    model = regression.fit(assembled.dropna(subset="log_duration"))
    residual_stddev = max(model.summary.rootMeanSquaredError, _MIN_STDDEV)
    z_score = (F.col("log_allowed") - F.col("prediction")) / residual_stddev
    probability = 1 / (1 + F.exp(_LOGISTIC_SLOPE * z_score))
    return model.transform(assembled).withColumn("late_probability", probability)


def predict_lateness(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Return `late_probability`, and `is_late` if known, for orders placed on or after `cutoff`.

    `orders` must have delivery metrics, a purchase timestamp and an estimated delivery date. The
    model is trained only on orders both purchased and delivered before `cutoff`.
    """
    is_past = F.col(PURCHASED).cast("date") < cutoff
    delivery_seconds = seconds_between(PURCHASED, DELIVERED)
    is_training_row = (
        is_past & (F.col(DELIVERED).cast("date") < cutoff) & (delivery_seconds >= 0)
    )
    examples, metrics = materialize_with_metrics(
        with_customer(orders, customers, "customer_state", required=False)
        .join(_get_shipment_features(items, sellers), "order_id", "left")
        .select(
            "order_id",
            "customer_state",
            "seller_state",
            "seller_id",
            is_past.alias("is_past"),
            (1 - F.col("on_time_delivery")).alias("is_late"),
            F.when(is_training_row, _log_days(delivery_seconds)).alias("log_duration"),
            _log_days(seconds_between(PURCHASED, ESTIMATED) + SECONDS_PER_DAY).alias(
                "log_allowed"
            ),
            *(F.expr(sql).alias(name) for name, sql in _ORDER_FEATURES.items()),
        ),
        overall=F.avg("log_duration"),
    )
    if metrics["overall"] is None:
        scored = examples.withColumn("late_probability", F.lit(0.5))
    else:
        scored = _with_late_probability(
            _with_history_features(examples, metrics["overall"])
        )
    return scored.filter("NOT is_past").select(
        "order_id", "is_late", "late_probability"
    )
