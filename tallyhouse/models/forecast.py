"""Forecast daily orders by state.

Most states have too few orders to estimate their own calendar effects. Calendar effects and trend
are therefore fitted to the national total with Poisson regression, and the national forecast is
allocated to states by their recent share of orders.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.operators.calendar import DATE
from tallyhouse.operators.demand import DAILY_ORDERS
from tallyhouse.sources.workspace import materialize

# Half-life of the exponential decay applied to each day's sample weight.
HALF_LIFE_DAYS = 180

CALENDAR_EFFECTS = (
    "is_holiday",
    "christmas_season",
    "is_major_event",
    "is_first_3_days",
    "is_mid_month",
    "is_last_3_days",
    "is_day_24_non_december",
)


def _with_national_forecast(days: DataFrame) -> DataFrame:
    """Add the `national` forecast to `days`, which needs `age`, `weight` and past `total` orders."""
    derived_features = {
        "trend": F.col("age") / -365,
        "bend": (F.col("age") / 365) ** 2,
        **{
            f"weekday_{day}": (F.col("weekday") == day).cast("int")
            for day in range(1, 7)
        },
    }
    assembler = VectorAssembler(
        inputCols=[*derived_features, *CALENDAR_EFFECTS], outputCol="features"
    )
    assembled = assembler.transform(days.withColumns(derived_features))
    # Exclude shopping holidays: they are rare, vary widely and would bias the weekday effects.
    training = assembled.filter("weight > 0 AND is_shopping_holiday = 0")
    regression = GeneralizedLinearRegression(
        family="poisson",
        labelCol="total",
        weightCol="weight",
        predictionCol="national",
        regParam=0.01,
        tol=1e-4,
    )
    predictions = regression.fit(training).transform(assembled)
    return predictions.select(DATE, "age", "weekday", "weight", "total", "national")


def forecast_by_state(
    daily_orders: DataFrame, states: DataFrame, calendar: DataFrame, last_known: date
) -> DataFrame:
    """Return actual, naive and forecast orders per state and calendar date after `last_known`.

    `daily_orders` holds order counts per `state_code` and date. The naive baseline repeats the last
    known week. Orders after `last_known` are reported as actuals but do not affect the forecast.
    """
    daily_orders = materialize(daily_orders.join(states, "state_code", "left_semi"))
    national_totals = daily_orders.groupBy(DATE).agg(F.sum(DAILY_ORDERS).alias("total"))
    days = materialize(
        calendar.join(F.broadcast(national_totals), DATE, "left")
        .fillna(0, subset=["total"])
        .withColumn("age", F.datediff(F.lit(last_known), DATE))
        .withColumn(
            "weight", F.expr(f"IF(age >= 0, pow(0.5D, age / {HALF_LIFE_DAYS}), 0)")
        )
    )
    national_forecast = _with_national_forecast(days)
    all_dates = F.explode(days.select(F.collect_list(DATE)).scalar())

    orders = F.col(DAILY_ORDERS)
    running_window = Window.partitionBy("state_code").orderBy(DATE)
    state_sum, national_sum = (
        F.expr(f"sum(weight * {name})").over(running_window)
        for name in (DAILY_ORDERS, "total")
    )
    last_week_orders = F.max(F.when(F.col("age").between(0, 6), orders))
    return (
        states.select("state_code", all_dates.alias(DATE))
        .join(daily_orders, ["state_code", DATE], "left")
        .fillna(0, subset=[DAILY_ORDERS])
        .join(F.broadcast(national_forecast), DATE)
        .select(
            "state_code",
            F.col(DATE).alias("forecast_date"),
            orders.alias("actual_orders"),
            last_week_orders.over(Window.partitionBy("state_code", "weekday")).alias(
                "naive_orders"
            ),
            zero_if_null(
                F.try_divide(state_sum, national_sum) * F.col("national")
            ).alias("forecast_orders"),
        )
        .filter(F.col("forecast_date") > last_known)
    )
