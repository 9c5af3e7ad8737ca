"""Delivery time, on-time rate and order backlog metrics."""

from __future__ import annotations

from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import flag
from tallyhouse.functions.times import month_start, seconds_between, whole_days_between
from tallyhouse.operators.cleaning import parse_timestamps
from tallyhouse.period import Period
from tallyhouse.sources.schemas import (
    DELIVERED,
    ESTIMATED,
    MILESTONES,
    ORDER_TIMES,
    PURCHASED,
)

SECONDS_PER_HOUR = 3600

# The stages between consecutive order milestones.
STAGES = ("approval", "handling", "transit")

# Orders with these statuses are no longer open, even if they have no delivery timestamp.
TERMINAL_STATUSES = ("delivered", "canceled", "unavailable")


def add_delivery_metrics(orders: DataFrame) -> DataFrame:
    """Parse raw order timestamps and add three delivery metrics, based on whole days rounded down.

    `delivery_days` is the time from purchase to delivery, or null if negative.
    `delivery_vs_estimate` is positive for late deliveries. `on_time_delivery` is null if not yet
    delivered, 1 if delivered by the end of the estimated day, and 0 if late or without an estimate.
    """
    delivery_days = whole_days_between(PURCHASED, DELIVERED)
    delay_days = whole_days_between(ESTIMATED, DELIVERED)
    return parse_timestamps(orders, ORDER_TIMES).withColumns(
        {
            "delivery_days": F.when(delivery_days >= 0, delivery_days),
            "delivery_vs_estimate": delay_days,
            "on_time_delivery": F.when(
                F.col(DELIVERED).isNotNull(), flag(delay_days <= 0)
            ),
        }
    )


def compute_stage_hours(orders: DataFrame) -> DataFrame:
    """Return purchase month and `hours` (null if unknown or negative) per raw order and `stage`."""
    stage_seconds = {
        stage: seconds_between(start, end)
        for stage, (start, end) in zip(
            STAGES, pairwise(MILESTONES.values()), strict=True
        )
    }
    return (
        parse_timestamps(orders, ORDER_TIMES)
        .withColumns(
            {"month_start": month_start(F.col(PURCHASED).cast("date")), **stage_seconds}
        )
        .unpivot("month_start", list(STAGES), "stage", "seconds")
        .withColumn(
            "hours", F.expr(f"IF(seconds >= 0, seconds / {SECONDS_PER_HOUR}, NULL)")
        )
        .drop("seconds")
    )


def delivery_aggregates(condition: str = "true") -> list[Column]:
    """Return delivery time and on-time aggregates for the orders that match a SQL condition."""
    days_expr = f"IF({condition}, delivery_days, NULL)"
    on_time_expr = f"IF({condition}, on_time_delivery, NULL)"
    return [
        F.expr(f"count_if({condition}) AS total_orders"),
        F.expr(f"count({days_expr}) AS orders_with_delivery_days"),
        F.expr(f"count_if({on_time_expr} = 1) AS on_time_orders"),
        F.expr(f"count_if({on_time_expr} = 0) AS late_orders"),
        F.expr(f"round(avg({days_expr}), 1) AS avg_delivery_days"),
        F.expr(f"round(avg(100 * {on_time_expr}), 1) AS on_time_pct"),
    ]


def compute_backlog(orders: DataFrame, groups: DataFrame, period: Period) -> DataFrame:
    """Count opened, closed, still open and overdue orders per row of `groups` and date.

    An order is open from purchase to delivery, and overdue from its estimated delivery date. Each
    order emits at most four dated events whose running totals give the backlog, which avoids
    exploding it into one row per open day. Orders delivered before their purchase are excluded.
    """
    day_before_start = period.start - timedelta(days=1)
    is_pending = ~F.coalesce(
        F.col("order_status").isin(*TERMINAL_STATUSES), F.lit(False)
    )
    valid_orders = parse_timestamps(orders, ORDER_TIMES).dropna(subset=PURCHASED)
    valid_orders = valid_orders.filter(
        F.coalesce(F.col(DELIVERED) >= F.col(PURCHASED), is_pending)
    )
    open_date, close_date, due_date = map(F.to_date, (PURCHASED, DELIVERED, ESTIMATED))
    becomes_overdue = due_date.isNotNull() & (
        close_date.isNull() | (due_date < close_date)
    )
    event_dates = {
        "opened_orders": open_date,
        "closed_orders": close_date,
        "fell_due": F.when(becomes_overdue, F.greatest(open_date, due_date)),
        "closed_late": F.when(becomes_overdue, close_date),
    }
    daily_counts = (
        valid_orders.withColumns(event_dates)
        .unpivot(groups.columns, list(event_dates), "event", "day")
        .dropna(subset="day")
        .groupBy(
            *groups.columns, F.greatest("day", F.lit(day_before_start)).alias("date")
        )
        .agg(*(F.count_if(F.col("event") == name).alias(name) for name in event_dates))
    )
    cumulative_window = Window.partitionBy(*groups.columns).orderBy("date")
    running_totals = {
        "open_orders": F.expr("sum(opened_orders - closed_orders)").over(
            cumulative_window
        ),
        "overdue_orders": F.expr("sum(fell_due - closed_late)").over(cumulative_window),
    }
    return (
        groups.withColumn(
            "date", F.explode(Period(day_before_start, period.end).dates())
        )
        .join(daily_counts, [*groups.columns, "date"], "left")
        .fillna(0, subset=list(event_dates))
        .withColumns(running_totals)
        .filter(F.col("date") > day_before_start)
        .drop("fell_due", "closed_late")
    )
