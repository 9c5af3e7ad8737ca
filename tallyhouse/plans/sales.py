"""Sales analysis jobs. Revenue is the exact sum of item prices, excluding freight."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import MONEY, money, percentage, sum_money
from tallyhouse.functions.times import month_start
from tallyhouse.operators.baskets import association_rules
from tallyhouse.operators.calendar import DATE, calendar_dimension
from tallyhouse.operators.categories import UNKNOWN_CATEGORY, with_category
from tallyhouse.operators.cleaning import get_valid_review_scores
from tallyhouse.operators.combining import broadcast_lookup, join_aggregate, union_all
from tallyhouse.operators.delivery import add_delivery_metrics
from tallyhouse.operators.demand import (
    get_orders_in_period,
    get_sales_in_period,
    with_customer,
)
from tallyhouse.operators.indicators import build_indicator_dimension, seed_from_history
from tallyhouse.operators.ranking import top_rows
from tallyhouse.period import ANALYSIS_PERIOD, Period
from tallyhouse.sources.exports import Exports, Source
from tallyhouse.sources.feeds import (
    extract_observations,
    parse_feeds,
    filter_warehouse_feeds,
)
from tallyhouse.sources.versions import replace_table
from tallyhouse.sources.workspace import output_folder

SALES_FLAGS = (
    "is_holiday",
    "is_carnival",
    "is_shopping_holiday",
    "is_major_event",
    "christmas_season",
    "is_weekend",
)


def _sales_aggregates() -> list[Column]:
    return [F.count("*").alias("item_count"), sum_money("price").alias("revenue")]


def revenue_cube(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    period: Period = ANALYSIS_PERIOD,
) -> DataFrame:
    """Write a cube of order and item counts, revenue and freight by month, region and category.

    An order has one month and region but may span categories. Items are aggregated to one line per
    order and category, and each order's first line is marked. This makes distinct order counts
    plain sums at every level, so the cube expands pre-aggregated totals instead of item rows.
    """
    exports = Exports(spark, source)
    dimensions = ["month_start", "region", "category"]
    regions = exports.states.selectExpr("state_code AS customer_state", "region")
    orders = (
        get_orders_in_period(exports.orders_in(period), period)
        .transform(with_customer, exports.customers, "customer_state", required=False)
        .join(broadcast_lookup(regions), "customer_state", "left")
        .select("order_id", month_start(DATE).alias("month_start"), "region")
        .fillna(UNKNOWN_CATEGORY, subset=["region"])
    )
    order_lines = (
        with_category(exports.items, exports.products)
        .groupBy("order_id", "category")
        .agg(*_sales_aggregates(), sum_money("freight_value").alias("freight"))
        .withColumn(
            "line",
            F.row_number().over(Window.partitionBy("order_id").orderBy("category")),
        )
    )
    totals = [
        F.sum("item_count").alias("item_count"),
        sum_money("revenue").alias("revenue"),
        sum_money("freight").alias("freight"),
    ]
    order_count = F.expr("IF(grouping(category) = 1, sum(first_lines), sum(lines))")
    cube = (
        order_lines.join(orders, "order_id")
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("lines"),
            F.expr("count_if(line = 1) AS first_lines"),
            *totals,
        )
        .cube(*dimensions)
        .agg(order_count.alias("order_count"), *totals)
    )
    return replace_table(
        cube, output_folder(spark, output_dir, "sales") / "revenue_cube"
    )


def monthly_sales_trend(
    spark: SparkSession, source: Source, *, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Compute monthly revenue per category, with growth rates and a running total."""
    exports = Exports(spark, source)
    monthly_revenue = (
        get_sales_in_period(
            exports.items, exports.orders_in(period), exports.products, period
        )
        .groupBy("category", month_start(DATE).alias("month"))
        .agg(sum_money("price").alias("revenue"))
    )
    gap_filled = (
        monthly_revenue.groupBy("category")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month", "revenue"))).alias(
                "sold"
            )
        )
        .withColumn("month_start", F.explode(period.months()))
        .withColumn("revenue", money(F.try_element_at("sold", "month_start")))
    )
    category_window = Window.partitionBy("category").orderBy("month_start")
    revenue = F.col("revenue").cast("double")

    def compute_growth_rate(lag_months: int) -> Column:
        return (
            F.try_divide(revenue, F.lag(revenue, lag_months).over(category_window)) - 1
        )

    return gap_filled.select(
        "category",
        "month_start",
        "revenue",
        F.sum("revenue").over(category_window).cast(MONEY).alias("running_revenue"),
        compute_growth_rate(1).alias("month_growth"),
        compute_growth_rate(12).alias("year_growth"),
    )


def real_revenue_trend(
    spark: SparkSession, source: Source, *, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Compute monthly USD revenue and inflation-adjusted revenue to show real growth.

    USD conversion uses the daily exchange rate. `price_index` is 1 before the first month and
    compounds each month's inflation percentage, as of the month's last date in the period.
    Inflation observations before the period are included, as the first month usually needs one.
    """
    exports = Exports(spark, source)
    daily_revenue = (
        exports.items.join(
            get_orders_in_period(exports.orders_in(period), period), "order_id"
        )
        .groupBy(F.col(DATE).alias("date"))
        .agg(sum_money("price").alias("revenue"))
    )
    log_growth = F.log1p(F.col("inflation") / 100)
    history = parse_feeds(
        filter_warehouse_feeds(exports.feeds), Period(date.min, period.end)
    )
    history_filter = (F.col("series_name") == "ipca_inflation") | period.contains(
        F.col("date")
    )
    return (
        build_indicator_dimension(
            seed_from_history(
                extract_observations(history).filter(history_filter), period
            ),
            period,
        )
        .join(F.broadcast(daily_revenue), "date", "left")
        .groupBy(month_start("date").alias("month_start"))
        .agg(
            sum_money("revenue").alias("revenue"),
            F.sum(F.try_divide(money("revenue"), "usd_brl_rate")).alias("revenue_usd"),
            F.max_by("ipca_inflation", "date").alias("inflation"),
        )
        .withColumn(
            "price_index", F.exp(F.sum(log_growth).over(Window.orderBy("month_start")))
        )
        .withColumn("real_revenue", F.try_divide("revenue", "price_index"))
        .drop("inflation")
    )


def holiday_sales_impact(
    spark: SparkSession, source: Source, *, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Compare each category's mean daily revenue on holidays, events and weekends to other days.

    Totals are divided by the number of calendar days, so days without sales count as zero.
    """
    exports = Exports(spark, source)
    flags = (
        calendar_dimension(exports.holidays, period)
        .unpivot(DATE, list(SALES_FLAGS), "flag", "applies")
        .withColumn("flagged_days", F.sum("applies").over(Window.partitionBy("flag")))
    )
    return (
        get_sales_in_period(
            exports.items, exports.orders_in(period), exports.products, period
        )
        .groupBy("category", DATE)
        .agg(sum_money("price").alias("revenue"))
        .join(F.broadcast(flags), DATE)
        .groupBy("category", "flag", "flagged_days")
        .agg(
            *(
                F.expr(f"double(sum(IF(applies = {s}, revenue, 0))) AS total{s}")
                for s in (1, 0)
            )
        )
        .selectExpr(
            "category",
            "flag",
            "flagged_days",
            "try_divide(total1, flagged_days) AS flagged_mean",
            f"try_divide(total0, {period.days} - flagged_days) AS other_mean",
            "try_divide(flagged_mean, other_mean) AS lift",
        )
    )


def payment_method_mix(
    spark: SparkSession, source: Source, *, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Compute each payment method's monthly count, amount, share and average instalments.

    Payment types are case-insensitive, and nulls are reported as "unknown".
    """
    exports = Exports(spark, source)
    method = F.coalesce(F.lower("payment_type"), F.lit(UNKNOWN_CATEGORY))
    month_total = F.sum("amount_paid").over(Window.partitionBy("month_start"))
    return (
        exports.payments.join(
            get_orders_in_period(exports.orders_in(period), period), "order_id"
        )
        .groupBy(month_start(DATE).alias("month_start"), method.alias("payment_type"))
        .agg(
            F.count("*").alias("payment_count"),
            F.avg("payment_installments").alias("avg_installments"),
            sum_money("payment_value").alias("amount_paid"),
        )
        .withColumn("amount_pct", percentage("amount_paid", month_total))
    )


def top_products_by_category(
    spark: SparkSession, source: Source, *, k: int = 10
) -> DataFrame:
    """Return each category's top `k` products by revenue, with their share of its total."""
    exports = Exports(spark, source)
    # The filter makes both plan branches read the same columns, so they reuse one scan and shuffle.
    sales = (
        exports.items.groupBy("product_id")
        .agg(*_sales_aggregates())
        .filter("item_count > 0")
    )
    products = with_category(sales, exports.products, how="inner")
    totals = products.groupBy("category").agg(
        F.sum("revenue").cast("double").alias("total")
    )
    top_products = top_rows(
        products, [F.desc("revenue"), "product_id"], k, by=["category"]
    )
    return top_products.join(totals, "category").select(
        "category",
        "place",
        "product_id",
        "item_count",
        "revenue",
        percentage("revenue", "total").alias("revenue_pct"),
    )


def basket_category_rules(
    spark: SparkSession, source: Source, *, min_baskets: int = 2
) -> DataFrame:
    """Mine association rules for categories bought together, with confidence and lift."""
    exports = Exports(spark, source)
    categorized_items = with_category(exports.items, exports.products, how="inner")
    return association_rules(categorized_items, "order_id", "category", min_baskets)


def seller_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Compute sales volume, revenue, on-time delivery rate and average review score per seller.

    Before the join, items are aggregated per seller and order, and delivery and review metrics per
    order. This avoids fan-out, so each order and review counts once per seller.
    """
    exports = Exports(spark, source)
    deliveries = add_delivery_metrics(exports.orders).select(
        "order_id", "on_time_delivery"
    )
    order_metrics = (
        union_all([deliveries, get_valid_review_scores(exports.reviews)])
        .groupBy("order_id")
        .agg(
            F.max("on_time_delivery").alias("on_time"),
            F.count("review_score").alias("reviews"),
            F.sum("review_score").alias("points"),
        )
    )
    sales = exports.items.groupBy("seller_id", "order_id").agg(*_sales_aggregates())
    scorecards = (
        join_aggregate(sales, order_metrics, ["order_id"], "left")
        .groupBy("seller_id")
        .agg(
            F.sum("item_count").alias("item_count"),
            sum_money("revenue").alias("revenue"),
            F.count("order_id").alias("order_count"),
            percentage(F.sum("on_time"), F.count("on_time")).alias("on_time_pct"),
            F.sum("reviews").alias("review_count"),
            F.try_divide(F.sum("points"), F.sum("reviews")).alias("avg_review_score"),
        )
    )
    fill_columns = ["item_count", "revenue", "order_count", "review_count"]
    return (
        exports.sellers.select("seller_id")
        .join(scorecards, "seller_id", "left")
        .fillna(0, fill_columns)
    )
