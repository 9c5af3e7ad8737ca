"""Analytics jobs for delivery times and their impact on customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.geo import great_circle_km
from tallyhouse.functions.numbers import finite_or_null, flag, percentage, sum_money
from tallyhouse.functions.times import seconds_between
from tallyhouse.operators.calendar import DECEMBER
from tallyhouse.operators.cleaning import (
    parse_timestamps,
    get_valid_review_scores,
    with_non_null_column,
)
from tallyhouse.operators.combining import aggregate_into_rows, stored_lookup
from tallyhouse.operators.delivery import (
    compute_backlog,
    delivery_aggregates,
    add_delivery_metrics,
    compute_stage_hours,
)
from tallyhouse.operators.demand import get_orders_in_period, with_customer
from tallyhouse.operators.places import ZIP, strip_column_prefix, compute_zip_centres
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.period import ANALYSIS_PERIOD, Period
from tallyhouse.sources.exports import Exports, Source
from tallyhouse.sources.schemas import (
    APPROVED,
    HANDED_TO_CARRIER,
    ORDER_TIMES,
    PURCHASED,
)
from tallyhouse.sources.workspace import materialize
from tallyhouse.stats import assumption_verdict
from tallyhouse.stats.means import ttest_one_sample
from tallyhouse.stats.normality import shapiro_wilk
from tallyhouse.stats.ranks import levene, mann_whitney

STATE = "customer_state"
PERCENTILES = (25, 50, 75, 95, 99)

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_SKETCH_ACCURACY = 2000


def delivery_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Report delivery times and on-time rate, for all orders and for those marked delivered."""
    scopes = {"all": "true", "delivered": "order_status = 'delivered'"}
    aggs_by_scope = {
        scope: delivery_aggregates(condition) for scope, condition in scopes.items()
    }
    return aggregate_into_rows(
        add_delivery_metrics(Exports(spark, source).orders), "scope", aggs_by_scope
    )


def approx_delivery_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate delivery time percentiles by state using mergeable sketches."""
    exports = Exports(spark, source)
    fractions = [percent / 100 for percent in PERCENTILES]
    percentile_cols = [
        F.col("days")[index].alias(f"p{percent}")
        for index, percent in enumerate(PERCENTILES)
    ]
    return (
        with_customer(
            add_delivery_metrics(exports.orders),
            exports.customers,
            STATE,
            required=False,
        )
        .groupBy(STATE)
        .agg(
            F.count("delivery_days").alias("order_count"),
            F.percentile_approx("delivery_days", fractions, _SKETCH_ACCURACY).alias(
                "days"
            ),
        )
        .filter("order_count > 0")
        .select(STATE, "order_count", *percentile_cols)
    )


def delivery_stage_durations(
    spark: SparkSession, source: Source, *, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Compute monthly median and p90 durations of the approval, seller and carrier stages."""
    orders = get_orders_in_period(Exports(spark, source).orders_in(period), period)
    stages = materialize(compute_stage_hours(orders))
    quantiles = {"median_hours": 0.5, "p90_hours": 0.9}
    durations = exact_quantiles(stages, ["month_start", "stage"], "hours", quantiles)
    return durations.withColumnRenamed("value_count", "order_count")


def delivery_route_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Report delivery time, on-time rate and freight percentage by seller state and customer state.

    Each order is counted once per route, regardless of its number of items.
    """
    exports = Exports(spark, source)
    shipments = (
        exports.items.join(exports.sellers.dropna(subset="seller_state"), "seller_id")
        .groupBy("order_id", "seller_state")
        .agg(
            sum_money("price").alias("price"),
            sum_money("freight_value").alias("freight"),
        )
    )
    orders = with_customer(
        add_delivery_metrics(exports.orders), exports.customers, STATE
    )
    return (
        shipments.join(orders, "order_id")
        .groupBy("seller_state", STATE)
        .agg(
            F.count("*").alias("order_count"),
            F.avg("delivery_days").alias("avg_delivery_days"),
            F.avg(F.col("on_time_delivery") * 100).alias("on_time_pct"),
            percentage(F.sum("freight"), F.sum("price")).alias("freight_pct"),
        )
    )


def delivery_estimate_bias(spark: SparkSession, source: Source) -> DataFrame:
    """Run a one-sample t-test per seller on the deviation from the estimated delivery date."""
    exports = Exports(spark, source)
    order_sellers = exports.items.select("order_id", "seller_id").dropna().distinct()
    deliveries = order_sellers.join(add_delivery_metrics(exports.orders), "order_id")
    results = ttest_one_sample(
        deliveries, "delivery_vs_estimate", mu=0, by=["seller_id"]
    )
    renames = {"n": "order_count", "mean": "mean_deviation", "std": "std_deviation"}
    return results.filter("n > 0").withColumnsRenamed(renames)


def delivery_normality_by_state(spark: SparkSession, source: Source) -> DataFrame:
    """Check the normality assumption for each state's delivery times with a Shapiro-Wilk test."""
    exports = Exports(spark, source)
    orders = with_customer(
        add_delivery_metrics(exports.orders), exports.customers, STATE
    )
    results = shapiro_wilk(orders, "delivery_days", by=[STATE]).withColumnRenamed(
        "n", "order_count"
    )
    return results.withColumn("normality", assumption_verdict("p_value"))


def late_review_rank_test(spark: SparkSession, source: Source) -> DataFrame:
    """Compare review scores of late and on-time orders by state with Mann-Whitney and Levene tests."""
    exports = Exports(spark, source)
    is_late = 1 - F.col("on_time_delivery")
    delivered = with_non_null_column(
        add_delivery_metrics(exports.orders), "is_late", is_late
    )
    delivered_with_state = with_customer(delivered, exports.customers, STATE)
    scores = get_valid_review_scores(exports.reviews).join(
        delivered_with_state, "order_id"
    )
    rank_test = mann_whitney(scores, "review_score", "is_late", by=[STATE])
    variance_test = levene(scores, "review_score", "is_late", by=[STATE])
    return rank_test.withColumnsRenamed({"n1": "n_late", "n0": "n_on_time"}).join(
        variance_test, STATE
    )


def shipping_distance_bands(
    spark: SparkSession, source: Source, *, band_km: int = 250
) -> DataFrame:
    """Report average freight cost and delivery time by seller-to-customer distance band."""
    exports = Exports(spark, source)
    zip_centres = stored_lookup(compute_zip_centres(exports.geolocation))

    def geocode(df: DataFrame, prefix: str) -> DataFrame:
        geocoded = strip_column_prefix(df, prefix).join(zip_centres, ZIP)
        return geocoded.selectExpr(
            *(f"{name} AS {prefix}_{name}" for name in ("id", "lat", "lng"))
        )

    destinations = add_delivery_metrics(exports.orders).join(
        geocode(exports.customers, "customer"), "customer_id", "left"
    )
    distance = great_circle_km(
        "seller_lat", "seller_lng", "customer_lat", "customer_lng"
    )
    return (
        exports.items.join(geocode(exports.sellers, "seller"), "seller_id", "left")
        .join(destinations, "order_id", "left")
        .groupBy((F.floor(distance / band_km) * band_km).cast("int").alias("band_km"))
        .agg(
            F.count("*").alias("item_count"),
            F.avg(finite_or_null("freight_value")).alias("avg_freight"),
            F.avg("delivery_days").alias("avg_delivery_days"),
        )
    )


def seller_december_handling_test(spark: SparkSession, source: Source) -> DataFrame:
    """Run a Mann-Whitney test per seller on handling times for December versus other purchases.

    Each order is counted once per seller. Sellers with few orders get an exact p-value.
    """
    exports = Exports(spark, source)
    orders = parse_timestamps(exports.orders, ORDER_TIMES).dropna(subset=PURCHASED)
    orders = with_non_null_column(
        orders, "seconds", seconds_between(APPROVED, HANDED_TO_CARRIER)
    )
    handling_times = orders.filter("seconds >= 0").select(
        "order_id", "seconds", flag(F.month(PURCHASED) == DECEMBER).alias("in_december")
    )
    order_sellers = exports.items.select("order_id", "seller_id").dropna().distinct()
    seller_handling_times = handling_times.join(order_sellers, "order_id")
    results = mann_whitney(
        seller_handling_times, "seconds", "in_december", by=["seller_id"], exact=True
    )
    return results.filter("n1 > 0 AND n0 > 0")


def order_backlog_by_state(
    spark: SparkSession, source: Source, *, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Count orders awaiting delivery and overdue orders by state and date."""
    exports = Exports(spark, source)
    orders = with_customer(exports.orders, exports.customers, STATE)
    states = exports.states.select("state_code")
    return compute_backlog(
        orders.withColumnRenamed(STATE, "state_code"), states, period
    )
