"""Jobs that test calendar effects on demand for statistical significance.

The unit of observation is a date with at least one order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import calendar, demand
from tallyhouse.operators.calendar import DATE
from tallyhouse.operators.categories import with_category
from tallyhouse.operators.demand import (
    DAILY_ORDERS,
    daily_orders,
    get_orders_in_period,
    with_customer,
)
from tallyhouse.period import ANALYSIS_PERIOD, Period
from tallyhouse.sources.exports import Exports, Source
from tallyhouse.stats import effects, means, selection

PAYDAY_PERIODS = {
    "first_3_days": "is_first_3_days",
    "day_1": "is_day_1",
    "mid_month": "is_mid_month",
    "last_3_days": "is_last_3_days",
}

_DAY_24_CONTRASTS = {
    "across_months": "december_vs_other_24ths",
    "within_month": "within_december",
    "outside_month": "outside_december",
}

_MOMENT_COLUMNS = ("n1", "n0", "mean1", "mean0", "std1", "std0")
_T_TEST_COLUMNS = (
    *_MOMENT_COLUMNS,
    "difference",
    "t_stat",
    "p_value",
    "cohens_d",
    "effect_size",
    "verdict",
)


def _read_daily_orders(exports: Exports, period: Period) -> DataFrame:
    return daily_orders(get_orders_in_period(exports.orders_in(period), period))


def _filter_business_days(daily: DataFrame, exports: Exports) -> DataFrame:
    """Exclude weekends and holidays, which would mask payday effects, and add payday flags."""
    flagged_days = calendar.holiday_flags(calendar.date_parts(daily), exports.holidays)
    return calendar.payday_flags(calendar.filter_business_days(flagged_days))


def payday_lift_study(
    spark: SparkSession, source: Source, *, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Compare mean daily orders in each payday period with the overall daily mean."""
    daily = calendar.payday_flags(_read_daily_orders(Exports(spark, source), period))
    return demand.period_lift(daily, PAYDAY_PERIODS)


def month_end_study(
    spark: SparkSession, source: Source, *, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Run a t-test of business days in a month's last three days against other business days."""
    exports = Exports(spark, source)
    daily = _filter_business_days(_read_daily_orders(exports, period), exports)
    return means.ttest_two_sample(daily, DAILY_ORDERS, "is_last_3_days").select(
        *_T_TEST_COLUMNS
    )


def mid_month_study(
    spark: SparkSession, source: Source, *, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Test business days on the 14th-16th against the rest, using ranks if assumptions fail."""
    exports = Exports(spark, source)
    daily = _filter_business_days(_read_daily_orders(exports, period), exports)
    results = effects.t_test_with_assumption_checks(daily, DAILY_ORDERS, "is_mid_month")
    return results.select(*_T_TEST_COLUMNS, *results.drop(*_T_TEST_COLUMNS).columns)


def day_24_study(
    spark: SparkSession, source: Source, *, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Use three contrasts to test whether the day-24 effect occurs in December or every month."""
    results = effects.day_anomaly_study(
        _read_daily_orders(Exports(spark, source), period)
    )
    return results.replace(_DAY_24_CONTRASTS, subset=["contrast"])


def day_24_attribution(
    spark: SparkSession, source: Source, *, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Determine whether Christmas Eve explains the peak on the 24th and needs its own feature."""
    attribution = effects.anomaly_attribution(
        _read_daily_orders(Exports(spark, source), period)
    )
    renames = {"month_mean": "december_mean", "driven_by_month": "driven_by_december"}
    return attribution.withColumnsRenamed(renames)


def calendar_effects_by_state(
    spark: SparkSession, source: Source, *, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Test month-start, mid-month and month-end effects per state, using business days only."""
    exports = Exports(spark, source)
    state_col = "customer_state"
    effect_names = ["first_3_days", "mid_month", "last_3_days"]
    orders = get_orders_in_period(exports.orders_in(period), period)
    orders = with_customer(orders, exports.customers, state_col)
    samples = (
        _filter_business_days(daily_orders(orders, by=[state_col]), exports)
        .withColumnsRenamed({PAYDAY_PERIODS[effect]: effect for effect in effect_names})
        .unpivot([state_col, DAILY_ORDERS], effect_names, "effect", "applies")
    )
    results = means.ttest_two_sample(
        samples, DAILY_ORDERS, "applies", by=[state_col, "effect"]
    )
    stat_cols = (
        "n1",
        "n0",
        "mean1",
        "mean0",
        "difference_pct",
        "t_stat",
        "p_value",
        "cohens_d",
    )
    return results.select(state_col, "effect", *stat_cols)


def weekday_anova_by_category(
    spark: SparkSession, source: Source, *, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Run a one-way ANOVA of daily orders by weekday for each category."""
    exports = Exports(spark, source)
    daily = (
        with_category(exports.items, exports.products, how="inner")
        .select("order_id", "category")
        .distinct()
        .join(get_orders_in_period(exports.orders_in(period), period), "order_id")
        .transform(daily_orders, by=["category"])
        .withColumn("weekday", F.weekday(DATE))
    )
    return means.anova_oneway(
        daily, DAILY_ORDERS, "weekday", by=["category"]
    ).selectExpr(
        "category",
        "value_count AS day_count",
        "int(group_count) AS weekday_count",
        "f_stat",
        "p_value",
    )


def calendar_feature_selection(
    spark: SparkSession, source: Source, *, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Select calendar flags for a demand model from the data, with a reason for each decision."""
    exports = Exports(spark, source)
    calendar_df = calendar.build_calendar_with_candidates(exports.holidays, period)
    return selection.select_features(
        calendar.with_calendar(_read_daily_orders(exports, period), calendar_df)
    )
