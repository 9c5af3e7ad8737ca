"""Calendar feature selection based on each feature's measured effect on demand."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.calendar import DATE
from tallyhouse.operators.demand import DAILY_ORDERS
from tallyhouse.sources.tables import literal_table
from tallyhouse.stats import ALPHA, means

# A single shopping holiday can outweigh weeks of orders and would confound any other flag set on
# that date, so only `is_shopping_holiday` is tested on all days.
_NON_SHOPPING_HOLIDAY_FILTER = "is_shopping_holiday = 0"
_BUSINESS_DAY_FILTER = (
    f"{_NON_SHOPPING_HOLIDAY_FILTER} AND is_holiday = 0 AND is_weekend = 0"
)

# Named SQL predicates on the calendar that select the dates on which a flag is tested.
DATE_FILTERS = {
    "all days": "true",
    "business days": _BUSINESS_DAY_FILTER,
    "weekdays": f"{_NON_SHOPPING_HOLIDAY_FILTER} AND is_weekend = 0",
    "non-holidays": f"{_NON_SHOPPING_HOLIDAY_FILTER} AND is_holiday = 0",
    "holidays": f"{_NON_SHOPPING_HOLIDAY_FILTER} AND is_holiday = 1",
    "first 3 days": f"{_BUSINESS_DAY_FILTER} AND is_first_3_days = 1",
}

# The date filter for each flag. A flag that is a subset of another is tested within the broader
# flag's dates, so it is kept only if it adds information.
DATE_FILTER_BY_FLAG = {
    "is_weekend": "non-holidays",
    "is_holiday": "weekdays",
    "is_carnival": "holidays",
    "is_shopping_holiday": "all days",
    "is_friday": "business days",
    "christmas_season": "business days",
    "is_major_event": "business days",
    "is_back_to_school": "business days",
    "is_first_3_days": "business days",
    "is_day_1": "first 3 days",
    "is_mid_month": "business days",
    "is_last_3_days": "business days",
    "is_day_24_non_december": "business days",
}

MIN_LIFT_PCT = 5


def with_adjusted_p_values(tests_df: DataFrame) -> DataFrame:
    """Add the Benjamini-Hochberg `adjusted_p` to a small DataFrame of p-values."""
    desc_window = Window.orderBy(F.desc_nulls_last("p_value"))
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    num_tests = F.count("p_value").over(full_window)
    scaled_p = F.try_divide(
        F.col("p_value") * num_tests, num_tests + 1 - F.rank().over(desc_window)
    )
    running_min = F.when(
        F.col("p_value").isNotNull(), F.min("adjusted_p").over(desc_window)
    )
    return tests_df.withColumn("adjusted_p", scaled_p).withColumn(
        "adjusted_p", running_min
    )


def _detrend_orders(daily_df: DataFrame) -> DataFrame:
    """Divide daily orders by a linear trend so that growth isn't mistaken for a calendar effect."""
    epoch_day = f"unix_date({DATE})"
    fit_df = daily_df.selectExpr(
        f"""struct(avg({epoch_day}) AS centre, avg({DAILY_ORDERS}) AS level,
                   coalesce(regr_slope({DAILY_ORDERS}, {epoch_day}), 0) AS slope)"""
    )
    trend = F.expr(
        f"greatest(line.level + line.slope * ({epoch_day} - line.centre), 1)"
    )
    return daily_df.withColumn("line", fit_df.scalar()).withColumn(
        "demand", F.col(DAILY_ORDERS) / trend
    )


def select_features(
    daily_df: DataFrame, filter_by_flag: Mapping[str, str] = DATE_FILTER_BY_FLAG
) -> DataFrame:
    """Return one row per calendar flag in `daily_df` with its effect, `decision` and `reason`.

    A flag is kept if its effect is significant after multiple testing correction. A material but
    non-significant lift is marked "watch", as the sample may just be too small. Others are dropped.
    """
    contrasts = {
        flag: (
            f"{DATE_FILTERS[filter_name]} AND {flag} = 1",
            f"{DATE_FILTERS[filter_name]} AND {flag} = 0",
        )
        for flag, filter_name in filter_by_flag.items()
    }
    comparison_df = means.compare_contrasts(
        _detrend_orders(daily_df), "demand", contrasts
    )
    tests_df = with_adjusted_p_values(
        means.with_t_test(means.cohens_d(comparison_df), *means.pooled_t())
    )
    labels_df = literal_table(
        daily_df.sparkSession, filter_by_flag.items(), "contrast string, dates string"
    )
    decision_sql = f"""CASE WHEN adjusted_p IS NULL THEN array('drop', 'too few dates to test')
                      WHEN adjusted_p < {ALPHA} THEN array('keep', 'significant effect')
                      WHEN abs(difference_pct) > {MIN_LIFT_PCT}
                          THEN array('watch', 'material lift, but not significant')
                      ELSE array('drop', 'no material or significant effect') END"""
    return tests_df.join(F.broadcast(labels_df), "contrast").selectExpr(
        "contrast AS feature",
        "dates AS compared_on",
        "n1 AS flagged_days",
        "n0 AS other_days",
        "difference_pct AS lift_pct",
        "cohens_d",
        "p_value",
        "adjusted_p",
        f"{decision_sql}[0] AS decision",
        f"{decision_sql}[1] AS reason",
    )
