"""Calendar features. The transforms accept any table with a date column, including fact tables."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import flag, percentage
from tallyhouse.period import ANALYSIS_PERIOD, Period

DATE = "purchase_date"
FRIDAY, SATURDAY, SUNDAY = 4, 5, 6
DECEMBER = 12

# Southern hemisphere seasons, three months each, starting in December.
SEASONS = ("Summer", "Autumn", "Winter", "Spring")

# The 2018 football World Cup and the day of the general election.
MAJOR_EVENTS = (
    Period(date(2018, 6, 14), date(2018, 7, 15)),
    Period(date(2018, 10, 7), date(2018, 10, 7)),
)

# (month, weekday, nth occurrence in the month) for Mother's Day, Father's Day and Black Friday.
MOVING_SHOPPING_DAYS = ((5, SUNDAY, 2), (8, SUNDAY, 2), (11, FRIDAY, 4))

CALENDAR_FEATURES = (
    "weekday",
    "month",
    "is_holiday",
    "holiday_name",
    "is_carnival",
    "is_weekend",
    "is_friday",
    "season",
    "christmas_season",
    "is_major_event",
    "is_shopping_holiday",
    "day_of_month",
    "is_mid_month",
    "is_last_3_days",
    "is_day_24_non_december",
)
FEATURE_FLAG_COLUMNS = (
    *(name for name in CALENDAR_FEATURES if name.startswith("is_")),
    "christmas_season",
)
# Candidate features that are used in analysis but excluded from the calendar dimension.
CANDIDATE_FLAG_COLUMNS = ("is_first_3_days", "is_day_1", "is_back_to_school")
ALL_FLAG_COLUMNS = (*FEATURE_FLAG_COLUMNS, *CANDIDATE_FLAG_COLUMNS)


def _with_flags(df: DataFrame, **conditions: str) -> DataFrame:
    return df.withColumns(
        {name: F.expr(f"IF({sql}, 1, 0)") for name, sql in conditions.items()}
    )


def build_date_spine(
    spark: SparkSession, period: Period = ANALYSIS_PERIOD, day: str = DATE
) -> DataFrame:
    """Return one row per date in `period`."""
    offsets = spark.range(period.days, numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(period.start), F.col("id").cast("int")).alias(day)
    )


def date_parts(df: DataFrame, day: str = DATE) -> DataFrame:
    """Add weekday (Monday is 0), month, day of month, and weekend and Friday flags."""
    parts = {
        "weekday": F.weekday(day),
        "month": F.month(day),
        "day_of_month": F.dayofmonth(day),
    }
    return _with_flags(
        df.withColumns(parts),
        is_weekend=f"weekday >= {SATURDAY}",
        is_friday=f"weekday = {FRIDAY}",
    )


def holiday_flags(df: DataFrame, holidays: DataFrame, day: str = DATE) -> DataFrame:
    """Add `is_holiday` and `holiday_name`. `holidays` must have one row per `holiday_date`."""
    holiday_lookup = holidays.select("holiday_date", "holiday_name")
    joined = df.join(holiday_lookup, F.col(day) == F.col("holiday_date"), "left")
    return _with_flags(joined, is_holiday="holiday_date IS NOT NULL").drop(
        "holiday_date"
    )


def carnival_flag(df: DataFrame) -> DataFrame:
    return _with_flags(df, is_carnival="holiday_name RLIKE '(?i)carnival'")


def season(df: DataFrame, day: str = DATE) -> DataFrame:
    season_index = F.expr(f"int(month({day}) % 12 DIV 3)")
    return df.withColumn("season", F.get(F.lit(list(SEASONS)), season_index))


def retail_periods(df: DataFrame, day: str = DATE) -> DataFrame:
    """Flag the Christmas season (December) and the back-to-school weeks before both terms."""
    return _with_flags(
        df,
        christmas_season=f"month({day}) = {DECEMBER}",
        is_back_to_school=f"day({day}) <= CASE month({day}) WHEN 2 THEN 14 WHEN 8 THEN 7 END",
    )


def major_events(
    df: DataFrame, events: Sequence[Period] = MAJOR_EVENTS, day: str = DATE
) -> DataFrame:
    is_event_day = reduce(
        operator.or_, (event.contains(F.col(day)) for event in events), F.lit(False)
    )
    return df.withColumn("is_major_event", flag(is_event_day))


def shopping_holidays(
    df: DataFrame, dates: Sequence[date] | None = None, day: str = DATE
) -> DataFrame:
    """Flag the given dates or, by default, Christmas and the moving shopping holidays of any year."""
    if dates is not None:
        return df.withColumn("is_shopping_holiday", flag(F.col(day).isin(list(dates))))
    occurrence_sql = f"(month({day}), weekday({day}), int((day({day}) + 6) DIV 7))"
    moving_holiday_sql = " OR ".join(
        f"{occurrence_sql} = {rule}" for rule in MOVING_SHOPPING_DAYS
    )
    christmas_sql = f"month({day}) = {DECEMBER} AND day({day}) = 25"
    return _with_flags(
        df, is_shopping_holiday=f"{moving_holiday_sql} OR {christmas_sql}"
    )


def payday_flags(df: DataFrame, day: str = DATE) -> DataFrame:
    """Flag the days around typical paydays. The month-end flag uses each month's actual length."""
    return _with_flags(
        df,
        is_first_3_days=f"day({day}) <= 3",
        is_day_1=f"day({day}) = 1",
        is_mid_month=f"day({day}) BETWEEN 14 AND 16",
        is_last_3_days=f"datediff(last_day({day}), {day}) < 3",
    )


def day_24_flag(df: DataFrame, day: str = DATE) -> DataFrame:
    """Flag the 24th of every month except December, when Christmas Eve masks the usual effect."""
    return _with_flags(
        df, is_day_24_non_december=f"day({day}) = 24 AND month({day}) != {DECEMBER}"
    )


def build_calendar_with_candidates(
    holidays: DataFrame,
    period: Period = ANALYSIS_PERIOD,
    events: Sequence[Period] = MAJOR_EVENTS,
) -> DataFrame:
    """Return one row per date in `period` with all calendar features, including candidates."""
    return (
        build_date_spine(holidays.sparkSession, period)
        .transform(date_parts)
        .transform(holiday_flags, holidays)
        .transform(carnival_flag)
        .transform(season)
        .transform(retail_periods)
        .transform(major_events, events)
        .transform(shopping_holidays)
        .transform(payday_flags)
        .transform(day_24_flag)
        .select(DATE, *CALENDAR_FEATURES, *CANDIDATE_FLAG_COLUMNS)
    )


def calendar_dimension(
    holidays: DataFrame,
    period: Period = ANALYSIS_PERIOD,
    events: Sequence[Period] = MAJOR_EVENTS,
) -> DataFrame:
    """Build the warehouse calendar dimension, which excludes the candidate features."""
    return build_calendar_with_candidates(holidays, period, events).drop(
        *CANDIDATE_FLAG_COLUMNS
    )


def with_calendar(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Broadcast join the calendar (only one row per date). Unmatched dates get null features."""
    return df.join(F.broadcast(calendar), DATE, "left")


def filter_business_days(days: DataFrame) -> DataFrame:
    """Keep rows that are neither holidays nor weekends. Rows with a null flag are dropped."""
    return days.filter("is_holiday = 0 AND is_weekend = 0")


def business_day_flag(days: DataFrame) -> DataFrame:
    return _with_flags(days, is_business_day="is_holiday = 0 AND is_weekend = 0")


def summarize_calendar(
    calendar: DataFrame, flags: Sequence[str] = ALL_FLAG_COLUMNS
) -> DataFrame:
    """Return the count, percentage and list of matching dates for each flag and season."""
    with_seasons = _with_flags(
        calendar, **{name: f"season = '{name}'" for name in SEASONS}
    )
    is_flagged = F.col("applies") == 1
    return (
        with_seasons.unpivot(DATE, [*flags, *SEASONS], "feature", "applies")
        .groupBy("feature")
        .agg(
            F.count_if(is_flagged).alias("day_count"),
            F.round(percentage(F.count_if(is_flagged), F.count("*")), 1).alias(
                "day_pct"
            ),
            F.sort_array(F.collect_list(F.when(is_flagged, F.col(DATE)))).alias(
                "flagged_dates"
            ),
        )
    )
