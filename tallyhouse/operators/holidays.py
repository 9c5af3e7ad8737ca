"""Rule-based Brazilian national holidays for years not covered by a holiday export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Fixed-date national holidays, keyed by (month, day).
FIXED_HOLIDAYS = {
    (1, 1): "New Year's Day",
    (4, 21): "Tiradentes' Day",
    (5, 1): "Labour Day",
    (9, 7): "Independence Day",
    (10, 12): "Our Lady of Aparecida",
    (11, 2): "All Souls' Day",
    (11, 15): "Republic Day",
    (12, 25): "Christmas Day",
}
# Movable holidays, keyed by offset in days from Easter Sunday.
EASTER_HOLIDAYS = {-48: "Carnival", -47: "Carnival", -2: "Good Friday"}


def with_easter(years: DataFrame) -> DataFrame:
    """Add the `easter` date for each `year`, using Lichtenberg's form of Gauss's algorithm."""
    easter_terms = years.selectExpr(
        "*",
        "(3 * (year DIV 100) + 3) DIV 4 AS skipped_leap_days",
        "(8 * (year DIV 100) + 13) DIV 25 AS lunar_drift",
        "(19 * (year % 19) + 15 + skipped_leap_days - lunar_drift) % 30 AS age",
        "21 + age - (age + year % 19 DIV 11) DIV 29 AS full_moon_in_march",
    )
    full_moon = F.expr("date_add(make_date(year, 3, 1), int(full_moon_in_march) - 1)")
    return easter_terms.select(
        *years.columns, F.next_day(full_moon, "Sunday").alias("easter")
    )


def national_holidays(
    spark: SparkSession, first_year: int = 1980, last_year: int = 2099
) -> DataFrame:
    """Return one row per `holiday_date`, concatenating same-day holidays in `holiday_name`."""
    years = spark.range(first_year, last_year + 1, numPartitions=1).selectExpr(
        "int(id) AS year"
    )
    fixed = [
        (F.make_date("year", F.lit(month), F.lit(day)), name)
        for (month, day), name in FIXED_HOLIDAYS.items()
    ]
    movable = [
        (F.date_add("easter", offset), name) for offset, name in EASTER_HOLIDAYS.items()
    ]
    holidays = [
        F.struct(holiday_date.alias("holiday_date"), F.lit(name).alias("name"))
        for holiday_date, name in fixed + movable
    ]
    return (
        with_easter(years)
        .select(F.inline(F.array(*holidays)))
        .groupBy("holiday_date")
        .agg(
            F.array_join(F.sort_array(F.collect_set("name")), "; ").alias(
                "holiday_name"
            )
        )
    )
