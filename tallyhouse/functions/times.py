"""Parsing and arithmetic for wall-clock timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400

# Spark's casts also accept partial values, padding and time zones, so validate the format first.
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_DAY_FIRST_DATE_PATTERN = r"^\d\d/\d\d/(?!0000)\d{4}\z"


def parse_time(text: ColumnOrName) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss` as a `timestamp_ntz`, returning null for invalid input."""
    text = as_column(text)
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_time_as_date(text: ColumnOrName) -> Column:
    """Parse a timestamp string and return its date, or null for invalid input."""
    return parse_time(text).cast("date")


def parse_day_first_date(text: ColumnOrName) -> Column:
    """Parse `dd/MM/yyyy` as a date, returning null for invalid input."""
    text = as_column(text)
    iso_date = F.concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return F.when(text.rlike(_DAY_FIRST_DATE_PATTERN), iso_date.try_cast("date"))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (as_column(end) - as_column(start)).cast("long")


def whole_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count 24-hour days from `start` to `end`, rounded down: 26 hours is 1 and -6 hours is -1."""
    return F.floor(seconds_between(start, end) / SECONDS_PER_DAY).cast("int")


def month_start(date: ColumnOrName) -> Column:
    return F.trunc(date, "month")
