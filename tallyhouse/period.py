"""Inclusive date ranges."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Period:
    """A date range from `start` to `end`, inclusive."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"The period ends on {self.end}, before it starts on {self.start}"
            )

    def __str__(self) -> str:
        return f"{self.start}..{self.end}"

    @classmethod
    def parse(cls, text: str) -> Period:
        """Read a period written like 2017-01-01..2017-12-31."""
        start, end = map(date.fromisoformat, text.split(".."))
        return cls(start, end)

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    def contains(self, date_col: Column) -> Column:
        """Return a predicate that checks whether `date_col` is within the period."""
        return date_col.between(self.start.isoformat(), self.end.isoformat())

    def contains_sql(self, date_expr: str) -> str:
        """Return a SQL predicate that checks whether `date_expr` is within the period."""
        return f"{date_expr} BETWEEN DATE '{self.start}' AND DATE '{self.end}'"

    def contains_text(self, timestamp_str: Column) -> Column:
        """Return a period predicate on raw ISO timestamp strings, so Parquet can skip row groups."""
        end_exclusive = self.end + timedelta(days=1)
        return (timestamp_str >= self.start.isoformat()) & (
            timestamp_str < end_exclusive.isoformat()
        )

    def dates(self) -> Column:
        """Return an array of every date in the period."""
        return F.sequence(F.lit(self.start), F.lit(self.end))

    def months(self) -> Column:
        """Return an array of the first day of every month that overlaps the period."""
        first = self.start.replace(day=1)
        last = self.end.replace(day=1)
        return F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))


# Date range of the order history, used by default for the calendar, indicators and analyses.
ANALYSIS_PERIOD = Period(date(2016, 9, 4), date(2018, 10, 17))
