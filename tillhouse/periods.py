"""Inclusive date ranges, the unit of work for backfills and incremental loads."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import lit

ONE_DAY = timedelta(days=1)


def parse_day(day: str | date) -> date:
    """Parse a date or a yyyy-MM-dd string, raising `ValueError` for anything else."""
    date_str = str(day)
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", date_str):
        raise ValueError(f"expected a date as yyyy-MM-dd, got {day!r}")
    return date.fromisoformat(date_str)


def date_literal(day: date) -> Column:
    """Return a date literal that is unaffected by time zone or calendar conversion."""
    return lit(day.isoformat()).cast("date")


@dataclass(frozen=True)
class DateRange:
    """A date range from `start` to `end`, inclusive. It is empty if `start` is after `end`."""

    start: date = date.min
    end: date = date.max

    @classmethod
    def parse(cls, start: str | date, end: str | date) -> DateRange:
        """Build a range from user input, raising `ValueError` for dates that are not yyyy-MM-dd."""
        return cls(parse_day(start), parse_day(end))

    @property
    def day_count(self) -> int:
        return max((self.end - self.start).days + 1, 0)

    def contains(self, day: Column) -> Column:
        """Build a predicate testing whether `day` is in the range; it evaluates to null for a null date."""
        return day.between(date_literal(self.start), date_literal(self.end))

    def halves(self) -> tuple[DateRange, DateRange]:
        """Split a range of two or more days into its earlier and later halves."""
        midpoint = self.start + timedelta(days=self.day_count // 2)
        return DateRange(self.start, midpoint - ONE_DAY), DateRange(midpoint, self.end)

    def __str__(self) -> str:
        return f"{self.start}_{self.end}"


ANY_DATE = DateRange()
EMPTY_RANGE = DateRange(date.max, date.min)
