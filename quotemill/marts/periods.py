"""Reporting periods for an as-of date, expressed as date ranges to allow predicate pushdown."""

import operator
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import expr

PERIOD_NAMES = ("today", "this_week", "this_month", "this_quarter", "this_year")

DateRange = tuple[date, date]


@dataclass(frozen=True)
class Period:
    """A named reporting period made up of half-open ``[start, end)`` date ranges."""

    name: str
    ranges: tuple[DateRange, ...]

    def contains(self, column: str) -> Column:
        """Return a predicate testing whether a ``TIMESTAMP_NTZ`` column falls in the period."""
        predicates = (
            f"{column} >= TIMESTAMP_NTZ'{start}' AND {column} < TIMESTAMP_NTZ'{end}'"
            for start, end in self.ranges
        )
        return expr(" OR ".join(predicates))

    def days(self) -> list[date]:
        """Return every date in the period."""
        return [
            start + timedelta(n)
            for start, end in self.ranges
            for n in range((end - start).days)
        ]


def period(name: str, as_of: date | None = None, iso_year: bool = True) -> Period:
    """Return the named period (one of ``PERIOD_NAMES``) containing ``as_of``, by default today.

    Weeks are ISO weeks. A month or quarter covers the days with the same month or quarter number
    and ISO year, so December 2025 excludes its last three days and includes the last two of 2024.
    Pass ``iso_year=False`` for calendar months and quarters. Years are always calendar years.
    """
    as_of = as_of or date.today()
    match name:
        case "today":
            ranges = [(as_of, as_of + timedelta(1))]
        case "this_week":
            monday = as_of - timedelta(as_of.weekday())
            ranges = [(monday, monday + timedelta(7))]
        case "this_month" | "this_quarter":
            num_months = 1 if name == "this_month" else 3
            calendar_ranges = [_calendar_range(as_of.year, as_of.month, num_months)]
            ranges = (
                _iso_year_ranges(as_of, num_months) if iso_year else calendar_ranges
            )
        case "this_year":
            ranges = [_calendar_range(as_of.year, as_of.month, 12)]
        case _:
            raise ValueError(f"period must be one of {PERIOD_NAMES}, not {name!r}")
    return Period(name, tuple(ranges))


def all_periods(as_of: date | None = None, iso_year: bool = True) -> list[Period]:
    """Return all five reporting periods containing ``as_of``."""
    as_of = as_of or date.today()
    return [period(name, as_of, iso_year) for name in PERIOD_NAMES]


def in_any_period(periods: Iterable[Period], column: str) -> Column:
    """Return a predicate testing whether ``column`` falls in any of the periods."""
    return reduce(operator.or_, (p.contains(column) for p in periods))


def _calendar_range(year: int, month: int, num_months: int) -> DateRange:
    """Return the month, quarter or year (``num_months`` of 1, 3 or 12) containing ``month``."""
    start_offset = (month - 1) // num_months * num_months
    year_carry, end_offset = divmod(start_offset + num_months, 12)
    return date(year, start_offset + 1, 1), date(year + year_carry, end_offset + 1, 1)


def _iso_year_ranges(as_of: date, num_months: int) -> list[DateRange]:
    year = as_of.isocalendar().year
    year_start = date.fromisocalendar(year, 1, 1)
    year_end = date.fromisocalendar(year + 1, 1, 1)
    candidates = (
        _calendar_range(y, as_of.month, num_months) for y in (year - 1, year, year + 1)
    )
    clipped = (
        (max(start, year_start), min(end, year_end)) for start, end in candidates
    )
    return [(start, end) for start, end in clipped if start < end]
