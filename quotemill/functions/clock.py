"""Date and time arithmetic in the exchange's wall-clock time.

Timestamps are ``timestamp_ntz`` and are never converted to instants, so results are independent of
the session time zone and of daylight-saving transitions.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofweek,
    dayofyear,
    get,
    hour,
    lit,
    minute,
    month,
    second,
    timestamp_add,
    weekday,
)

# The polling schedule, in minutes after midnight.
FIRST_POLL_MINUTE = 9 * 60 + 30
LAST_POLL_MINUTE = 16 * 60
POLLING_END_MINUTE = 16 * 60 + 30
SLOT_MINUTES = 30
SLOTS_PER_DAY = 24 * 60 // SLOT_MINUTES

_MONTHS = (
    "January February March April May June July August September October November December"
).split()
_WEEKDAYS = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()


def wall_time(moment: date | datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return lit(moment and moment.isoformat()).cast("timestamp_ntz")


def minute_of_day(ts: Column) -> Column:
    """Return the number of whole minutes since midnight."""
    return hour(ts) * 60 + minute(ts)


def truncate_to_second(ts: Column) -> Column:
    """Truncate a timestamp to whole seconds."""
    return timestamp_add(
        "SECOND", minute_of_day(ts) * 60 + second(ts), _start_of_day(ts)
    )


def slot_of_day(ts: Column) -> Column:
    """Return the nearest half-hour index, from 0 (midnight) to ``SLOTS_PER_DAY`` (next midnight)."""
    return ((minute_of_day(ts) + SLOT_MINUTES // 2) / SLOT_MINUTES).cast("int")


def round_to_half_hour(ts: Column) -> Column:
    """Round a timestamp to the nearest half hour. Ties at :15 and :45 round up."""
    return timestamp_add("MINUTE", slot_of_day(ts) * SLOT_MINUTES, _start_of_day(ts))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed wall-clock seconds as an exact decimal."""
    return (end - start).cast("decimal(18,6)")


def sunday_week_of_year(date_col: Column) -> Column:
    """Return the Sunday-based week number, or 0 before the year's first Sunday."""
    return ((dayofyear(date_col) + 7 - dayofweek(date_col)) / 7).cast("int")


def month_name(date_col: Column) -> Column:
    """Return the full English month name for a date."""
    return get(lit(_MONTHS), month(date_col) - 1)


def weekday_name(date_col: Column) -> Column:
    """Return the full English weekday name for a date."""
    return get(lit(_WEEKDAYS), weekday(date_col))


def is_weekday(ts: Column) -> Column:
    """Return true from Monday to Friday."""
    return weekday(ts) < 5


def is_after_close(ts: Column) -> Column:
    """Return true at or after 16:30, when polling stops for the day."""
    return minute_of_day(ts) >= POLLING_END_MINUTE


def is_outside_session(ts: Column) -> Column:
    """Return true on weekends, before the first poll or after the close."""
    return (
        ~is_weekday(ts) | (minute_of_day(ts) < FIRST_POLL_MINUTE) | is_after_close(ts)
    )


def _start_of_day(ts: Column) -> Column:
    return ts.cast("date").cast("timestamp_ntz")
