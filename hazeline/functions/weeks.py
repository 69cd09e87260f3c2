"""Week calendar functions. A week key is an integer ``YYYYWW``; arithmetic is done on dates, never on keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    extract,
    lit,
    make_date,
    next_day,
    trunc,
    weekofyear,
    when,
)


def week_key(day: Column | str) -> Column:
    """Return the key of the ISO week containing ``day``, e.g. 202152 for 2022-01-01."""
    return (extract(lit("YEAROFWEEK"), day) * 100 + weekofyear(day)).cast("long")


def iso_week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return trunc(day, "week")


def week_monday(key: Column) -> Column:
    """Return the Monday of an ISO week, or null for an invalid key such as 202553."""
    return _week_start_date(key, "Monday")


def week_sunday(key: Column) -> Column:
    """Return the first day of a Sunday-to-Saturday reporting week, or null for an invalid key."""
    return _week_start_date(key, "Sunday")


def shift_weeks(key: Column, weeks: Column | int) -> Column:
    """Shift an ISO week key by ``weeks``, handling both 52- and 53-week years."""
    return week_key(date_add(week_monday(key), weeks * 7))


def _week_start_date(key: Column, weekday: str) -> Column:
    """Return the start date of a week that begins on ``weekday``, or null for an invalid key.

    In both calendars, week 1 contains 4 January and a week belongs to the year of its fourth day.
    """
    year = (key / 100).cast("int")
    week = (key % 100).cast("int")
    second_week_start = next_day(make_date(year, lit(1), lit(4)), weekday)
    start_date = date_add(second_week_start, (week - 2) * 7)
    return when(
        key.between(101, 999953),
        when(F.year(date_add(start_date, 3)) == year, start_date),
    )
