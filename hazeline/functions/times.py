"""Expressions for parsing dates and timestamps, and for truncating timestamps to a day or hour."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_add,
    date_from_unix_date,
    datediff,
    floor,
    from_utc_timestamp,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substring,
    substring_index,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
    when,
)

from hazeline.functions.weeks import week_monday

_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d"
_UTC_OFFSET_PATTERN = r"Z|[+-]\d\d(?::?\d\d)?"
_END_ANCHOR = r"\z"

# The only ISO-8601 form that Spark casts correctly: extended format with seconds and a UTC offset.
_STRICT_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN}[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:{_UTC_OFFSET_PATTERN}){_END_ANCHOR}"
# A calendar, week or ordinal date in basic or extended format, with an optional time of any precision.
_ISO_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}(?<dash>-?)(?:\d\d\k<dash>\d\d|W\d\d\k<dash>[1-7]|\d{3})"
    r"(?:[T ](?<hour>\d\d)(?:(?<colon>:?)(?<minute>\d\d)(?:\k<colon>(?<second>\d\d)(?:[.,](?<fraction>\d+))?)?)?"
    rf"(?<zone>{_UTC_OFFSET_PATTERN})?)?{_END_ANCHOR}"
)


def strict_date(text: Column) -> Column:
    """Parse a valid date formatted exactly as ``yyyy-MM-dd``, or return null."""
    return when(text.rlike(_DATE_PATTERN + _END_ANCHOR), text.try_cast("date"))


def iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 date or timestamp, assuming UTC if it has no offset. Invalid input returns null.

    A plain cast would also accept a bare year or time of day, and would use the session time zone when
    the offset is missing. Valid input is therefore normalized to include seconds and an offset first.
    """
    time_part = regexp_replace(
        text, _ISO_TIMESTAMP_PATTERN, "T${hour}:${minute}:${second}.${fraction}0${zone}"
    )
    time_part = regexp_replace(
        regexp_replace(time_part, "(?<=[T:])(?=[:.])", "00"),
        r"\.\d+" + _END_ANCHOR,
        "$0Z",
    )
    normalized = concat(_normalize_iso_date(text), time_part)
    return (
        when(text.rlike(_STRICT_TIMESTAMP_PATTERN), text)
        .when(text.rlike(_ISO_TIMESTAMP_PATTERN), normalized)
        .try_cast("timestamp")
    )


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(instant) / 86400).cast("int"))


def utc_midnight(date_col: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return timestamp_seconds(unix_date(date_col).cast("long") * 86400)


def local_date(instant: Column | str, time_zone: str) -> Column:
    """Return the date of a timestamp in ``time_zone``, accounting for daylight saving time."""
    return utc_date(from_utc_timestamp(instant, time_zone))


def hour_start(instant: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(floor(unix_seconds(instant) / 3600) * 3600)


def count_periods(start: Column | str, end: Column | str, step_days: int = 1) -> Column:
    """Count the days in an inclusive date range, or the weeks if ``step_days`` is 7."""
    return floor(datediff(end, start) / step_days) + 1


def _normalize_iso_date(text: Column) -> Column:
    """Format the date part of an ``_ISO_TIMESTAMP_PATTERN`` match as ``yyyy-MM-dd``.

    Returns null if the week number or ordinal day is out of range for the year.
    """
    year = substring(text, 1, 4)
    week_part = substring_index(replace(text, lit("-")), "W", -1)
    monday = week_monday(concat(year, substring(week_part, 1, 2)).try_cast("int"))
    week_date = date_add(monday, substring(week_part, 3, 1).try_cast("int") - 1)

    year_start = year.try_cast("date")
    day_of_year = regexp_extract(text, r"^\d{4}-?(\d{3})(?!\d)", 1)
    ordinal_date = date_add(year_start, day_of_year.try_cast("int") - 1)
    return (
        when(text.contains("W"), week_date.cast("string"))
        .when(
            day_of_year != "",
            when(
                trunc(ordinal_date, "year") == year_start, ordinal_date.cast("string")
            ),
        )
        .otherwise(regexp_replace(text, r"^(\d{4})-?(\d\d)-?(\d\d).*", "$1-$2-$3"))
    )
