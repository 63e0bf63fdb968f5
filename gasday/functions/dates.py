"""Date and timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    regexp_extract,
    regexp_replace,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    translate,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

# Patterns for a date, alone or with a time and an optional UTC offset.
_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
_OFFSET_PATTERN = r"(Z|[+-]\d{2}:[0-5]\d)"
_DAY_MONTH_YEAR_PATTERN = r"\A(\d{2})\.(\d{2})\.(\d{4})\z"


def time_bucket(instant: Column | str, duration: timedelta) -> Column:
    """Return the index of the fixed-width, epoch-aligned bucket that contains a timestamp."""
    return floor(unix_seconds(instant) / duration.total_seconds())


def utc_date(instant: Column | str) -> Column:
    return date_from_unix_date(time_bucket(instant, timedelta(days=1)).cast("int"))


def local_date(instant: Column | str, time_zone: Column) -> Column:
    """Return a timestamp's date in `time_zone`, accounting for daylight saving time."""
    return utc_date(from_utc_timestamp(instant, time_zone))


def month_start(day: Column | str) -> Column:
    """Return the first day of a date's month."""
    return trunc(day, "month")


def utc_month(instant: Column | str) -> Column:
    return month_start(utc_date(instant))


def utc_midnight(day: date | None) -> Column:
    return timestamp_seconds(unix_date(lit(day)).cast("bigint") * 86_400)


def in_utc_date_range(
    instant: str, start_date: date | None, end_date: date | None
) -> Column:
    """Check that a timestamp's UTC date is in an inclusive range, allowing Parquet pushdown."""
    end_exclusive = add_duration(utc_midnight(end_date), timedelta(days=1))
    return (col(instant) >= utc_midnight(start_date)) & (col(instant) < end_exclusive)


def truncate_to_seconds(instant: Column | str) -> Column:
    return timestamp_seconds(unix_seconds(instant))


def add_duration(instant: Column | str, duration: timedelta) -> Column:
    """Add an exact duration to a timestamp, treating every day as 24 hours."""
    return timestamp_micros(
        unix_micros(instant) + duration // timedelta(microseconds=1)
    )


def format_iso_timestamp(instant: Column | str) -> Column:
    """An instant in UTC and whole seconds, written like 2024-02-09T09:00:00+00:00."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_time = timestamp_add("SECOND", unix_seconds(instant), epoch)
    return concat(translate(utc_time.cast("string"), " ", "T"), lit("+00:00"))


def parse_instant(text: Column) -> Column:
    """Parse an ISO date or timestamp, defaulting to UTC and midnight. Return null if invalid."""
    default_suffix = (
        when(text.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}{_OFFSET_PATTERN}\z"), "")
        .when(text.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}\z"), "Z")
        .when(text.rlike(rf"\A{_DATE_PATTERN}\z"), "T00:00:00Z")
    )
    return concat(text, default_suffix).try_cast("timestamp")


def parse_written_date(text: Column) -> Column:
    """Parse the date in dd.MM.yyyy or ISO text, ignoring any offset. Return null if invalid."""
    iso = regexp_replace(text, _DAY_MONTH_YEAR_PATTERN, "$3-$2-$1")
    return regexp_extract(
        iso, rf"\A({_DATE_PATTERN})({_TIME_PATTERN}{_OFFSET_PATTERN}?)?\z", 1
    ).try_cast("date")
