"""ISO 8601 parsing and date arithmetic in UTC."""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# Spark's casts also accept strings such as "10:30" or "2024-1-5", so validate the format first.
_YEAR_OR_MONTH = r"\d{4}(-\d\d)?"
_DAY = r"\d{4}-\d\d-\d\d"
_TIME = r"[T ]\d\d(?::\d\d(?::\d\d(?:[.,]\d+)?)?)?"
_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_ISO_DATETIME_PATTERN = f"{_YEAR_OR_MONTH}|{_DAY}(?:{_TIME}{_OFFSET}?)?"
_FULL_TIMESTAMP_PATTERN = rf"{_DAY}T\d\d:\d\d:\d\d(?:\.\d+)?{_OFFSET}"


def _matches_pattern(text: Column | str, pattern: str) -> Column:
    return F.rlike(text, F.lit(rf"^(?:{pattern})\z"))


def instant(text: Column | str) -> Column:
    """Parse an ISO 8601 string as a timestamp; null if invalid.

    Offsets are honoured and default to UTC. A partial date resolves to the start of its period.
    """
    text = F.col(text) if isinstance(text, str) else text
    local_text = F.regexp_replace(text, rf"({_TIME}){_OFFSET}\z", "$1")
    padding = F.substr(F.lit("0000-01-01T00:00:00"), F.length(local_text) + 1)
    offset = F.when(local_text == text, "Z").otherwise(
        F.substr(text, F.length(local_text) + 1)
    )
    normalized = F.concat(F.translate(local_text, ",", "."), padding, offset)
    fast_path = F.when(_matches_pattern(text, _FULL_TIMESTAMP_PATTERN), text)
    return fast_path.when(
        _matches_pattern(text, _ISO_DATETIME_PATTERN), normalized
    ).try_cast("timestamp")


def written_date(text: str) -> Column:
    """Parse the date part of an ISO 8601 string, ignoring any time and offset; null if invalid.

    Use this for birth and onset dates, which are local to the patient.
    """
    return F.when(_matches_pattern(text, _ISO_DATETIME_PATTERN), F.col(text)).try_cast(
        "date"
    )


def is_partial_date(text: str) -> Column:
    """Check whether the string contains only a year, or a year and a month."""
    return _matches_pattern(text, _YEAR_OR_MONTH)


def has_time(text: str) -> Column:
    """Check whether the string has a time component, based on its length."""
    return F.length(text) > len("YYYY-MM-DD")


def utc_date(moment: Column | str) -> Column:
    epoch_days = F.floor(F.unix_seconds(moment) / SECONDS_PER_DAY)
    return F.date_from_unix_date(epoch_days.cast("int"))


def utc_midnight(day: Column | str) -> Column:
    return F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY)


def utc_hour(moment: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(moment) / 3600) * 3600)


def month_of(day: Column | str) -> Column:
    """Format a date as YYYY-MM."""
    return (F.col(day) if isinstance(day, str) else day).cast("string").substr(1, 7)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return `end - start` in minutes, after truncating both to whole seconds."""
    return (F.unix_seconds(end) - F.unix_seconds(start)) / 60


def age_in_years(birth_date: Column | str, day: Column | str) -> Column:
    """Return the age in completed years as of `day`; negative if `birth_date` is later."""
    return F.floor(F.months_between(day, birth_date) / 12)


def to_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    if moment.tzinfo is None:
        return moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


def start_of_day(day: date) -> datetime:
    return datetime(day.year, day.month, day.day, tzinfo=timezone.utc)
