"""Parse and format timestamps. All are ``timestamp_ntz`` in UTC, regardless of session time zone.

Six input formats are supported::

    Mar 5, 2024     March 5, 2024          March 5 2024 04:30 PM
    2024-03-05      2024-03-05 16:30:00    2024-03-05T16:30:00
"""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from chipledger.functions.text import matches

TimestampLike = datetime | date | str

MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
_SHORT_MONTHS = tuple(month[:3] for month in MONTHS)

_YEAR_PATTERN = r"(?!0000)\d{4}"
_ISO_DATETIME_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d)?"
_MONTH_NAME_DATE_PATTERN = (
    rf"(?:{'|'.join(MONTHS + _SHORT_MONTHS)}) \d\d?, {_YEAR_PATTERN}"
)
_MONTH_NAME_DATETIME_PATTERN = (
    rf"(?:{'|'.join(MONTHS)}) \d\d? {_YEAR_PATTERN} (?:0[1-9]|1[0-2]):[0-5]\d [AP]M"
)


def parse_timestamp(text: Column) -> Column:
    """Parse trimmed text as a timestamp, returning null for unsupported formats or invalid dates."""
    year, day, hour, minute = (
        F.regexp_extract(text, pattern, 1).try_cast("int")
        for pattern in (r"(\d{4})", r"(\d+)", r"(\d\d):", r":(\d\d)")
    )
    month = F.find_in_set(F.substring(text, 1, 3), F.lit(",".join(_SHORT_MONTHS)))
    hour = hour % 12 + F.when(text.endswith("PM"), 12).otherwise(0)
    zero = F.lit(0)
    make_timestamp = partial(F.try_make_timestamp_ntz, year, month, day)
    return (
        F.when(
            matches(text, _MONTH_NAME_DATE_PATTERN), make_timestamp(zero, zero, zero)
        )
        .when(
            matches(text, _MONTH_NAME_DATETIME_PATTERN),
            make_timestamp(hour, minute, zero),
        )
        .when(matches(text, _ISO_DATETIME_PATTERN), text.try_cast("timestamp_ntz"))
    )


def as_datetime(moment: TimestampLike) -> datetime:
    """Convert a job's timestamp argument to a naive UTC datetime.

    Raises:
        ValueError: If a string is not an ISO date or datetime. Unlike malformed scraped text, an
            invalid argument must fail the job.
    """
    if isinstance(moment, date):
        moment = moment.isoformat()
    try:
        parsed = datetime.fromisoformat(moment)
    except (TypeError, ValueError):
        raise ValueError(f"not an ISO date or time: {moment!r}") from None
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


def timestamp_literal(moment: TimestampLike) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``F.lit`` would shift it by the system time zone."""
    return F.lit(as_datetime(moment).isoformat()).cast("timestamp_ntz")


def default_lookback(timestamp: Column, as_of: TimestampLike, days: int) -> Column:
    """Return the timestamp, defaulting to ``days`` before ``as_of`` when it is null."""
    return F.coalesce(
        timestamp, timestamp_literal(as_datetime(as_of) - timedelta(days=days))
    )


def month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return F.trunc(timestamp.cast("date"), "month")


def month_label(timestamp: Column) -> Column:
    """Format the timestamp's month as ``2024-03``, or return ``unknown`` if it is null."""
    date_str = timestamp.cast("date").cast("string")
    return F.coalesce(F.left(date_str, F.length(date_str) - 3), F.lit("unknown"))


def format_timestamp(timestamp: Column) -> Column:
    """The time as ``2024-03-05 16:30:00``. ``date_format`` would pass through the session zone."""
    return F.substring_index(timestamp.cast("string"), ".", 1)


def format_timestamp_with_offset(timestamp: Column, utc_offset: str) -> Column:
    """Convert a UTC timestamp to an offset such as ``+08:00`` and format it with that suffix."""
    local_timestamp = F.convert_timezone(F.lit("UTC"), F.lit(utc_offset), timestamp)
    return F.concat(format_timestamp(local_timestamp), F.lit(utc_offset))
