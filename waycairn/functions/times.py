"""Date and time helpers that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    expr,
    floor,
    format_string,
    lit,
    pmod,
    replace,
    substring,
    timestamp_add,
    timestamp_diff,
    timestamp_micros,
    unix_micros,
    when,
)

SECONDS_PER_HOUR = 3600
_MICROS_PER_HOUR = SECONDS_PER_HOUR * 1_000_000

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_CLOCK_TIME_PATTERN = r"\A([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?\z"


def _to_utc_ntz(instant: Column) -> Column:
    return timestamp_add(
        "MICROSECOND", unix_micros(instant), expr("TIMESTAMP_NTZ '1970-01-01'")
    )


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return _to_utc_ntz(instant).cast("date")


def utc_hour_start(instant: Column) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    micros = unix_micros(instant)
    return timestamp_micros(micros - pmod(micros, lit(_MICROS_PER_HOUR)))


def format_iso_timestamp(instant: Column) -> Column:
    """Format as ISO 8601 with a ``+00:00`` offset, omitting a zero fraction. The strings sort chronologically."""
    text = date_format(_to_utc_ntz(instant), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")
    return replace(text, lit(".000000"), lit(""))


def parse_date(text: Column) -> Column:
    """Parse a strict ``YYYY-MM-DD`` date, returning null if it is invalid."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def parse_clock_time(text: Column) -> Column:
    """Parse a strict ``HH:MM`` or ``HH:MM:SS`` time into seconds since midnight, or null if it is invalid."""
    padded = concat(text, lit(":00"))
    hours, minutes, seconds = (
        substring(padded, start, 2).try_cast("int") for start in (1, 4, 7)
    )
    return when(
        text.rlike(_CLOCK_TIME_PATTERN),
        hours * SECONDS_PER_HOUR + minutes * 60 + seconds,
    )


def format_clock_time(seconds: Column) -> Column:
    """Format seconds since midnight as ``HH:MM:SS``."""
    return format_string(
        "%02d:%02d:%02d",
        floor(seconds / SECONDS_PER_HOUR),
        floor(seconds / 60) % 60,
        seconds % 60,
    )


def parse_utc_micros(text: Column) -> Column:
    """Parse an ISO 8601 timestamp without an offset as UTC, returning epoch microseconds or null if it is invalid."""
    return timestamp_diff(
        "MICROSECOND",
        expr("TIMESTAMP_NTZ '1970-01-01'"),
        text.try_cast("timestamp_ntz"),
    )
