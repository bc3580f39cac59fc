"""Date and time arithmetic on epoch seconds, independent of the session and system time zones."""

from __future__ import annotations

from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 24 * HOUR

# Time zone used to display local times on dashboards.
DISPLAY_ZONE = "Europe/Rome"

# The indexes use two timestamp formats: with an offset, and without one (interpreted as UTC).
OFFSET_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"
_OFFSET_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)\z"
_PLAIN_TIMESTAMP_PATTERN = r"\A(\d{4}-\d\d-\d\d) (\d\d:\d\d:\d\d)\z"


def validate_time_zone(zone: str) -> None:
    """Fail fast on an unknown time zone, which Spark would not detect until it processes the first row."""
    try:
        ZoneInfo(zone)
    except ZoneInfoNotFoundError:
        raise ValueError(f"{zone!r} is not a known time zone") from None


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def floor_to_multiple(value: Column | str, step: int) -> Column:
    """Round down to the nearest multiple of ``step``."""
    return _to_column(value) - F.pmod(value, F.lit(step))


def floor_divide(value: Column | str, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function("div", floor_to_multiple(value, divisor), F.lit(divisor))


def ceiling_seconds(timestamp: Column | str) -> Column:
    """Convert a timestamp to epoch seconds, rounding up."""
    return -floor_divide(-F.unix_micros(timestamp), 1_000_000)


def utc_hour(epoch_seconds: Column | str) -> Column:
    """Convert epoch seconds to a timestamp truncated to the UTC hour."""
    return F.timestamp_seconds(floor_to_multiple(epoch_seconds, HOUR))


def utc_day(epoch_seconds: Column | str) -> Column:
    return F.date_from_unix_date(floor_divide(epoch_seconds, DAY))


def offset_seconds(epoch_seconds: Column | str, zone: str) -> Column:
    """Return the time zone's UTC offset in seconds at the given time."""
    return _local_seconds(epoch_seconds, zone) - _to_column(epoch_seconds)


def _local_seconds(epoch_seconds: Column | str, zone: str) -> Column:
    return F.unix_seconds(
        F.from_utc_timestamp(F.timestamp_seconds(epoch_seconds), zone)
    )


def local_day(epoch_seconds: Column | str, zone: str) -> Column:
    return utc_day(_local_seconds(epoch_seconds, zone))


def local_midnight(day: Column | str, zone: str) -> Column:
    """Return the timestamp at which a calendar day starts in the given time zone."""
    return F.to_utc_timestamp(
        F.timestamp_seconds(F.unix_date(day).cast("bigint") * DAY), zone
    )


def format_local_time(epoch_seconds: Column | str, zone: str) -> Column:
    """Format epoch seconds as local time: ``yyyy-MM-dd HH:mm:ss``."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("SECOND", _local_seconds(epoch_seconds, zone), epoch).cast(
        "string"
    )


def offset_text(epoch_seconds: Column | str, zone: str) -> Column:
    """Format epoch seconds as ISO 8601 local time with its UTC offset, e.g. ``2024-07-01T12:00:00+02:00``."""
    offset = offset_seconds(epoch_seconds, zone)
    offset_minutes = floor_divide(F.abs(offset), 60)
    return F.concat(
        F.replace(format_local_time(epoch_seconds, zone), F.lit(" "), F.lit("T")),
        F.when(offset < 0, "-").otherwise("+"),
        F.lpad(floor_divide(offset_minutes, 60).cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad((offset_minutes % 60).cast("string"), 2, "0"),
    )


def is_ambiguous(epoch_seconds: Column | str, zone: str) -> Column:
    """Check whether the local time occurs twice because clocks are set back, e.g. at the end of DST."""
    epoch_col = _to_column(epoch_seconds)
    overlap = offset_seconds(epoch_col - DAY, zone) - offset_seconds(
        epoch_col + DAY, zone
    )
    return (overlap > 0) & (
        offset_seconds(epoch_col - overlap, zone)
        != offset_seconds(epoch_col + overlap, zone)
    )


def parse_index_date(text: Column | str) -> Column:
    """Parse a timestamp in either index format, returning null for any other input."""
    with_offset = F.regexp_replace(text, _PLAIN_TIMESTAMP_PATTERN, "$1T$2Z")
    return F.when(
        with_offset.rlike(_OFFSET_TIMESTAMP_PATTERN),
        F.try_to_timestamp(with_offset, F.lit(OFFSET_FORMAT)),
    )
