"""Date and timestamp expressions that are independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    lit,
    struct,
    substring,
    timestamp_add,
    timestamp_micros,
    timestamp_millis,
    timestamp_seconds,
    to_csv,
    to_utc_timestamp,
    unix_micros,
    when,
)

from eventweir.functions.numbers import floor_div

# Epoch seconds are valid from 1970 up to this bound; larger values indicate the wrong unit.
EPOCH_SECONDS_LIMIT = 10**10
FIRST_YEAR, LAST_YEAR = "1970", "2285"

_TIME_OF_DAY_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_ISO_TIME_PATTERN = (
    rf"\A[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} {_TIME_OF_DAY_PATTERN}(\.[0-9]{{1,6}})?\z"
)
_LOG_TIME_PATTERN = rf"\A[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}:{_TIME_OF_DAY_PATTERN}\z"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for ``window`` and ``withWatermark``."""
    return f"{to_micros(duration)} microseconds"


def is_valid_epoch(epoch: Column, units_per_second: int = 1) -> Column:
    """Check whether an epoch value is a plausible event time in the given unit."""
    return (epoch >= 0) & (epoch < EPOCH_SECONDS_LIMIT * units_per_second)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null if out of range."""
    return timestamp_seconds(when(is_valid_epoch(seconds), seconds))


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if out of range."""
    return timestamp_millis(when(is_valid_epoch(millis, 1000), millis))


def parse_iso_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with optional fractional seconds as UTC; null if invalid."""
    year = substring(text, 1, 4)
    return when(
        text.rlike(_ISO_TIME_PATTERN) & year.between(FIRST_YEAR, LAST_YEAR),
        _parse_utc_timestamp(text),
    )


def parse_log_time(text: Column, zone: str = "UTC") -> Column:
    """Parse ``dd/MM/yyyy:HH:mm:ss`` as a local time in ``zone``; null if invalid."""
    day = substring(text, 1, 2)
    month = substring(text, 4, 2)
    year = substring(text, 7, 4)
    iso = concat_ws(" ", concat_ws("-", year, month, day), substring(text, 12, 8))
    is_valid = text.rlike(_LOG_TIME_PATTERN) & year.between(FIRST_YEAR, LAST_YEAR)
    return when(is_valid, to_utc_timestamp(_parse_utc_timestamp(iso), zone))


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    """Shift ``timestamp`` by an exact duration, regardless of daylight saving transitions."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(offset))


def is_within(start: Column | str, end: Column | str, limit: timedelta) -> Column:
    """Check whether ``end - start`` is strictly less than ``limit``."""
    return unix_micros(end) - unix_micros(start) < to_micros(limit)


def to_local_date(
    timestamp: Column | str, utc_offset: timedelta = timedelta(0)
) -> Column:
    """Return the local date of ``timestamp`` at a fixed offset from UTC."""
    days = floor_div(
        unix_micros(timestamp) + to_micros(utc_offset), to_micros(timedelta(days=1))
    )
    return date_from_unix_date(days.cast("int"))


def format_utc(
    timestamp: Column | str, pattern: str = "yyyy-MM-dd HH:mm:ss.SSS"
) -> Column:
    """Format ``timestamp`` as a string in UTC."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_ntz = timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)
    # date_format converts via the session time zone, where this local time may not exist.
    return to_csv(struct(utc_ntz), {"timestampNTZFormat": pattern, "quote": ""})


def _parse_utc_timestamp(iso: Column) -> Column:
    return concat(iso, lit("Z")).try_cast("timestamp")
