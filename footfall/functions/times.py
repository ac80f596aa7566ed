"""UTC date and time arithmetic on epoch values, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    from_utc_timestamp,
    lit,
    lpad,
    pmod,
    timestamp_seconds,
    trunc,
    unix_seconds,
    when,
)

from footfall.functions.numbers import as_column, floor_div

UTC = "UTC"

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MS_PER_SECOND = 1_000
MICROS_PER_SECOND = 1_000_000

_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"


def epoch_second(text: str) -> int:
    """Convert an ISO date or datetime string, interpreted as UTC, to epoch seconds."""
    return int(datetime.fromisoformat(text).replace(tzinfo=timezone.utc).timestamp())


def parse_epoch_second(text: Column | str) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` to epoch seconds; return null if invalid."""
    text = as_column(text)
    timestamp = concat(text, lit("Z")).try_cast("timestamp")
    return when(
        text.rlike(_DATE_PATTERN + r" \d\d:\d\d:\d\d\z"), unix_seconds(timestamp)
    )


def parse_date(text: Column | str) -> Column:
    """Strictly parse ``yyyy-MM-dd`` to a date; return null if invalid."""
    text = as_column(text)
    return when(text.rlike(_DATE_PATTERN + r"\z"), text.try_cast("date"))


def ms_to_epoch_second(epoch_ms: Column | str) -> Column:
    """Convert epoch milliseconds to epoch seconds, rounding down."""
    return floor_div(epoch_ms, MS_PER_SECOND)


def to_local_second(time_zone: str, epoch_seconds: Column) -> Column:
    """Offset epoch seconds so the functions below return the date and time in ``time_zone``."""
    if time_zone == UTC:
        return epoch_seconds
    return unix_seconds(from_utc_timestamp(timestamp_seconds(epoch_seconds), time_zone))


def epoch_to_date(epoch_seconds: Column | str) -> Column:
    """Convert epoch seconds to a date."""
    return date_from_unix_date(floor_div(epoch_seconds, DAY).cast("int"))


def epoch_to_week_start(epoch_seconds: Column | str) -> Column:
    """Convert epoch seconds to the start date (Monday) of their week."""
    return trunc(epoch_to_date(epoch_seconds), "week")


def format_hour_minute(epoch_seconds: Column | str) -> Column:
    """Format epoch seconds as the time of day, ``HH:mm``."""
    second_of_day = pmod(as_column(epoch_seconds), lit(DAY))
    parts = (floor_div(second_of_day, HOUR), floor_div(second_of_day % HOUR, MINUTE))
    return concat_ws(":", *(lpad(part.cast("string"), 2, "0") for part in parts))
