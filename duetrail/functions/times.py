"""Parsing and arithmetic for timezone-naive timestamps, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    floor,
    lit,
    trunc,
    try_to_timestamp,
    unix_date,
    unix_seconds,
    when,
    year,
)

TIMESTAMP_TYPE = "timestamp_ntz"
SECONDS_PER_DAY = 86_400
MONTH_FIRST_FORMATS = ("M/d/yyyy",)

_ISO_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert seconds since the Unix epoch to a timestamp."""
    return _epoch() + expr("INTERVAL '1' SECOND") * seconds


def to_epoch_seconds(time: Column) -> Column:
    """Convert a timestamp to whole seconds since the Unix epoch, rounding down."""
    return floor((time - _epoch()).cast("decimal(20,6)")).cast("bigint")


def to_epoch_day(time: Column) -> Column:
    """Convert a timestamp to calendar days since the Unix epoch."""
    return unix_date(time.cast("date"))


def time_of_day(time: Column) -> Column:
    """Return the interval since midnight."""
    return time - time.cast("date").cast(TIMESTAMP_TYPE)


def truncate_to_period(time: Column, period: str) -> Column:
    """Truncate `time` to the first day of its `week`, `month` or `quarter`."""
    return trunc(time.cast("date"), period)


def elapsed_days(start: Column, end: Column) -> Column:
    """Count the 24-hour days from `start` to `end`, rounding down.

    Two hours across midnight gives 0, and minus one hour gives -1.
    """
    last_day_incomplete = (time_of_day(end) < time_of_day(start)).cast("int")
    return (to_epoch_day(end) - to_epoch_day(start) - last_day_incomplete).cast(
        "bigint"
    )


def parse_dates(text: Column, formats: Sequence[str] = MONTH_FIRST_FORMATS) -> Column:
    """Parse text as ISO, falling back to the first matching of `formats`; null if none matches."""
    candidates = [when(text.rlike(_ISO_PATTERN), text.try_cast(TIMESTAMP_TYPE))]
    for pattern in formats:
        utc_timestamp = try_to_timestamp(concat(text, lit(" Z")), lit(f"{pattern} X"))
        candidates.append(from_epoch_seconds(unix_seconds(utc_timestamp)))
    parsed = coalesce(*candidates)
    return when(year(parsed).between(1, 9999), parsed)
