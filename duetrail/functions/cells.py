"""Conversions between spreadsheet cells and typed values.

Each cell is given as its raw text and its cell type. A value that cannot be converted becomes null.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    format_string,
    least,
    lit,
    regexp_replace,
    rint,
    when,
    year,
)

from duetrail.functions.keys import internal_key
from duetrail.functions.money import parse_money
from duetrail.functions.times import (
    MONTH_FIRST_FORMATS,
    SECONDS_PER_DAY,
    TIMESTAMP_TYPE,
    to_epoch_seconds,
    from_epoch_seconds,
    parse_dates,
)

# XLSX type codes for cells that do not hold plain text.
NUMBER, BOOLEAN, ISO_TIME = "n", "b", "d"
# What spreadsheet libraries write for an undefined ratio.
NON_FINITE_PATTERN = r"(?i)\A\s*[+-]?(inf|infinity|nan)\s*\z"
# The date serial of 1970-01-01 in the two spreadsheet date systems.
EPOCH_SERIAL_1900 = 25_569
EPOCH_SERIAL_1904 = 24_107
# The 1900 system includes a nonexistent 29 February 1900, which shifts earlier serials by a day.
PHANTOM_LEAP_DAY = 60
# Epoch seconds at the end of 9999, the last year that a spreadsheet can display.
MAX_EPOCH_SECONDS = 253_402_300_799


def number_as_text(number: Column) -> Column:
    """Format a numeric cell as text, writing whole numbers without decimals or an exponent."""
    value = number.try_cast("double")
    digits = coalesce(
        number.try_cast("decimal(38,0)").cast("string"), format_string("%.0f", value)
    )
    return when(value == rint(value), digits).otherwise(number)


def number_as_id(number: Column) -> Column:
    """Truncate a numeric cell to a bigint; null on overflow."""
    return number.try_cast("decimal(38,18)").try_cast("bigint")


def serial_to_timestamp(number: Column, date1904: Column) -> Column:
    """Convert a serial in the workbook's date system to a timestamp, rounded to the second."""
    serial = number.try_cast("double")
    epoch = (
        when(date1904, EPOCH_SERIAL_1904)
        .when(serial < PHANTOM_LEAP_DAY, EPOCH_SERIAL_1900 - 1)
        .otherwise(EPOCH_SERIAL_1900)
    )
    seconds = F.round((serial - epoch) * SECONDS_PER_DAY)
    in_range = (serial >= 0) & (seconds <= MAX_EPOCH_SECONDS)
    return from_epoch_seconds(when(in_range, seconds).cast("bigint"))


def iso_to_timestamp(text: Column) -> Column:
    """Parse an ISO date cell, rounding to the nearest second as for date serials."""
    parsed = regexp_replace(text, r"Z\z", "").try_cast(TIMESTAMP_TYPE)
    seconds = least(
        to_epoch_seconds(parsed + expr("INTERVAL '0.5' SECOND")), lit(MAX_EPOCH_SECONDS)
    )
    return when(year(parsed).between(1, 9999), from_epoch_seconds(seconds))


def timestamp_to_serial(timestamp: Column) -> Column:
    """Convert a timestamp to a date serial in the 1900 system.

    Returns null before March 1900, where the leap year bug makes serials unreliable.
    """
    serial = to_epoch_seconds(timestamp) / SECONDS_PER_DAY + EPOCH_SERIAL_1900
    return when(serial >= PHANTOM_LEAP_DAY + 1, serial)


def parse_cell_value(
    text: Column,
    cell_type: Column,
    date1904: Column,
    data_type: str,
    date_formats: Sequence[str] = MONTH_FIRST_FORMATS,
) -> Column:
    """Parse a cell as `data_type`: string, bigint, double, decimal or timestamp."""
    text = when(cell_type != BOOLEAN, text).when(text == "1", "TRUE").otherwise("FALSE")
    if data_type == "string":
        from_number = number_as_text(text)
        from_text = text
    elif data_type == "bigint":
        from_number = number_as_id(text)
        from_text = internal_key(text)
    elif data_type == TIMESTAMP_TYPE:
        from_iso = when(cell_type == ISO_TIME, iso_to_timestamp(text))
        from_number = serial_to_timestamp(text, date1904)
        from_text = from_iso.otherwise(parse_dates(text, date_formats))
    elif data_type == "double":
        value = text.try_cast(data_type)
        from_number = from_text = when(F.abs(value) < math.inf, value)
    else:
        from_number = text.try_cast(data_type)
        from_text = parse_money(text)
    return when(cell_type == NUMBER, from_number).when(cell_type != NUMBER, from_text)
