"""Strict parsers for timestamp and amount strings. Invalid values become null.

Spark's casts are too permissive for an order feed (``2025``, ``1d``, ``Infinity``), so a regex
validates the format and the cast validates the value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    timestamp_add,
    translate,
    trim,
    try_to_timestamp,
    unix_micros,
    when,
    year,
)

from buyerscope.functions.times import wall_clock

ISO_TIME_PATTERN = (
    r"\A *+(?!0000)\d{4}-\d\d-\d\d"
    r"(?:[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?+(?:Z|[+-]\d\d:\d\d)?+)?+ *+\z"
)
DECIMAL_NUMBER_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
DECIMAL_COMMA_PATTERN = r"\A *+-?\d++,\d\d? *+\z"


def parse_iso_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DD`` with an optional time. A time zone suffix is discarded, not applied."""
    return when(text.rlike(ISO_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_formatted_time(text: Column, pattern: str) -> Column:
    """Parse a timestamp using a Spark datetime pattern with no time zone, e.g. ``dd/MM/yyyy``."""
    # Parse as UTC to preserve local times that fall in a DST gap of the session time zone.
    instant = try_to_timestamp(concat(trim(text), lit(" +0000")), lit(f"{pattern} Z"))
    timestamp = timestamp_add(
        "MICROSECOND", unix_micros(instant), wall_clock("1970-01-01")
    )
    return when(year(timestamp).between(1, 9999), timestamp)


def parse_number(text: Column) -> Column:
    """Parse a number with optional sign, decimal point and exponent. May overflow to infinity."""
    return when(text.rlike(DECIMAL_NUMBER_PATTERN), text.try_cast("double"))


def parse_decimal_comma(text: Column) -> Column:
    """Parse a number with a decimal comma, such as ``12,50``.

    Three digits after the comma are rejected because it could be a thousands separator.
    """
    return when(
        text.rlike(DECIMAL_COMMA_PATTERN), translate(text, ",", ".").try_cast("double")
    )


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinities with null.

    Spark orders NaN above infinity, so a single comparison covers all cases.
    """
    return when(F.abs(number) < float("inf"), number)
