"""Arithmetic on naive timestamps. All results are independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    expr,
    floor,
    lit,
    pmod,
    trunc,
    unix_date,
    year,
)

MICROS_PER_DAY = 86_400_000_000

DateTimeLike = str | date | datetime


def as_datetime(moment: DateTimeLike) -> datetime:
    """Convert a value to a naive datetime. Dates without a time default to midnight."""
    return datetime.fromisoformat(str(moment)).replace(tzinfo=None)


def month_starts(start_date: date, end_date: date, step: int = 1) -> list[date]:
    """Return the first day of every ``step``-th month from the start to the end month, inclusive."""
    start, end = (day.year * 12 + day.month - 1 for day in (start_date, end_date))
    return [
        date(month // 12, month % 12 + 1, 1) for month in range(start, end + 1, step)
    ]


def wall_clock(moment: DateTimeLike | Column) -> Column:
    """Convert a datetime-like value or a date column to ``timestamp_ntz``."""
    value = (
        moment if isinstance(moment, Column) else lit(as_datetime(moment).isoformat())
    )
    return value.cast("timestamp_ntz")


def days(count: int) -> Column:
    """Return an interval of ``count`` 24-hour days."""
    return expr(f"INTERVAL '{int(count)}' DAY")


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return call_function("div", end - start, expr("INTERVAL '0.000001' SECOND"))


def whole_days_between(start: Column, end: Column) -> Column:
    """Count 24-hour days from ``start`` to ``end``, rounding down (-6 hours gives -1)."""
    micros = micros_between(start, end)
    micros_per_day = lit(MICROS_PER_DAY)
    return call_function("div", micros - pmod(micros, micros_per_day), micros_per_day)


def month_start(timestamp: Column) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return trunc(timestamp.cast("date"), "month")


def month_number(timestamp: Column) -> Column:
    """Return a month index that increases by one with each calendar month."""
    return year(timestamp) * 12 + F.month(timestamp)


def day_block(timestamp: Column, block_days: int | Column) -> Column:
    """Return the index of a timestamp's ``block_days``-day bucket, counted from the Unix epoch."""
    return floor(unix_date(timestamp.cast("date")) / block_days)
