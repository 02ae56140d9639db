"""From raw order rows to typed transactions.

A transaction table has the columns ``customer_id``, ``order_ts`` and ``amount``, as text or
already typed. A row is valid if it has all three and its amount is finite and above 0, so refunds
are dropped rather than netted. Ids are never trimmed or case-folded, repeated rows stay, and other
columns pass through. Nothing here shuffles, and the row-wise steps also work on streams.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnan,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from buyerscope.functions import parsing
from buyerscope.functions.evaluation import pushdown_barrier

TRANSACTION_COLUMNS = ("customer_id", "order_ts", "amount")

_TIME_TYPES = (DateType, TimestampType, TimestampNTZType)


@dataclass(frozen=True)
class Formats:
    """Ways of writing values that are tried after ISO times and decimal points."""

    time_patterns: tuple[str, ...] = ()
    decimal_comma: bool = False


ISO_ONLY = Formats()


def require_columns(
    frame: DataFrame, names: Iterable[str] = TRANSACTION_COLUMNS
) -> None:
    """Fail, before any job runs, if the frame lacks one of the names."""
    absent = sorted(name for name in names if name not in frame.columns)
    if absent:
        raise ValueError(f"The input lacks required columns: {', '.join(absent)}.")


def require_rows(input_rows: int, kept_rows: int) -> None:
    """Fail if there was nothing to clean or nothing is left."""
    if not input_rows:
        raise ValueError("The input holds no transactions.")
    if not kept_rows:
        raise ValueError("The input holds no valid transaction.")


def typed_time(raw: DataFrame, formats: Formats = ISO_ONLY) -> Column:
    """The frame's ``order_ts`` as a zone-less time, null where it cannot be read."""
    value = col("order_ts")
    if isinstance(raw.schema["order_ts"].dataType, _TIME_TYPES):
        return value.cast("timestamp_ntz")
    text = value.cast("string")
    local = (
        parsing.parse_formatted_time(text, pattern) for pattern in formats.time_patterns
    )
    return coalesce(parsing.parse_iso_time(text), *local)


def typed_amount(raw: DataFrame, formats: Formats = ISO_ONLY) -> Column:
    """The frame's ``amount`` as a double, null where it is not a finite number."""
    return parsing.finite_or_null(_parse_amount(raw, formats))


def valid_transactions(raw: DataFrame, formats: Formats = ISO_ONLY) -> DataFrame:
    """The valid rows, typed. On typed input the conditions reach the file scan."""
    return _use_typed_values(_with_typed_values(raw, formats).filter(_is_valid()))


def clean_transactions(raw: DataFrame, formats: Formats = ISO_ONLY) -> DataFrame:
    """``valid_transactions``, but an input without any valid row is an error."""
    valid = valid_transactions(raw, formats)
    if valid.isEmpty():
        require_rows(input_rows=len(raw.head(1)), kept_rows=0)
    return valid


def screen_transactions(raw: DataFrame, formats: Formats = ISO_ONLY) -> DataFrame:
    """Every row, unchanged, with its typed values and the ``reasons`` to drop it ('' for none).

    ``accepted`` and ``rejected`` split the result, and ``cleaning_counts`` sums it up.
    """
    faults = {
        "missing_id": isnull("customer_id"),
        "bad_time": isnull("_time"),
        "bad_amount": isnull("_amount"),
        "not_positive": col("_amount") <= 0,
    }
    reasons = concat_ws(",", *(when(fault, name) for name, fault in faults.items()))
    return _with_finite_values(raw, formats).withColumn("reasons", reasons)


def select_valid_rows(screened: DataFrame) -> DataFrame:
    """The valid rows of ``screen_transactions``, typed."""
    return _use_typed_values(screened.filter("reasons = ''")).drop("reasons")


def select_rejected_rows(screened: DataFrame) -> DataFrame:
    """The dropped rows of ``screen_transactions``, as they came, with their reasons."""
    return screened.filter("reasons <> ''").drop("_time", "_amount")


def valid_order_time() -> Column:
    """For rows of ``screen_transactions``: the typed order time if the row is valid."""
    return when(_is_valid(), col("_time"))


def cleaning_counts(copies: Column | int = 1) -> list[Column]:
    """Aggregates over ``screen_transactions``, where each row stands for ``copies`` rows."""
    missing = sum(
        isnull(name).cast("long") for name in ("customer_id", "_time", "_amount")
    )
    complete = missing == 0
    positive = col("_amount") > 0
    counts = {
        "input_rows": lit(1),
        "missing_cells": missing,
        "incomplete_rows": ~complete,
        "non_positive_rows": complete & ~positive,
        "kept_rows": complete & positive,
    }
    return [
        coalesce(F.sum(count.cast("long") * copies), lit(0)).alias(name)
        for name, count in counts.items()
    ]


def cleaning_report(raw: DataFrame, formats: Formats = ISO_ONLY) -> DataFrame:
    """One row that counts what cleaning drops and why."""
    return screen_transactions(raw, formats).agg(*cleaning_counts())


def recover_transactions(raw: DataFrame, formats: Formats) -> DataFrame:
    """Every row typed with ``formats``; ``recovered`` marks those that only these make valid."""
    unreadable = typed_time(raw).isNull() | typed_amount(raw).isNull()
    recovered = coalesce(_is_valid() & unreadable, lit(False))
    return _use_typed_values(
        _with_finite_values(raw, formats).withColumn("recovered", recovered)
    )


def _is_valid() -> Column:
    in_range = (col("_amount") > 0) & (col("_amount") < float("inf"))
    return isnotnull("customer_id") & isnotnull("_time") & in_range


def _parse_amount(raw: DataFrame, formats: Formats) -> Column:
    value = col("amount")
    if isinstance(raw.schema["amount"].dataType, NumericType):
        return value.cast("double")
    text = value.cast("string")
    local = [parsing.parse_decimal_comma(text)] if formats.decimal_comma else []
    return coalesce(parsing.parse_number(text), *local)


def _with_typed_values(raw: DataFrame, formats: Formats) -> DataFrame:
    """The rows as they came, plus ``_time`` and ``_amount``."""
    require_columns(raw)
    types = dict(raw.dtypes)
    if types["customer_id"] in ("float", "double"):
        raw = raw.withColumn(
            "customer_id", when(~isnan("customer_id"), col("customer_id"))
        )
    values = [
        typed_time(raw, formats).alias("_time"),
        _parse_amount(raw, formats).alias("_amount"),
    ]
    if "string" not in (types["order_ts"], types["amount"]):
        return raw.select("*", *values)
    return raw.select("*", pushdown_barrier(*values))


def _with_finite_values(raw: DataFrame, formats: Formats) -> DataFrame:
    finite = parsing.finite_or_null(col("_amount"))
    return _with_typed_values(raw, formats).withColumn("_amount", finite)


def _use_typed_values(typed: DataFrame) -> DataFrame:
    values = {"order_ts": col("_time"), "amount": col("_amount")}
    return typed.withColumns(values).drop("_time", "_amount")
