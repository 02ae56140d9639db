"""String formatting for human-readable reports and dashboard exports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    format_string,
    greatest,
    length,
    lit,
    overlay,
    regexp_replace,
    repeat,
    replace,
    substring_index,
    transform,
    when,
)

# Any 15-digit decimal round-trips through a double, and 17 digits uniquely identify any double.
_DIGIT_COUNTS = (15, 16, 17)


def plain_decimal(value: Column) -> Column:
    """Format a double in fixed notation with the fewest decimals (at least one) that round-trip."""
    default_text = value.cast("string")
    candidates = [
        format_string(f"%.{digits - 1}e", F.abs(value)) for digits in _DIGIT_COUNTS
    ]
    shortest = coalesce(
        *(when(text.cast("double") == F.abs(value), text) for text in candidates)
    )
    expanded = transform(array(shortest), _expand_scientific_notation)[0]
    signed = concat(when(value < 0, "-").otherwise(""), expanded)
    is_plain = ~default_text.contains("E") & (length(default_text) <= _DIGIT_COUNTS[0])
    return when(is_plain | value.isNull(), default_text).otherwise(signed)


def quote_csv_field(text: Column) -> Column:
    """Format a CSV field, quoting it only if it contains a comma, quote or line break."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike('[,"\r\n]'), quoted).otherwise(coalesce(text, lit("")))


def _expand_scientific_notation(scientific: Column) -> Column:
    digits = replace(substring_index(scientific, "e", 1), lit("."))
    exponent = substring_index(scientific, "e", -1).cast("int")
    padded = concat(repeat(lit("0"), -exponent), digits, repeat(lit("0"), exponent))
    with_point = overlay(padded, lit("."), greatest(exponent, lit(0)) + 2, 0)
    return regexp_replace(with_point, r"(?<=\d)0+$", "")
