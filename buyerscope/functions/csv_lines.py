"""Strict parsing of individual CSV lines.

``from_csv`` requires one schema for all rows and silently repairs malformed quoting. Uploaded
files each have their own header, and malformed lines must be reported.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
VALID_LINE_PATTERN = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(VALID_LINE_PATTERN),
        regexp_extract_all(concat(line, lit(",")), lit(f"({FIELD_PATTERN}),")),
    )


def unquote(field: Column) -> Column:
    """Unquote and unescape a field from ``split_fields``. Empty fields become null."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )
