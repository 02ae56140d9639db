"""JSON serialization for passing nested values of any type between queries as literals."""

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, to_json
from pyspark.sql.types import DataType

_FULL_PRECISION_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def encode(value: Column) -> Column:
    """Serialize a struct or array to JSON that round-trips through ``decode``."""
    return to_json(value, _FULL_PRECISION_OPTIONS)


def decode(json_text: Column | str, data_type: DataType | str) -> Column:
    """Parse JSON as ``data_type``. Spark constant-folds a Python string into a single literal."""
    return from_json(lit(json_text), data_type)
