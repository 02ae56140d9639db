"""Helpers for building small test DataFrames and comparing results."""

import csv
import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from buyerscope.operators.bounded import create_local_table

RAW_SCHEMA = "customer_id string, order_ts string, amount string"
TYPED_SCHEMA = "customer_id string, order_ts timestamp_ntz, amount double"
FEATURE_SCHEMA = "customer_id string, recency long, frequency long, monetary double"
Z_SCORE_SCHEMA = (
    "recency_scaled double, frequency_scaled double, monetary_scaled double"
)

at = datetime.fromisoformat


def orders(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Create a typed transactions DataFrame from (customer ID, ISO timestamp, amount) tuples."""
    return create_local_table(
        spark,
        [(customer_id, at(ts), amount) for customer_id, ts, amount in rows],
        TYPED_SCHEMA,
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with nulls first, comparing floats last so rounding errors do not reorder them."""

    def sort_key(row: tuple) -> list:
        non_float_key = [
            (0, 0) if v is None or isinstance(v, float) else (1, v) for v in row
        ]
        return non_float_key + [
            (1, round(v, 6)) if isinstance(v, float) else (0, 0) for v in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def read_csv_rows(
    export_dir: Path, header: Sequence[str] | None = None
) -> list[list[str]]:
    """Read records from an export's CSV part files in file name order, without Spark."""
    records = []
    for part_file in sorted(export_dir.glob("*.csv")):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            columns, *rows = csv.reader(csv_file)
        assert header is None or columns == list(header)
        records += rows
    return records


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the Parquet tables in ``data_dir`` and return column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def sql_to_pandas(sql: str, data_dir: str) -> pd.DataFrame:
    columns, rows = run_sql(sql, data_dir)
    return pd.DataFrame(sort_rows(rows), columns=columns)


def spark_to_pandas(df: DataFrame) -> pd.DataFrame:
    return pd.DataFrame(collect_sorted_rows(df), columns=df.columns)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, ignoring order and comparing floats within a tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected, strict=True):
        assert all(map(_values_match, got, wanted)) and len(got) == len(
            wanted
        ), f"{got} != {wanted}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    columns, rows = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_same_rows(df.collect(), rows)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-10)
    return got == wanted
