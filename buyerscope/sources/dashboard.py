"""Refresh an existing dashboard's three CSV files together, using its file names and headers."""

from dataclasses import dataclass
from posixpath import join
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit
from pyspark.sql.types import StringType, StructField, StructType

from buyerscope.functions.formatting import quote_csv_field
from buyerscope.operators.cleaning import TRANSACTION_COLUMNS
from buyerscope.operators.reports import segment_summary
from buyerscope.sources import exports
from buyerscope.sources.files import publish_parts

# By default the writer also quotes empty strings and a first field starting with a comment marker.
_MINIMAL_QUOTING_OPTIONS = {"emptyValue": "", "comment": '"'}


@dataclass(frozen=True)
class DashboardFile:
    """A dashboard file's name and ordered column headers."""

    name: str
    headers: tuple[str, ...]


class Dashboard(NamedTuple):
    transactions: DashboardFile
    customers: DashboardFile
    summary: DashboardFile


def refresh_dashboard(
    transactions: DataFrame, segmented_df: DataFrame, folder: str, dashboard: Dashboard
) -> None:
    """Replace all three files, or none of them if anything fails.

    All files are staged before the first is renamed into place. Values and sort orders match the
    exports, but doubles are not padded to a fixed number of decimal places.
    """
    sorted_dfs = [
        exports.sort_transactions(transactions.select(*TRANSACTION_COLUMNS)),
        exports.sort_customers(segmented_df),
        exports.sort_segments(segment_summary(segmented_df)),
    ]
    writers = {
        file.name: exports.csv_writer(
            df, dict(zip(df.columns, file.headers, strict=True))
        )
        for file, df in zip(dashboard, sorted_dfs, strict=True)
    }

    def write_files(staging_dir: str) -> None:
        for name, writer in writers.items():
            writer.options(**_MINIMAL_QUOTING_OPTIONS).csv(join(staging_dir, name))

    publish_parts(transactions.sparkSession, folder, writers, write_files)


def read_records(spark: SparkSession, folder: str, file: DashboardFile) -> DataFrame:
    """Read a published file as ``file_name``, ``record_no`` and ``record_text``.

    The header is record 0. Fields are read as raw strings. A part file with a mismatched header
    raises an error.
    """
    schema = StructType([StructField(header, StringType()) for header in file.headers])
    fields = [f"field{index}" for index in range(len(schema))]
    data_df = exports.read_numbered_csv(spark, join(folder, file.name), schema)
    header_df = spark.range(1, numPartitions=1).select(*map(lit, file.headers), "id")
    records_df = header_df.union(data_df).toDF(*fields, "record_no")
    text = concat_ws(",", *(quote_csv_field(col(field)) for field in fields)).alias(
        "record_text"
    )
    return records_df.select(lit(file.name).alias("file_name"), "record_no", text)
