"""CSV exports for dashboards, in a format that round-trips losslessly.

An export is a folder of part files, each with a header. Reading the parts in file name order
preserves the global sort order. Rewriting an export replaces it.
"""

from collections.abc import Mapping
from posixpath import join

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    format_string,
    isnotnull,
    regexp_replace,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, DoubleType, MapType, StructType

from buyerscope.functions.formatting import plain_decimal
from buyerscope.operators.bounded import join_group_aggregates, collect_small
from buyerscope.operators.cleaning import TRANSACTION_COLUMNS
from buyerscope.operators.labels import segment_sort_key
from buyerscope.operators.segmentation import CUSTOMER_COLUMNS
from buyerscope.sources.files import FileSystemClient, publish
from buyerscope.sources.scratch import ROW_ID, materialize_with_row_id

# Header overrides by column name. Unmapped columns keep their names.
Headers = Mapping[str, str]

# Names of the exports within an output folder.
TRANSACTIONS_CSV = "transactions.csv"
CUSTOMERS_CSV = "customer_segments_bi_ready.csv"
SUMMARY_CSV = "segment_summary.csv"
STRATEGY_CSV = "strategy_report.csv"
AUDIENCES_CSV = "campaign_audiences.csv"

# Spark pads part numbers to five digits. Beyond that, file name order would not match row order.
MAX_PARTS = 100_000

_NESTED_TYPES = (ArrayType, MapType, StructType)
_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_TIME_FORMATS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


def customer_schema(id_type: str = "string") -> str:
    """Return the DDL schema for reading the customer export."""
    return (
        f"customer_id {id_type}, recency long, frequency long, monetary double, r_score long,"
        " f_score long, m_score long, rfm_score long, cluster long, segment string,"
        " cluster_quality_score double"
    )


def write_csv(
    df: DataFrame, folder: str, name: str, headers: Headers | None = None
) -> str:
    """Write a DataFrame to ``folder/name``, applying any column header overrides in ``headers``."""
    return publish(df.sparkSession, folder, name, csv_writer(df, headers).csv)


def csv_writer(df: DataFrame, headers: Headers | None = None) -> DataFrameWriter:
    """Return a writer for the export dialect: doubles without exponents, nested values as JSON."""
    columns = []
    for field in df.schema:
        value = col(f"`{field.name.replace('`', '``')}`")
        if isinstance(field.dataType, _NESTED_TYPES):
            value = to_json(value)
        elif isinstance(field.dataType, DoubleType):
            value = plain_decimal(value)
        columns.append(value.alias((headers or {}).get(field.name, field.name)))
    return df.select(*columns).write.options(**_DIALECT, **_TIME_FORMATS)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read an export, failing on any header or value that does not match the schema.

    Empty strings are read as null, except in ``customer_id``, which is never null in an export.
    """
    reader = spark.read.options(
        **_DIALECT, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    df = reader.csv(path, schema)
    return df.fillna("", ["customer_id"]) if "customer_id" in df.columns else df


def read_numbered_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read an export with ``read_csv`` and add ``row_no``, each row's 1-based position."""
    # Each file is read sequentially by a single task, so row IDs are consecutive within a file.
    df = read_csv(spark, path, schema).withColumn("_file", col("_metadata.file_path"))
    df = materialize_with_row_id(df, "export-rows")
    file_window = Window.partitionBy(regexp_replace("_file", "[^/]*$", "")).orderBy(
        "_file"
    )
    offset = F.sum(count("*")).over(file_window) - F.max(ROW_ID)
    joined_df = join_group_aggregates(
        df, df.groupBy("_file").agg(offset.alias("_shift")), ["_file"]
    )
    row_no = col(ROW_ID) + col("_shift")
    return joined_df.withColumn("row_no", row_no).drop("_file", ROW_ID, "_shift")


def export_transactions(
    transactions: DataFrame, folder: str, headers: Headers | None = None
) -> str:
    """Write valid transactions with all their columns, sorted by customer and timestamp."""
    return write_csv(sort_transactions(transactions), folder, TRANSACTIONS_CSV, headers)


def export_customers(
    segmented_df: DataFrame, folder: str, headers: Headers | None = None
) -> str:
    """Write customers without z-scores, sorted by segment name, descending spend and ID."""
    formatted_df = _format_two_decimals(
        sort_customers(segmented_df), "monetary", "cluster_quality_score"
    )
    return write_csv(formatted_df, folder, CUSTOMERS_CSV, headers)


def export_summary(
    summary: DataFrame, folder: str, headers: Headers | None = None
) -> str:
    """Write the segment summary (at most four rows) as one file, sorted by ``segment_sort_key``."""
    avg_cols = [name for name in summary.columns if name.startswith("avg_")]
    return write_csv(
        _format_two_decimals(sort_segments(summary), *avg_cols),
        folder,
        SUMMARY_CSV,
        headers,
    )


def export_strategies(
    report: DataFrame, folder: str, headers: Headers | None = None
) -> str:
    """Write the strategy report as one file, sorted by ``segment_sort_key``."""
    return write_csv(sort_segments(report), folder, STRATEGY_CSV, headers)


def export_audiences(audiences: DataFrame, campaigns: DataFrame, folder: str) -> str:
    """Write recipient lists partitioned by campaign and sorted by priority.

    A campaign with no recipients gets a header-only file.
    """
    spark = audiences.sparkSession
    writer = csv_writer(_sort_globally(audiences, "campaign_id", "priority"))
    header = ",".join(audiences.drop("campaign_id").columns)

    def write_partitions(path: str) -> None:
        writer.partitionBy("campaign_id").csv(path)
        fs = FileSystemClient(spark, path)
        for (campaign_id,) in collect_small(
            campaigns.select("campaign_id"), "campaigns"
        ):
            if not fs.exists(partition_dir := join(path, f"campaign_id={campaign_id}")):
                fs.create_text(join(partition_dir, "part-00000.csv"), f"{header}\n")

    return publish(spark, folder, AUDIENCES_CSV, write_partitions)


def sort_transactions(transactions: DataFrame) -> DataFrame:
    """Sort by customer, timestamp and amount. Stored row IDs let duplicates span partitions."""
    if ROW_ID not in transactions.columns:
        transactions = materialize_with_row_id(transactions, "transactions")
    return _sort_globally(transactions, *TRANSACTION_COLUMNS, ROW_ID).drop(ROW_ID)


def sort_customers(segmented_df: DataFrame) -> DataFrame:
    customers = segmented_df.select(*CUSTOMER_COLUMNS)
    return _sort_globally(customers, "segment", desc("monetary"), "customer_id")


def sort_segments(segments_df: DataFrame) -> DataFrame:
    return segments_df.repartition(1).sortWithinPartitions(segment_sort_key())


def _sort_globally(df: DataFrame, *sort_keys: str | Column) -> DataFrame:
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    if int(initial_partitions or conf.get("spark.sql.shuffle.partitions")) > MAX_PARTS:
        return df.repartitionByRange(MAX_PARTS, *sort_keys).sortWithinPartitions(
            *sort_keys
        )
    return df.orderBy(*sort_keys)


def _format_two_decimals(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumns(
        {name: when(isnotnull(name), format_string("%.2f", name)) for name in names}
    )
