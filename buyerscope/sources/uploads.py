"""Ingest transactions from uploaded CSV files, given as a table of ``file_id`` and ``csv_text``.

Each file starts with its own header. Lines end in LF or CRLF; empty lines and a leading byte order
mark are ignored. Invalid files and lines are quarantined and never fail a load.
"""

from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    array_remove,
    array_size,
    col,
    concat_ws,
    count,
    explode_outer,
    expr,
    get,
    least,
    lit,
    nullifzero,
    posexplode_outer,
    replace,
    sequence,
    size,
    split,
    substr,
    when,
)

from buyerscope.functions.csv_lines import split_fields, unquote
from buyerscope.functions.evaluation import pushdown_barrier
from buyerscope.operators import cleaning
from buyerscope.operators.cleaning import TRANSACTION_COLUMNS
from buyerscope.sources.scratch import materialize
from buyerscope.sources.stored import StoredTable

# Expected header names for the customer, timestamp and amount columns.
HEADER_NAMES = ("CustomerID", "OrderDate", "TransactionAmount")

LINES_PER_CHUNK = 2_000


def validate_lines(files_df: DataFrame) -> DataFrame:
    """Return one row per non-empty data line, with its rejection ``reasons`` ('' if valid).

    Reasons are those from cleaning, plus 'missing_columns', 'broken_quoting' and 'field_count'.
    Each file also gets a placeholder row with a null line number, so empty files are not lost.
    """
    fields = col("fields")
    transaction_cols = {
        name: unquote(get(fields, col("places")[index]))
        for index, name in enumerate(TRANSACTION_COLUMNS)
    }
    reasons = (
        when(col("missing_columns") != "", "missing_columns")
        .when(fields.isNull(), "broken_quoting")
        .when(size(fields) != col("width"), "field_count")
        .otherwise(col("reasons"))
    )
    return (
        _explode_data_lines(files_df)
        .select("*", pushdown_barrier(split_fields(col("line")).alias("fields")))
        .withColumns(transaction_cols)
        .transform(cleaning.screen_transactions)
        .withColumn("reasons", reasons)
        .drop("fields", "places", "width")
    )


def get_valid_transactions(validated_df: DataFrame) -> DataFrame:
    """Return the valid, typed transactions from the output of ``validate_lines``."""
    return cleaning.select_valid_rows(validated_df).select(
        "file_id", "line_no", *TRANSACTION_COLUMNS
    )


def build_file_report(validated_df: DataFrame) -> DataFrame:
    """Return one row per file with its ``status``, missing columns and line counts."""
    counts_df = validated_df.groupBy("file_id", "missing_columns").agg(
        count("line_no").alias("data_lines"),
        expr("count_if(reasons = '') AS valid_rows"),
    )
    status = (
        when(col("missing_columns") != "", "missing_columns")
        .when(col("data_lines") == 0, "empty")
        .when(col("valid_rows") == 0, "no_valid_rows")
        .otherwise("ok")
    )
    return counts_df.select("file_id", status.alias("status"), *counts_df.columns[1:])


class UploadStore:
    """Target tables for uploaded files.

    ``transactions`` holds the valid lines. ``quarantine`` holds rejected lines and rejected files,
    the latter with a null line number. ``files`` holds the report for every file loaded so far.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.transactions = StoredTable(spark, join(folder, "transactions"))
        self.quarantine = StoredTable(spark, join(folder, "quarantine"))
        self.files = StoredTable(spark, join(folder, "files"))

    def load(self, files_df: DataFrame) -> None:
        """Load files with a new ``file_id``. The next call redoes an interrupted load in full."""
        batch_id = self.files.version()
        if batch_id:
            files_df = files_df.join(self.files.read(), "file_id", "left_anti")
            if files_df.isEmpty():
                return
        rejected_text = when(col("reasons") != "", col("line"))
        validated_df = (
            validate_lines(files_df)
            .withColumn("line", rejected_text)
            .drop("order_ts", "amount")
        )
        validated_df = materialize(validated_df, "upload-lines")
        report = build_file_report(validated_df)
        bad_lines = validated_df.select("file_id", "line_no", "line", "reasons").dropna(
            subset="line"
        )
        bad_files = report.filter("status <> 'ok'").selectExpr(
            "file_id", "status AS reasons"
        )
        self.transactions.append(get_valid_transactions(validated_df), batch_id)
        self.quarantine.append(
            bad_lines.unionByName(bad_files, allowMissingColumns=True), batch_id
        )
        self.files.append(report, batch_id)


def _parse_headers(files_df: DataFrame) -> DataFrame:
    """Split each file into lines and locate its header and the three required columns."""
    text = col("csv_text")
    text = when(text.startswith("\ufeff"), substr(text, lit(2))).otherwise(text)
    lines = split(replace(text, lit("\r\n"), lit("\n")), "\n")
    header = get(array_remove("lines", ""), 0)
    indices = {}
    for name in HEADER_NAMES:
        positions = (
            nullifzero(array_position("names", text)) for text in (name, f'"{name}"')
        )
        indices[name] = (least(*positions) - 1).cast("int")
    missing = concat_ws(
        ",", *(when(indices[name].isNull(), name) for name in sorted(indices))
    )
    metadata_cols = [
        array(*indices.values()).alias("places"),
        array_size("names").alias("width"),
        missing.alias("missing_columns"),
        array_position("lines", header).cast("int").alias("header_no"),
    ]
    return (
        files_df.select("file_id", lines.alias("lines"))
        .withColumn("names", split_fields(header))
        .select("file_id", "lines", pushdown_barrier(*metadata_cols))
    )


def _explode_data_lines(files_df: DataFrame) -> DataFrame:
    """Explode files into data lines, repartitioning by chunk to spread large files across tasks."""
    metadata_cols = ("file_id", "places", "width", "missing_columns")
    first = col("header_no") + 1
    last = array_size("lines")
    chunk_starts = when(first <= last, sequence(first, last, lit(LINES_PER_CHUNK)))
    starts_with_placeholder = array_append(chunk_starts, lit(None).cast("int"))
    return (
        _parse_headers(files_df)
        .withColumn("first_no", explode_outer(starts_with_placeholder))
        .select(
            *metadata_cols,
            "first_no",
            F.slice("lines", "first_no", LINES_PER_CHUNK).alias("chunk"),
        )
        .repartition("file_id", "first_no")
        .select(
            *metadata_cols,
            "first_no",
            posexplode_outer("chunk").alias("offset", "line"),
        )
        .filter("line IS DISTINCT FROM ''")
        .select(*metadata_cols, expr("bigint(first_no + offset) AS line_no"), "line")
    )
