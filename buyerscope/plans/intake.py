"""Jobs that ingest, validate and clean orders."""

from pyspark.sql import DataFrame, SparkSession

from buyerscope.operators import cleaning, monitoring, saved_runs
from buyerscope.operators.cleaning import TRANSACTION_COLUMNS
from buyerscope.plans.retailer import TILL_TABLE, WEB_SHOP_TABLE, Retailer
from buyerscope.sources import exports, uploads
from buyerscope.sources.files import publish_table
from buyerscope.sources.scratch import new_output_path
from buyerscope.sources.tables import TransactionSource, read_table, table_path

RESELLER_FORMATS = cleaning.Formats(time_patterns=("dd/MM/yyyy",), decimal_comma=True)


def transactions_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read an order table and map its columns to the transaction schema, without cleaning."""
    columns = "o_custkey", "o_orderdate", "o_totalprice"
    source = TransactionSource(table_path(data_dir, "orders"), "parquet", *columns)
    return source.read(spark).select(*TRANSACTION_COLUMNS)


def coerce_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each till row's raw and parsed order timestamp, to audit the parsing."""
    raw = read_table(spark, data_dir, TILL_TABLE)
    raw_timestamp = raw["order_ts"].alias("written")
    return raw.select(
        "customer_id", raw_timestamp, cleaning.typed_time(raw).alias("order_ts")
    )


def coerce_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each till row's raw and parsed amount, to audit the parsing."""
    raw = read_table(spark, data_dir, TILL_TABLE)
    raw_amount = raw["amount"].alias("written")
    return raw.select(
        "customer_id", raw_amount, cleaning.typed_amount(raw).alias("amount")
    )


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed till rows with a customer ID, a valid timestamp and a positive amount."""
    return cleaning.clean_transactions(read_table(spark, data_dir, TILL_TABLE))


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the till rows dropped during cleaning, by reason."""
    return cleaning.cleaning_report(read_table(spark, data_dir, TILL_TABLE))


def rejected_transactions(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Quarantine invalid till rows with their rejection reasons, so they can be fixed upstream."""
    screened = cleaning.screen_transactions(read_table(spark, data_dir, TILL_TABLE))
    quarantine_dir = output_dir or new_output_path(spark, "quarantine")
    return publish_table(
        cleaning.select_rejected_rows(screened),
        quarantine_dir,
        "rejected_transactions.parquet",
    )


def coerce_local_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the resellers' day-first dates and decimal commas, and flag the recovered rows."""
    typed = cleaning.recover_transactions(
        read_table(spark, data_dir, TILL_TABLE), RESELLER_FORMATS
    )
    return typed.select(*TRANSACTION_COLUMNS, "received_at", "recovered")


def daily_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, late, future-dated and duplicate till rows by arrival date and channel."""
    return monitoring.feed_quality(read_table(spark, data_dir, TILL_TABLE))


def validate_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each uploaded file has the required columns and at least one valid row."""
    files = read_table(spark, data_dir, "transaction_files")
    return uploads.build_file_report(uploads.validate_lines(files))


def ingest_transaction_files(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Ingest new uploads, quarantine invalid data and return the typed transaction table."""
    store = uploads.UploadStore(spark, output_dir or new_output_path(spark, "uploads"))
    store.load(read_table(spark, data_dir, "transaction_files"))
    return store.transactions.read()


def validate_run_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each saved run configuration against the rules and the data before execution."""
    retailer = Retailer(spark, data_dir)
    return saved_runs.validate_runs(
        retailer.table("run_settings"), retailer.orders(TILL_TABLE)
    )


def export_transactions(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Export cleaned till rows to CSV, sorted by customer and timestamp, and read them back."""
    cleaned = clean_transactions(spark, data_dir)
    path = exports.export_transactions(
        cleaned, output_dir or new_output_path(spark, "export")
    )
    return exports.read_csv(spark, path, cleaned.schema)


def csv_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Export valid web shop orders to unsorted CSV and read them back."""
    orders = Retailer(spark, data_dir).orders(WEB_SHOP_TABLE)
    path = exports.write_csv(
        orders, output_dir or new_output_path(spark, "export"), "purchases.csv"
    )
    return exports.read_csv(spark, path, orders.schema)
