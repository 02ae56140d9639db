"""Read input tables in any supported format and standardize their column names."""

import json
from dataclasses import asdict, dataclass
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, xxhash64

from buyerscope.operators.cleaning import TRANSACTION_COLUMNS, require_columns

FILE_FORMATS = ("parquet", "orc", "csv", "json")
CATALOG_FORMAT = "table"

# Read text formats as strings; the cleaning stage validates timestamps and amounts.
_READ_OPTIONS = {
    "csv": {"header": "true", "escape": '"', "enforceSchema": "false"},
    "json": {"primitivesAsString": "true"},
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or folder at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def table_path(folder: str, name: str) -> str:
    return join(folder, f"{name}.parquet")


def as_transactions(
    df: DataFrame, customer_col: str, time_col: str, amount_col: str
) -> DataFrame:
    """Rename the three transaction columns to their standard names and move them to the front.

    Other columns are kept unless they conflict with a standard name.
    """
    renames = dict(
        zip((customer_col, time_col, amount_col), TRANSACTION_COLUMNS, strict=True)
    )
    if len(renames) < len(TRANSACTION_COLUMNS):
        raise ValueError("Customer, time and amount must be three different columns.")
    require_columns(df, renames)
    extra_cols = [
        name for name in df.columns if name.lower() not in TRANSACTION_COLUMNS
    ]
    aliases = renames | {name: name for name in extra_cols if name not in renames}
    return df.select(
        *(col(f"`{old.replace('`', '``')}`").alias(aliases[old]) for old in aliases)
    )


@dataclass(frozen=True)
class TransactionSource:
    """Location, format and column mapping of a transaction source (files or a catalog table)."""

    location: str
    format: str = "parquet"
    customer: str = "customer_id"
    time: str = "order_ts"
    amount: str = "amount"
    # Allow line breaks in CSV values. Multiline files are not splittable across tasks.
    multiline: bool = False

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the raw transactions with standard column names."""
        return as_transactions(
            self._table(spark), self.customer, self.time, self.amount
        )

    def version(self, spark: SparkSession) -> str:
        """Return a fingerprint that changes when a source file is added, removed or rewritten."""
        if self.format == CATALOG_FORMAT:
            raise ValueError(
                "Changes to a catalog table cannot be noticed; name its files."
            )
        files_df = spark.read.load(
            self.location, "binaryFile", recursiveFileLookup=True
        )
        digest = bit_xor(xxhash64("path", "length", "modificationTime"))
        return json.dumps([asdict(self), *files_df.agg(count("*"), digest).first()])

    def _table(self, spark: SparkSession) -> DataFrame:
        if self.format == CATALOG_FORMAT:
            return spark.table(self.location)
        reader = spark.read.format(self.format).options(
            **_READ_OPTIONS.get(self.format, {})
        )
        return reader.option("multiLine", self.multiline).load(self.location)
