"""Streaming validation and cleaning of transactions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter

from buyerscope.operators import cleaning
from buyerscope.sources.stored import StoredTable
from buyerscope.streaming.batches import cached


def build_cleaning_job(
    raw_df: DataFrame,
    clean_table: StoredTable,
    quarantine_table: StoredTable,
    formats: cleaning.Formats = cleaning.ISO_ONLY,
) -> DataStreamWriter:
    """Build a job that appends parsed valid rows and quarantines the rest with their reasons."""
    # Only rejected rows need raw timestamps and amounts, so null them in valid rows before caching.
    is_rejected = col("reasons") != ""
    raw_cols = {name: when(is_rejected, col(name)) for name in ("order_ts", "amount")}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.withColumns(raw_cols), eager=False) as cached_df:
            clean_table.append(cleaning.select_valid_rows(cached_df), batch_id)
            quarantine_table.append(cleaning.select_rejected_rows(cached_df), batch_id)

    return cleaning.screen_transactions(raw_df, formats).writeStream.foreachBatch(
        process_batch
    )
