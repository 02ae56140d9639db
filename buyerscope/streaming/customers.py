"""Streaming jobs that update customer features and segments as orders arrive.

The state holds one row of totals per customer. Orders are partially aggregated before the shuffle,
and each micro-batch writes only the customers that changed.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from buyerscope.functions.times import DateTimeLike
from buyerscope.operators.cleaning import valid_transactions
from buyerscope.operators.features import feature_columns, order_totals
from buyerscope.operators.model import SegmentModel
from buyerscope.sources.stored import StoredTable


def build_feature_job(
    raw_df: DataFrame, table: StoredTable, analysis_time: DateTimeLike
) -> DataStreamWriter:
    """Build a job that upserts each customer's last order timestamp and features."""
    return _upsert_customers(_compute_running_features(raw_df, analysis_time), table)


def build_segment_job(
    raw_df: DataFrame,
    table: StoredTable,
    model: SegmentModel,
    analysis_time: DateTimeLike,
) -> DataStreamWriter:
    """Build a job that upserts each customer's features and model-assigned cluster and segment."""
    features = _compute_running_features(raw_df, analysis_time).drop("last_order_ts")
    return _upsert_customers(model.apply(features), table)


def _compute_running_features(
    raw_df: DataFrame, analysis_time: DateTimeLike
) -> DataFrame:
    totals = valid_transactions(raw_df).groupBy("customer_id").agg(*order_totals())
    return totals.select(
        "customer_id", "last_order_ts", *feature_columns(analysis_time)
    )


def _upsert_customers(updates: DataFrame, table: StoredTable) -> DataStreamWriter:
    return updates.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: table.upsert(batch_df, batch_id, ["customer_id"])
    )
