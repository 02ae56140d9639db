"""Streaming order and revenue aggregations by day and by sliding weekly window."""

from contextlib import AbstractContextManager
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when
from pyspark.sql.streaming import DataStreamWriter

from buyerscope.functions.money import exact_sum
from buyerscope.functions.times import days
from buyerscope.operators.accounts import UNKNOWN
from buyerscope.operators.cleaning import valid_transactions
from buyerscope.operators.monitoring import LATE_AFTER_DAYS
from buyerscope.operators.skew import spread_customers
from buyerscope.sources.stored import StoredTable
from buyerscope.streaming.batches import cached, deduplicate_stream

UNSEGMENTED = "Unsegmented"
WINDOW_DAYS = 7


def build_daily_revenue_job(
    purchases: DataFrame,
    table: StoredTable,
    late_after_days: int = LATE_AFTER_DAYS,
    disorder: timedelta | None = None,
) -> DataStreamWriter:
    """Build a job that upserts order counts and revenue by order date and sales channel.

    Late arrivals are reported separately. Deduplication keeps every ``purchase_id`` in state
    indefinitely. For a live feed, set ``disorder`` to bound the state; see ``deduplicate_stream``.
    """
    is_late = col("received_at") > col("order_ts") + days(late_after_days)
    on_time_amount, late_amount = (
        when(col("is_late") == flag, col("amount")) for flag in (False, True)
    )
    key_cols = ["order_date", "sales_channel"]
    orders = valid_transactions(purchases).select(
        "purchase_id",
        col("order_ts").cast("date").alias("order_date"),
        coalesce("sales_channel", lit(UNKNOWN)).alias("sales_channel"),
        is_late.alias("is_late"),
        "amount",
        "received_at",
    )
    agg_exprs = [
        count(on_time_amount).alias("order_count"),
        exact_sum(on_time_amount).alias("revenue"),
        count(late_amount).alias("late_orders"),
        exact_sum(late_amount).alias("late_revenue"),
    ]
    daily_totals = (
        deduplicate_stream(orders, "purchase_id", disorder)
        .groupBy(*key_cols)
        .agg(*agg_exprs)
    )
    return daily_totals.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: table.upsert(batch_df, batch_id, key_cols)
    )


def partitioned_segments(segments: DataFrame) -> AbstractContextManager[DataFrame]:
    """Cache segments, partitioned and sorted by customer, for all batches in a ``with`` block."""
    partitioned_df = spread_customers(segments.select("customer_id", "segment"))
    return cached(partitioned_df.sortWithinPartitions("customer_id"))


def build_segment_activity_job(
    raw_df: DataFrame,
    segments: DataFrame,
    table: StoredTable,
    window_days: int = WINDOW_DAYS,
    partitioned: bool = False,
) -> DataStreamWriter:
    """Build a job that aggregates orders by segment over sliding windows starting each midnight.

    Each micro-batch is aggregated by customer and day before the segment join to avoid skew, then
    by segment and day before being exploded into windows. The stored windows are the only state,
    which grows with the date range rather than the data volume.

    Set ``partitioned`` if ``segments`` comes from ``partitioned_segments``. The join then reuses
    that partitioning and reads each batch once. Otherwise, the segment table is first filtered to
    the customers in each batch.
    """
    segment_lookup = segments.select("customer_id", "segment")
    agg_exprs = [
        F.sum("order_count").alias("order_count"),
        exact_sum("revenue").alias("revenue"),
        F.max("max_amount").alias("max_amount"),
    ]
    window_start = expr(
        f"explode(sequence(day - {int(window_days) - 1}, day)) AS window_start"
    )

    def merge_windows(
        daily_totals: DataFrame, customer_segments: DataFrame, batch_id: int
    ) -> None:
        windows = (
            customer_segments.join(daily_totals, "customer_id", "right")
            .groupBy("day", coalesce("segment", lit(UNSEGMENTED)).alias("segment"))
            .agg(*agg_exprs)
            .select(window_start, "segment", "order_count", "revenue", "max_amount")
        )
        if table.exists():
            windows = windows.union(table.read())
        table.replace(
            windows.groupBy("window_start", "segment").agg(*agg_exprs), batch_id
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.holds(batch_id):
            return
        daily_totals = batch_df.groupBy("customer_id", "day").agg(*agg_exprs)
        if partitioned:
            merge_windows(daily_totals, segment_lookup, batch_id)
        else:
            with cached(daily_totals):
                # The semi join avoids shuffling the whole segment table for a small batch.
                merge_windows(
                    daily_totals,
                    segment_lookup.join(daily_totals, "customer_id", "left_semi"),
                    batch_id,
                )

    orders = valid_transactions(raw_df).selectExpr(
        "customer_id",
        "CAST(order_ts AS date) AS day",
        "1L AS order_count",
        "amount AS revenue",
        "amount AS max_amount",
    )
    return orders.writeStream.foreachBatch(process_batch)
