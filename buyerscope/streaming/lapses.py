"""Lapse alerts for inactive customers.

A late-arriving order can fall into any past gap, but the full order history is not needed. Time is
bucketed into blocks as long as the inactivity threshold. No lapse can occur between two orders in
the same block, so each block's first and last order timestamps determine all lapses. This takes
only a few values per customer per year regardless of order volume, and updates are idempotent.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, inline, lead, struct, when
from pyspark.sql.streaming import DataStreamWriter

from buyerscope.functions.times import DateTimeLike, day_block, days, wall_clock
from buyerscope.operators.cleaning import valid_transactions
from buyerscope.sources.stored import StoredTable
from buyerscope.streaming.batches import cached

INACTIVITY_DAYS = 90


def build_lapse_job(
    raw_df: DataFrame, table: StoredTable, inactivity_days: int = INACTIVITY_DAYS
) -> DataStreamWriter:
    """Build a job that tracks customer lapses, upserting only the customers in each micro-batch.

    The lapse following a customer's latest order is stored in advance. ``get_lapse_alerts`` returns
    it once ``lapsed_at`` has passed, so customers with no further orders are still reported.
    """
    agg_exprs = F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.groupBy("customer_id", "block").agg(*agg_exprs)) as spans:
            if table.exists():
                existing_spans = table.read(only=spans).select(
                    "customer_id", inline("spans")
                )
                combined_spans = existing_spans.union(spans).repartition("customer_id")
                spans = combined_spans.groupBy("customer_id", "block").agg(*agg_exprs)
            table.upsert(
                _with_lapses(spans, inactivity_days), batch_id, ["customer_id"]
            )

    order_ts = col("order_ts")
    orders = valid_transactions(raw_df).select(
        "customer_id",
        day_block(order_ts, inactivity_days).alias("block"),
        order_ts.alias("first_ts"),
        order_ts.alias("last_ts"),
    )
    return orders.writeStream.foreachBatch(process_batch)


def get_lapse_alerts(table: StoredTable, now: DateTimeLike) -> DataFrame:
    """Return lapses that began before ``now``. ``returned_at`` is null for open alerts."""
    lapses = table.read().select("customer_id", inline("lapses"))
    return lapses.filter(col("lapsed_at") < wall_clock(now))


def _with_lapses(spans: DataFrame, inactivity_days: int) -> DataFrame:
    next_order_ts = lead("first_ts").over(
        Window.partitionBy("customer_id").orderBy("block")
    )
    lapse = struct(col("last_ts").alias("last_order_ts"), "lapsed_at", "returned_at")
    is_lapse = expr("returned_at IS NULL OR returned_at > lapsed_at")
    return (
        spans.withColumn("lapsed_at", col("last_ts") + days(inactivity_days))
        .withColumn("returned_at", next_order_ts)
        .groupBy("customer_id")
        .agg(
            collect_list(struct("block", "first_ts", "last_ts")).alias("spans"),
            collect_list(when(is_lapse, lapse)).alias("lapses"),
        )
    )
