"""Incremental updates to stored customer totals, one delivery of transactions at a time."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from buyerscope.functions.times import DateTimeLike
from buyerscope.operators.bounded import collect_small
from buyerscope.operators.features import feature_columns, merged_totals, order_totals
from buyerscope.sources.scratch import materialize
from buyerscope.sources.stored import StoredTable


@dataclass(frozen=True)
class Delivery:
    """A uniquely named batch of transactions, aggregated to one row of totals per customer."""

    name: str
    totals: DataFrame

    @classmethod
    def of(cls, name: str, transactions: DataFrame) -> "Delivery":
        return cls(name, transactions.groupBy("customer_id").agg(*order_totals()))


def quarterly_deliveries(transactions: DataFrame) -> list[Delivery]:
    """Split transactions into deliveries by ``received_at`` quarter (e.g. 2025-Q3), oldest first.

    The input is scanned once, and each delivery then reads only its own partition.
    """
    quarter = expr("year(received_at) || '-Q' || quarter(received_at) AS quarter")
    totals = transactions.groupBy("customer_id", quarter).agg(*order_totals())
    totals = materialize(totals, "deliveries", split_by="quarter")
    quarters = collect_small(totals.select("quarter").distinct(), "quarters")
    names = sorted(row.quarter for row in quarters)
    return [
        Delivery(name, totals.filter(col("quarter") == name).drop("quarter"))
        for name in names or ["nothing"]
    ]


def merge_delivery(table: StoredTable, delivery: Delivery) -> bool:
    """Idempotently merge a delivery into the table. Return False if it was already merged.

    Only the delivery and the table are read. Spend is stored unrounded, so the features do not
    depend on how transactions are split into deliveries.
    """
    if table.holds(delivery.name):
        return False
    totals = delivery.totals.withColumn("deliveries", lit(1).cast("long"))
    if table.exists():
        by_customer = table.read().unionByName(totals).groupBy("customer_id")
        totals = by_customer.agg(
            *merged_totals(), F.sum("deliveries").alias("deliveries")
        )
    table.replace(totals, delivery.name)
    return True


def read_stored_features(table: StoredTable, analysis_time: DateTimeLike) -> DataFrame:
    """Return each customer's features and delivery count from the stored totals."""
    ts_cols = ("first_order_ts", "last_order_ts")
    return table.read().select(
        "customer_id", *ts_cols, *feature_columns(analysis_time), "deliveries"
    )
