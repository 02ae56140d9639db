"""Generate synthetic purchase histories of any size for tests."""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    cos,
    date_add,
    explode,
    floor,
    format_string,
    greatest,
    lit,
    log,
    sequence,
    sqrt,
    when,
)

from buyerscope.functions.draws import uniform
from buyerscope.functions.money import round_to_hundredths
from buyerscope.functions.times import wall_clock

# High, medium and low spenders: (share of customers, mean order amount, standard deviation).
SPENDING_BANDS = ((0.2, 250, 55), (0.5, 120, 30), (0.3, 55, 18))
MIN_AMOUNT = 5.0
CUSTOMER_ID_FORMAT = "CUST%04d"


def uniform_integer(sample: Column, low: int, high: int) -> Column:
    """Map a uniform sample to an integer between ``low`` and ``high``, inclusive."""
    return (floor(sample * (high - low + 1)) + low).cast("int")


def standard_normal(u1: Column, u2: Column) -> Column:
    """Convert two uniform samples to a standard normal sample with the Box-Muller transform."""
    return sqrt(log(u1) * -2) * cos(u2 * math.tau)


@dataclass(frozen=True)
class SyntheticShop:
    """Transaction source with a spending band per customer and uniformly distributed order dates.

    Every value is derived from the seed and the customer ID, so the output is the same on any
    cluster, and adding customers does not change the existing customers' rows.
    """

    num_customers: int = 350
    min_transactions: int = 3
    max_transactions: int = 8
    start_date: date = date(2024, 1, 1)
    end_date: date = date(2025, 12, 31)
    random_state: int = 42

    def read(self, spark: SparkSession) -> DataFrame:
        """Generate transactions for ``num_customers`` customers."""
        customer_id = format_string(CUSTOMER_ID_FORMAT, "id").alias("customer_id")
        return self.orders_of(
            spark.range(1, self.num_customers + 1).select(customer_id)
        )

    def orders_of(self, customers_df: DataFrame) -> DataFrame:
        """Generate transactions for each ``customer_id`` in ``customers_df``."""

        def sample_uniform(salt: str, *keys: str):
            return uniform(self.random_state, salt, "customer_id", *keys)

        band, cumulative_share = lit(None), 0.0
        for share, mean, stddev in SPENDING_BANDS:
            band = when(
                sample_uniform("band") >= cumulative_share, lit([mean, stddev])
            ).otherwise(band)
            cumulative_share += share
        num_orders = uniform_integer(
            sample_uniform("orders"), self.min_transactions, self.max_transactions
        )
        day_offset = uniform_integer(
            sample_uniform("day", "order_no"), 0, (self.end_date - self.start_date).days
        )
        noise = standard_normal(
            sample_uniform("radius", "order_no"), sample_uniform("angle", "order_no")
        )
        amount = round_to_hundredths(col("band")[0] + col("band")[1] * noise)
        return (
            customers_df.select("customer_id", band.alias("band"))
            .withColumn("order_no", explode(sequence(lit(1), num_orders)))
            .select(
                "customer_id",
                wall_clock(date_add(lit(self.start_date), day_offset)).alias(
                    "order_ts"
                ),
                greatest(amount, lit(MIN_AMOUNT)).alias("amount"),
            )
        )
