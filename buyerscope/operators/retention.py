"""Customer retention and purchase gap metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    get,
    lag,
    lit,
    posexplode,
    row_number,
    when,
)

from buyerscope.functions.money import exact_sum
from buyerscope.functions.times import (
    MICROS_PER_DAY,
    DateTimeLike,
    days,
    micros_between,
    month_number,
    wall_clock,
)
from buyerscope.operators.bounded import compute_once, broadcast_if_small
from buyerscope.operators.features import monthly_totals, total_spend
from buyerscope.operators.ordered import with_preceding
from buyerscope.operators.selection import compute_medians
from buyerscope.operators.skew import find_skewed_accounts
from buyerscope.sources.scratch import ROW_ID, materialize, materialize_with_row_id


def compute_cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts defined by the month of a customer's first order."""
    # After monthly aggregation, a customer or a cohort has at most one row per calendar month.
    cohort = F.min("order_month").over(Window.partitionBy("customer_id"))
    cohort_age = month_number(col("order_month")) - month_number(col("cohort_month"))
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        monthly_totals(transactions)
        .withColumn("cohort_month", cohort)
        .groupBy("cohort_month", cohort_age.cast("long").alias("months_since"))
        .agg(count("*").alias("active_customers"), total_spend().alias("revenue"))
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
            (col("active_customers") / cohort_size).alias("retention"),
            "revenue",
        )
    )


def compute_segment_retention(
    segmented: DataFrame,
    transactions: DataFrame,
    start: DateTimeLike,
    horizons: Sequence[int],
) -> DataFrame:
    """Compute retention and revenue per segment for each horizon, in days from ``start``."""
    ts, start = col("order_ts"), wall_clock(start)
    outcomes = []
    for horizon in horizons:
        amount = when(ts < start + days(horizon), col("amount"))
        outcomes.append(when(count(amount) > 0, exact_sum(amount)))
    customer_spend = (
        transactions.filter((ts >= start) & (ts < start + days(max(horizons))))
        .groupBy("customer_id")
        .agg(array(*outcomes).alias("spends"))
    )
    exploded_horizons = posexplode(lit(list(horizons)).cast("array<long>"))
    spend = get("spends", "horizon_no")
    customer_count = count("*")
    return (
        segmented.select("customer_id", "segment")
        .join(customer_spend, "customer_id", "left")
        .select("*", exploded_horizons.alias("horizon_no", "horizon_days"))
        .groupBy("segment", "horizon_days")
        .agg(
            customer_count.alias("customers"),
            count(spend).alias("returned"),
            (count(spend) / customer_count).alias("return_rate"),
            exact_sum(spend).alias("revenue"),
            (exact_sum(spend) / customer_count).alias("revenue_per_customer"),
        )
    )


def compute_purchase_gaps(
    transactions: DataFrame, analysis_time: DateTimeLike
) -> DataFrame:
    """Summarize the days between consecutive orders for each customer with at least two.

    A customer is ``overdue`` after more than twice their median gap without an order. Non-skewed
    accounts need one shuffle; the orders of skewed accounts are distributed across many tasks.
    """
    orders = materialize(transactions.select("customer_id", "order_ts"), "orders")
    skewed = compute_once(find_skewed_accounts(orders))
    stats = _compute_gap_stats_windowed(
        orders.join(broadcast_if_small(skewed), "customer_id", "left_anti")
    )
    if not skewed.isEmpty():
        skewed_orders = orders.join(
            broadcast_if_small(skewed), "customer_id", "left_semi"
        )
        stats = stats.unionByName(_compute_gap_stats_distributed(skewed_orders))
    inactive_micros = micros_between(col("last_order_ts"), wall_clock(analysis_time))
    gap_days = [
        (col(name) / MICROS_PER_DAY).alias(f"{name}_gap_days")
        for name in ("mean", "median", "max")
    ]
    is_overdue = inactive_micros > 2 * col("median")
    return stats.select("customer_id", "gaps", *gap_days, is_overdue.alias("overdue"))


def _compute_gap_stats_windowed(orders: DataFrame) -> DataFrame:
    previous_ts = lag("order_ts").over(
        Window.partitionBy("customer_id").orderBy("order_ts")
    )
    gap_window = Window.partitionBy("customer_id").orderBy("gap")
    full_window = gap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_middle = (
        2 * row_number().over(gap_window) - count("*").over(full_window)
    ).between(0, 2)
    return (
        _compute_gaps(orders.withColumn("previous", previous_ts))
        .withColumn("middle_gap", when(is_middle, col("gap")))
        .groupBy("customer_id")
        .agg(*_gap_aggregates(), avg("middle_gap").alias("median"))
    )


def _compute_gap_stats_distributed(orders: DataFrame) -> DataFrame:
    with_ids = materialize_with_row_id(orders, "busy-orders")
    lagged = with_preceding(
        with_ids,
        ["order_ts", ROW_ID],
        ["customer_id"],
        maxima={"previous": col("order_ts")},
    )
    gaps = materialize(_compute_gaps(lagged), "gaps")
    stats = gaps.groupBy("customer_id").agg(*_gap_aggregates())
    return stats.join(compute_medians(gaps, "gap", ["customer_id"]), "customer_id")


def _compute_gaps(lagged: DataFrame) -> DataFrame:
    gap = micros_between(col("previous"), col("order_ts"))
    return lagged.filter("previous IS NOT NULL").select(
        "customer_id", "order_ts", gap.alias("gap")
    )


def _gap_aggregates() -> list[Column]:
    return [
        count("*").alias("gaps"),
        avg("gap").alias("mean"),
        F.max("gap").alias("max"),
        F.max("order_ts").alias("last_order_ts"),
    ]
