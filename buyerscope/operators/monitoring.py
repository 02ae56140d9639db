"""Monitoring metrics for order feed quality, feature drift and customer activity."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    log,
    sha2,
    unhex,
    when,
    xxhash64,
)

from buyerscope.functions.times import days
from buyerscope.operators.accounts import UNKNOWN
from buyerscope.operators.bounded import join_group_aggregates, compute_once
from buyerscope.operators.cleaning import (
    TRANSACTION_COLUMNS,
    valid_order_time,
    cleaning_counts,
    screen_transactions,
)
from buyerscope.operators.features import (
    Period,
    build_features_by_period,
    stack_features,
)
from buyerscope.operators.selection import compute_order_statistics

LATE_AFTER_DAYS = 7
DRIFT_BINS = 10
# 2^14 registers give a standard error of 0.8%.
SKETCH_BITS = 14


def feed_quality(raw: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Count invalid, late, future-dated and duplicate rows by ``received_at`` date and channel.

    Rows are deduplicated first, with map-side aggregation, so each distinct row is parsed once.
    Free-text columns are only needed to detect duplicates, so they are hashed before the shuffle.
    """
    required_cols = (*TRANSACTION_COLUMNS, "sales_channel", "received_at")
    text_cols = [
        name
        for name, dtype in raw.dtypes
        if dtype == "string" and name not in required_cols
    ]
    hashed = raw.withColumns({name: unhex(sha2(name, 256)) for name in text_cols})
    deduplicated = hashed.groupBy(*raw.columns).agg(count("*").alias("copies"))
    order_ts = valid_order_time()
    received_at = col("received_at")
    copies = col("copies")
    timing_checks = {
        "late_rows": received_at > order_ts + days(late_after_days),
        "future_rows": order_ts > received_at,
    }
    return (
        screen_transactions(deduplicated)
        .fillna(UNKNOWN, ["sales_channel"])
        .groupBy(received_at.cast("date").alias("received_date"), "sales_channel")
        .agg(
            *cleaning_counts(copies),
            *(
                F.sum(when(condition, copies).otherwise(0)).alias(name)
                for name, condition in timing_checks.items()
            ),
            F.sum(copies - 1).alias("repeated_rows"),
        )
        .drop("missing_cells")
    )


def feature_drift(
    transactions: DataFrame, baseline: Period, current: Period
) -> DataFrame:
    """Compute each feature's per-bin population stability index (PSI) terms between two periods.

    Bin edges are the baseline's exact deciles. A feature's ``psi_term`` values sum to its PSI;
    a PSI above about 0.25 usually means the model should be refitted.
    """
    features = build_features_by_period(transactions, [baseline, current])
    values = stack_features(features, "as_of")
    in_baseline = col("as_of") == baseline[1]
    deciles = compute_order_statistics(
        values.filter(in_baseline),
        "value",
        tie_break=[],
        partition_by=["feature"],
        ranks=lambda size: [ceil(size * i / DRIFT_BINS) for i in range(1, DRIFT_BINS)],
    )
    bin_edges = compute_once(
        deciles.groupBy("feature").agg(collect_list("value").alias("cuts"))
    )
    bin_index_sql = " + ".join(
        f"CAST(value > cuts[{i}] AS long)" for i in range(DRIFT_BINS - 1)
    )
    period_filters = {
        "baseline_customers": in_baseline,
        "current_customers": ~in_baseline,
    }
    counts = (
        join_group_aggregates(values, bin_edges, ["feature"])
        .groupBy("feature", expr(f"1 + {bin_index_sql}").alias("bin"))
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in period_filters.items()
            )
        )
    )
    bins = bin_edges.selectExpr(
        "feature", f"explode(sequence(1L, {DRIFT_BINS})) AS bin"
    )
    # Additive smoothing of 0.5 per bin keeps the logarithm finite for empty bins.
    baseline_share, current_share = (
        (col(name) + 0.5) / F.sum(col(name) + 0.5).over(Window.partitionBy("feature"))
        for name in period_filters
    )
    return (
        join_group_aggregates(bins, counts, ["feature", "bin"])
        .fillna(0, list(period_filters))
        .withColumn(
            "psi_term",
            (current_share - baseline_share) * log(current_share / baseline_share),
        )
    )


def active_customers(
    transactions: DataFrame,
    start_date: date,
    end_date: date,
    window_days: Sequence[int],
) -> DataFrame:
    """Compute rolling order counts and approximate distinct customers for each day in a range.

    Transactions are scanned once to build one HyperLogLog sketch per day. The calendar is then
    split into window-sized blocks. Every window is a suffix of one block plus a prefix of the next,
    so it needs just one union of two cumulative sketches, regardless of its length.
    """
    origin = start_date - timedelta(max(window_days) - 1)
    start_offset = (start_date - origin).days
    end_offset = (end_date - origin).days
    day, length = col("day"), col("window_days")
    orders = transactions.select(
        datediff(col("order_ts").cast("date"), lit(origin)).alias("day"),
        xxhash64("customer_id").alias("buyer"),
    ).filter(day.between(0, end_offset))
    date_spine = transactions.sparkSession.range(
        end_offset + 1, numPartitions=1
    ).selectExpr("id", "null")
    daily = (
        orders.union(date_spine)
        .groupBy("day")
        .agg(
            count("buyer").alias("orders"),
            hll_sketch_agg("buyer", SKETCH_BITS).alias("buyers"),
        )
        .withColumn("window_days", explode(lit(list(window_days)).cast("array<long>")))
        .filter(day > start_offset - length)
    )
    # Each day contributes to the prefix ending on it (direction 1) and suffix starting on it (-1).
    # Skip the suffix from a block's first day: the last prefix already covers the whole block.
    direction = col("direction")
    running_window = Window.partitionBy(length, floor(day / length), direction).orderBy(
        day * direction
    )
    partial_aggregates = (
        daily.withColumn("direction", explode(lit([1, -1])))
        .filter((direction == 1) | (day % length > 0))
        .select(
            when(direction == 1, day)
            .otherwise(day + length - 1)
            .cast("int")
            .alias("end_day"),
            length,
            F.sum("orders").over(running_window).alias("orders"),
            hll_union_agg("buyers").over(running_window).alias("buyers"),
        )
    )
    return (
        partial_aggregates.filter(col("end_day").between(start_offset, end_offset))
        .groupBy(date_add(lit(origin), "end_day").alias("activity_date"), length)
        .agg(
            F.sum("orders").alias("order_count"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("active_customers"),
        )
    )
