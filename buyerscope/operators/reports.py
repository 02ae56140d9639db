"""Summaries of scored and segmented customers."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_get,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    inline,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from buyerscope.functions.money import exact_sum, round_to_hundredths
from buyerscope.functions.times import month_number
from buyerscope.operators.bounded import (
    join_group_aggregates,
    compute_once,
    create_local_table,
)
from buyerscope.operators.features import FEATURES, stack_features, total_spend
from buyerscope.operators.labels import SEGMENTS, exact_mean
from buyerscope.operators.ordered import top_n_per_group, with_rank
from buyerscope.operators.scoring import SCORE_COLUMN_BY_FEATURE, SKETCH_ACCURACY
from buyerscope.operators.selection import compute_medians
from buyerscope.sources.scratch import materialize

ALL = "all"


def segment_summary(segmented: DataFrame) -> DataFrame:
    """Return each non-empty segment's size and its mean features and score, to two decimals."""
    means = [
        round_to_hundredths(exact_mean(name)).alias(f"avg_{name}")
        for name in (*FEATURES, "rfm_score")
    ]
    return segmented.groupBy("segment").agg(
        F.count("*").alias("customer_count"), *means
    )


def strategy_table(
    spark: SparkSession, strategies: Mapping[str, str] | None = None
) -> DataFrame:
    """Return the four segments in business order, each with its given strategy or null."""
    lookup = strategies or {}
    rows = [
        (name, order, lookup.get(name)) for order, name in enumerate(SEGMENTS, start=1)
    ]
    return create_local_table(
        spark, rows, "segment string, sort_order long, strategy string"
    )


def strategy_report(segmented: DataFrame, strategies: DataFrame) -> DataFrame:
    """Add each segment's customer count to the strategy table, using 0 for empty segments."""
    sizes = segmented.groupBy("segment").agg(F.count("*").alias("customer_count"))
    report = join_group_aggregates(strategies, sizes, ["segment"]).fillna(
        0, ["customer_count"]
    )
    return report.select("segment", "sort_order", "customer_count", "strategy")


def top_spenders(segmented: DataFrame, count: int) -> DataFrame:
    """Return each segment's top spenders, ranked as ``place`` with ties broken by customer id."""
    top = top_n_per_group(
        segmented, [-col("monetary"), "customer_id"], ["segment"], count
    )
    return top.select("segment", "place", "customer_id", *FEATURES, "rfm_score")


def score_grid(scored: DataFrame) -> DataFrame:
    """Aggregate customers, orders and spend for all 64 combinations of the three scores."""
    scores = list(SCORE_COLUMN_BY_FEATURE.values())
    customers = scored.select(
        *scores, lit(1).alias("customers"), "frequency", "monetary"
    )
    zero_rows = [
        (*cell, 0, 0, 0.0) for cell in product(range(1, 5), repeat=len(scores))
    ]
    grid = compute_once(
        customers.union(
            create_local_table(scored.sparkSession, zero_rows, customers.schema.toDDL())
        )
        .groupBy(*scores)
        .agg(
            F.sum("customers").alias("customers"),
            F.sum("frequency").alias("order_count"),
            exact_sum("monetary").alias("monetary"),
        )
    )
    total_customers = grid.agg(F.sum("customers")).scalar()
    return grid.withColumn("customer_share", try_divide("customers", total_customers))


def score_boundaries(scored: DataFrame) -> DataFrame:
    """Return the value range for each feature and score.

    ``split_customers`` counts those scored by tie-break, whose value also has another score.
    """
    entries = [
        struct(
            lit(name).alias("feature"),
            col(score).alias("score"),
            col(name).cast("double").alias("value"),
        )
        for name, score in SCORE_COLUMN_BY_FEATURE.items()
    ]
    is_split = F.count("*").over(Window.partitionBy("feature", "value")) > 1
    return (
        scored.select(inline(array(*entries)))
        .groupBy("feature", "score", "value")
        .count()
        .withColumn("split", when(is_split, col("count")).otherwise(0))
        .groupBy("feature", "score")
        .agg(
            F.sum("count").alias("customers"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.sum("split").alias("split_customers"),
        )
    )


def spend_concentration(features: DataFrame) -> DataFrame:
    """Return spend and its cumulative share per customer percentile, top spenders first."""
    customer_count = features.count()
    buckets = compute_once(
        with_rank(
            features.select("customer_id", "monetary"),
            [-col("monetary"), "customer_id"],
        )
        .groupBy(expr(f"(100 * rank - 1) div {customer_count} + 1 AS top_percent"))
        .agg(
            F.count("*").alias("customers"),
            exact_sum("monetary").alias("monetary"),
            F.min("monetary").alias("min_monetary"),
        )
    )
    cumulative_buckets = expr("explode(sequence(top_percent, 100)) AS top_percent")
    share = try_divide(
        exact_sum("monetary"), buckets.agg(exact_sum("monetary")).scalar()
    )
    grouped = buckets.select(cumulative_buckets, "monetary").groupBy("top_percent")
    return buckets.join(grouped.agg(share.alias("cumulative_share")), "top_percent")


def approximate_quantiles(
    features: DataFrame, by: str, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles per feature and group using mergeable sketches, without sorting."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        stack_features(features, by)
        .groupBy(by, "feature")
        .agg(
            F.count("*").alias("customers"),
            percentile_approx("value", probabilities, SKETCH_ACCURACY).alias(
                "quantile_value"
            ),
        )
        .withColumn("pct", lit(list(percentiles)).cast("array<long>"))
        .select(by, "feature", "customers", inline(arrays_zip("pct", "quantile_value")))
        .select(by, "feature", "pct", "customers", "quantile_value")
    )


def dashboard_cube(customers: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Build a metrics cube over string dimensions of scored customers with an ``opt_in`` column.

    A rolled-up dimension has the value 'all' and sets its bit in ``rollup_level``, the first
    dimension having the highest bit. The median spend is exact.
    """
    measures = ("opt_in", *FEATURES, "rfm_score")
    customers = materialize(customers.select(*dimensions, *measures), "cube-rows")
    level = col("rollup_level")
    dimension_labels = {
        name: when(bit_get(level, lit(bit)) == 1, ALL).otherwise(col(name))
        for bit, name in enumerate(reversed(dimensions))
    }
    levels = lit(list(range(2 ** len(dimensions)))).cast("array<long>")

    def expand_grouping_sets(df: DataFrame) -> DataFrame:
        return df.withColumn("rollup_level", explode(levels)).withColumns(
            dimension_labels
        )

    avg_columns = ("recency", "frequency", "rfm_score")
    base_totals = customers.groupBy(*dimensions).agg(
        F.count("*").alias("customers"),
        count_if("opt_in").alias("opted_in"),
        exact_sum("monetary").alias("monetary"),
        *(F.sum(name).alias(name) for name in avg_columns),
    )
    group_keys = ["rollup_level", *dimensions]
    grouped = expand_grouping_sets(base_totals).groupBy(*group_keys)
    metrics = grouped.agg(
        F.sum("customers").alias("customers"),
        F.sum("opted_in").alias("opted_in"),
        exact_sum("monetary").alias("total_monetary"),
        *(
            (F.sum(name) / F.sum("customers")).alias(f"avg_{name}")
            for name in avg_columns
        ),
    )
    medians = compute_medians(expand_grouping_sets(customers), "monetary", group_keys)
    return metrics.join(
        medians.withColumnRenamed("median", "median_monetary"), group_keys
    )


def compute_monthly_revenue(
    monthly_totals: DataFrame, segmented: DataFrame
) -> DataFrame:
    """Compute monthly revenue per segment from totals per customer and ``order_month``."""
    monthly_revenue = (
        monthly_totals.join(segmented.select("customer_id", "segment"), "customer_id")
        .groupBy("order_month", "segment")
        .agg(
            F.sum("frequency").alias("order_count"),
            F.count("*").alias("buyers"),
            total_spend().alias("revenue"),
        )
    )
    month_total = F.sum("revenue").over(Window.partitionBy("order_month"))
    month_index = month_number(col("order_month"))
    previous_month = (
        Window.partitionBy("segment").orderBy(month_index).rangeBetween(-1, -1)
    )
    return monthly_revenue.withColumns(
        {
            "revenue_share": try_divide("revenue", month_total),
            "previous_revenue": coalesce(
                F.sum("revenue").over(previous_month), lit(0.0)
            ),
        }
    )
