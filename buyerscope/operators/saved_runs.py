"""Validate and score a table of saved run configurations, with one scan for all runs.

A run has a ``run_name``, a period from ``start_date`` to ``end_date`` inclusive, an
``analysis_date`` and the cluster counts ``min_k`` to ``max_k``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, sequence, when

from buyerscope.functions.times import day_block
from buyerscope.operators.bounded import join_group_aggregates, broadcast_if_small
from buyerscope.operators.features import feature_columns, order_totals
from buyerscope.operators.kmeans.elbow import SMALLEST_K
from buyerscope.operators.scoring import score_features
from buyerscope.sources.scratch import materialize

DAYS_PER_BLOCK = 64


def validate_runs(runs: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return each run's row and customer counts and its first failed validation rule, if any."""
    run_counts = (
        _aggregate_totals_per_run(runs, transactions)
        .groupBy("run_name")
        .agg(F.sum("frequency").alias("valid_rows"), count("*").alias("customers"))
    )
    status = (
        when(expr("start_date > end_date"), "bad_date_range")
        .when(expr("analysis_date <= end_date"), "bad_analysis_date")
        .when(expr(f"min_k < {SMALLEST_K} OR max_k <= min_k"), "bad_k_range")
        .when(expr("valid_rows = 0"), "no_valid_rows")
        .when(expr("candidate_ks < 2"), "too_few_customers")
        .otherwise("ok")
    )
    return (
        join_group_aggregates(runs, run_counts, ["run_name"])
        .fillna(0, ["valid_rows", "customers"])
        .withColumn(
            "candidate_ks", expr("greatest(least(max_k, customers - 1) - min_k + 1, 0)")
        )
        .select(
            "run_name",
            status.alias("status"),
            "valid_rows",
            "customers",
            "candidate_ks",
        )
    )


def score_runs(runs: DataFrame, transactions: DataFrame) -> DataFrame:
    """Features and scores for each run that is analysed after its period and has two customers."""
    totals = _aggregate_totals_per_run(
        runs.filter("analysis_date > end_date"), transactions
    )
    features = totals.select(
        "run_name", "customer_id", *feature_columns(col("analysis_date"))
    )
    scored = score_features(materialize(features, "features"), ["run_name"])
    return scored.filter("rfm_score IS NOT NULL")


def _aggregate_totals_per_run(runs: DataFrame, transactions: DataFrame) -> DataFrame:
    """Aggregate per run and customer, binning dates to turn the range join into an equi-join."""
    first, last = (
        day_block(col(name), DAYS_PER_BLOCK) for name in ("start_date", "end_date")
    )
    run_blocks = runs.filter("start_date <= end_date").withColumn(
        "block", explode(sequence(first, last))
    )
    return (
        transactions.select("customer_id", "order_ts", "amount")
        .withColumn("block", day_block(col("order_ts"), DAYS_PER_BLOCK))
        .join(broadcast_if_small(run_blocks), "block")
        .filter("CAST(order_ts AS date) BETWEEN start_date AND end_date")
        .groupBy("run_name", "analysis_date", "customer_id")
        .agg(*order_totals())
    )
