"""Quartile scores from 1 to 4 for each feature.

Customers are ranked by a feature, with ties broken by id, and the ranks are bucketed at their
interpolated quartiles: ``bucket = max(1, ceil(4 * (rank - 1) / (n - 1)))``. This is not
``ntile(4)``, and equal values can get different scores. Scoring only needs three cut points, the
last customer in each of the first three buckets, so those are selected and every row is compared
with them. No customer table is fully sorted or joined to another.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    floor,
    get,
    percentile_approx,
    struct,
    when,
)

from buyerscope.operators.bounded import join_group_aggregates, compute_once
from buyerscope.operators.features import FEATURES, stack_features
from buyerscope.operators.ordered import with_rank
from buyerscope.operators.selection import compute_order_statistics

SCORE_COLUMN_BY_FEATURE = {
    "recency": "r_score",
    "frequency": "f_score",
    "monetary": "m_score",
}
SCORE_COLUMNS = (*SCORE_COLUMN_BY_FEATURE.values(), "rfm_score")
SKETCH_ACCURACY = 10_000


def rank_features(features: DataFrame) -> DataFrame:
    """Return the features with ``<feature>_rank``: 1 to n ascending, ties broken by customer id."""
    stacked = stack_features(features, "customer_id")
    ranked = with_rank(stacked, ["value", "customer_id"], ["feature"])

    def pivot_feature(column: str, feature: str) -> Column:
        return F.max(when(col("feature") == feature, col(column)))

    types = dict(features.dtypes)
    return ranked.groupBy("customer_id").agg(
        *(
            pivot_feature("value", name).cast(types[name]).alias(name)
            for name in FEATURES
        ),
        *(pivot_feature("rank", name).alias(f"{name}_rank") for name in FEATURES),
    )


def score_features(
    features: DataFrame,
    by: Sequence[str] = (),
    tie_break: Sequence[str] = ("customer_id",),
) -> DataFrame:
    """Add the three scores and their sum. Recent, frequent and high-spending buyers score high.

    With ``by`` each group is scored independently, and a group of one gets null scores. Without it,
    fewer than two customers raises ``ValueError``.
    """
    cuts = compute_quartile_cuts(features, by, tie_break)
    if not by:
        cuts = compute_once(cuts)
        if not cuts.first().recency_cuts:
            raise ValueError("Quartile scores need at least two customers.")
    return apply_quartiles(features, cuts, by, tie_break)


def compute_quartile_cuts(
    features: DataFrame,
    by: Sequence[str] = (),
    tie_break: Sequence[str] = ("customer_id",),
) -> DataFrame:
    """Return ``<feature>_cuts``, the last sort keys of buckets 1-3, per group of two or more."""
    sort_key = ["value", *tie_break]
    upper_bounds = compute_order_statistics(
        stack_features(features, *by, *tie_break),
        "value",
        tie_break,
        [*by, "feature"],
        lambda size: [
            floor((size - 1) * quantile) + 1 for quantile in (0.25, 0.5, 0.75)
        ],
    )
    cuts = [
        collect_list(when(col("feature") == name, struct(*sort_key))).alias(
            f"{name}_cuts"
        )
        for name in FEATURES
    ]
    return upper_bounds.filter("group_size > 1").groupBy(*by).agg(*cuts)


def apply_quartiles(
    features: DataFrame,
    cuts: DataFrame,
    by: Sequence[str] = (),
    tie_break: Sequence[str] = ("customer_id",),
) -> DataFrame:
    """Score customers against the cut points from ``compute_quartile_cuts``."""
    return _add_scores(
        join_group_aggregates(features, cuts, by),
        lambda name: struct(col(name).cast("double").alias("value"), *tie_break),
    )


def compute_approximate_scores(features: DataFrame) -> DataFrame:
    """Score customers against quartiles estimated in one pass. Equal values get equal scores."""
    cuts = [
        percentile_approx(name, [0.25, 0.5, 0.75], SKETCH_ACCURACY).alias(
            f"{name}_cuts"
        )
        for name in FEATURES
    ]
    return _add_scores(join_group_aggregates(features, features.agg(*cuts)), col)


def _add_scores(with_cuts: DataFrame, key_fn: Callable[[str], Column]) -> DataFrame:
    scores = {}
    for name, score in SCORE_COLUMN_BY_FEATURE.items():
        sort_key, cuts = key_fn(name), col(f"{name}_cuts")
        cuts_exceeded = sum((sort_key > get(cuts, i)).cast("long") for i in range(3))
        scores[score] = 4 - cuts_exceeded if name == "recency" else 1 + cuts_exceeded
    return (
        with_cuts.withColumns(scores)
        .withColumn("rfm_score", expr("r_score + f_score + m_score"))
        .drop(*(f"{name}_cuts" for name in FEATURES))
    )
