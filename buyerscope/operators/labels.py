"""Assign business segment labels to clusters of scored customers, optionally per group."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    desc,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from buyerscope.functions.money import exact_sum, round_to_hundredths
from buyerscope.operators.bounded import join_group_aggregates, compute_once
from buyerscope.operators.features import FEATURES
from buyerscope.operators.scoring import SCORE_COLUMNS

# The four segments, in business order.
CHAMPIONS = "Champions"
LOYAL = "Loyal Customers"
AT_RISK = "At-Risk"
LOST = "Lost Customers"
SEGMENTS = (CHAMPIONS, LOYAL, AT_RISK, LOST)


@dataclass(frozen=True)
class LabelRules:
    """Rules for deriving a cluster's quality score and segment from its mean RFM scores.

    The lowest-quality cluster is ``LOST`` and the highest is ``CHAMPIONS``. Ties go to the lowest
    cluster ID, and ``LOST`` takes precedence if one cluster is both. Any other cluster is
    ``AT_RISK`` if it is inactive but high-value, and ``LOYAL`` otherwise.
    """

    # Weights of the mean recency, frequency and monetary scores in the quality score.
    weights: tuple[float, float, float] = (0.4, 0.3, 0.3)
    # At risk: the mean recency score is at most the maximum and at least one minimum is met.
    at_risk_max_recency: float = 2.75
    at_risk_min_frequency: float = 2.5
    at_risk_min_monetary: float = 2.5
    at_risk_min_total: float = 7.0


DEFAULT_RULES = LabelRules()


def segment_sort_key() -> Column:
    """Return the 1-based position of a row's ``segment`` in ``SEGMENTS``."""
    return array_position(lit(list(SEGMENTS)), col("segment"))


def exact_mean(name: str) -> Column:
    """Return an aggregate expression for the mean of a feature or score, using its exact sum."""
    return exact_sum(name) / count(name) if name == "monetary" else avg(name)


def cluster_profile(clustered: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the size and unrounded mean features and scores of each non-null cluster."""
    means = [
        exact_mean(name).alias(f"avg_{name}") for name in (*FEATURES, *SCORE_COLUMNS)
    ]
    profile = clustered.groupBy(*by, "cluster").agg(
        count("cluster").alias("customers"), *means
    )
    return profile.filter("customers > 0")


def quality_score(weights: Sequence[float | Column]) -> Column:
    """Return the weighted sum of a profile's mean scores, rounded to two decimal places."""
    recency_weight, frequency_weight, monetary_weight = weights
    return round_to_hundredths(
        col("avg_r_score") * recency_weight
        + col("avg_f_score") * frequency_weight
        + col("avg_m_score") * monetary_weight
    )


def label_clusters(
    profile: DataFrame, by: Sequence[str] = (), rules: LabelRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``quality_score`` and ``segment`` to a cluster profile."""
    scored_profile = compute_once(
        profile.withColumn("quality_score", quality_score(rules.weights))
    )
    return label_rated_clusters(scored_profile, by, rules)


def label_rated_clusters(
    scored_profile: DataFrame, by: Sequence[str] = (), rules: LabelRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``segment`` to a profile that already has a ``quality_score``."""
    cluster = col("cluster")
    quality = col("quality_score")
    extremes = scored_profile.groupBy(*by).agg(
        min_by(cluster, struct(quality, cluster)).alias("_weakest"),
        min_by(cluster, struct(-quality, cluster)).alias("_strongest"),
    )
    is_high_value = (
        (col("avg_f_score") >= rules.at_risk_min_frequency)
        | (col("avg_m_score") >= rules.at_risk_min_monetary)
        | (col("avg_rfm_score") >= rules.at_risk_min_total)
    )
    segment = (
        when(cluster == col("_weakest"), LOST)
        .when(cluster == col("_strongest"), CHAMPIONS)
        .when(
            (col("avg_r_score") <= rules.at_risk_max_recency) & is_high_value, AT_RISK
        )
        .otherwise(LOYAL)
    )
    return (
        join_group_aggregates(scored_profile, extremes, by)
        .withColumn("segment", segment)
        .drop("_weakest", "_strongest")
    )


def label_customers(
    clustered: DataFrame, by: Sequence[str] = (), rules: LabelRules = DEFAULT_RULES
) -> DataFrame:
    """Add the ``segment`` and ``cluster_quality_score`` of each customer's cluster."""
    quality = col("quality_score").alias("cluster_quality_score")
    labels = label_clusters(cluster_profile(clustered, by), by, rules)
    return join_group_aggregates(
        clustered, labels.select(*by, "cluster", "segment", quality), [*by, "cluster"]
    )


def rank_clusters(labelled: DataFrame) -> DataFrame:
    """Add a ``place`` rank by descending quality, then mean total score, spend and frequency."""
    desc_cols = ("quality_score", "avg_rfm_score", "avg_monetary", "avg_frequency")
    rank_window = Window.orderBy(*map(desc, desc_cols), "cluster")
    return labelled.withColumn("place", row_number().over(rank_window).cast("long"))
