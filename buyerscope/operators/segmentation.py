"""Assign customers to labelled segments from their features and the given cluster centres."""

from pyspark.sql import DataFrame

from buyerscope.operators.centres import Centres, assign_clusters
from buyerscope.operators.features import FEATURES
from buyerscope.operators.labels import DEFAULT_RULES, LabelRules, label_customers
from buyerscope.operators.scaling import (
    SCALED_COLUMNS,
    Scaler,
    fit_scaler,
    scale_by_group,
)
from buyerscope.operators.scoring import SCORE_COLUMNS, score_features

LABEL_COLUMNS = ("segment", "cluster_quality_score")
CUSTOMER_COLUMNS = ("customer_id", *FEATURES, *SCORE_COLUMNS, "cluster", *LABEL_COLUMNS)
SEGMENTED_COLUMNS = (
    "customer_id",
    *FEATURES,
    *SCORE_COLUMNS,
    "cluster",
    *SCALED_COLUMNS,
    *LABEL_COLUMNS,
)

PREVIEW_ROWS = 10


def segment_customers(
    features: DataFrame,
    centres: Centres,
    scaler: Scaler | None = None,
    rules: LabelRules = DEFAULT_RULES,
) -> DataFrame:
    """Add scores, z-scores, the nearest cluster and a business label to every customer.

    Quartiles, scaling statistics and labels are computed eagerly. The returned DataFrame only adds
    columns to the feature table, so it is cheap to re-evaluate.
    """
    scaled = (scaler or fit_scaler(features)).transform(score_features(features))
    return label_customers(assign_clusters(scaled, centres), rules=rules).select(
        *SEGMENTED_COLUMNS
    )


def segment_each_date(
    features: DataFrame, centres: Centres, rules: LabelRules = DEFAULT_RULES
) -> DataFrame:
    """``segment_customers`` afresh for each ``as_of`` date that has at least two customers."""
    by = ["as_of"]
    scored = score_features(features, by).filter("rfm_score IS NOT NULL")
    clustered = assign_clusters(scale_by_group(scored, by, fitted_on=features), centres)
    return label_customers(clustered, by, rules).select("as_of", *SEGMENTED_COLUMNS)


def preview_customers(segmented: DataFrame) -> DataFrame:
    """Return the customers with the lowest ids as a quick sanity check of a run."""
    return segmented.orderBy("customer_id").limit(PREVIEW_ROWS)
