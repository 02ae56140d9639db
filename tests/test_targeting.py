"""Product recommendations and filter rules for segments."""

import numpy as np
import pandas as pd
import pytest

from buyerscope.operators.bounded import create_local_table
from buyerscope.operators.features import FEATURES
from buyerscope.operators.filter_rules import fit_filter_rules
from buyerscope.operators.recommendations import recommend_products
from buyerscope.plans.segments import segment_filter_rules
from buyerscope.plans.segments_sql import SEGMENTS_FROM_CENTRES
from tests.tables import FEATURE_SCHEMA, collect_sorted_rows, sql_to_pandas


def count_correct_gini_predictions(
    features: np.ndarray, labels: np.ndarray, max_depth: int
) -> int:
    """Count the rows a Gini decision tree classifies correctly. ``labels`` is one-hot encoded."""

    def score_split(split):
        return sum(
            (labels[mask].sum(0) ** 2).sum() / mask.sum() for mask in (split, ~split)
        )

    splits = [
        column <= threshold
        for column in features.T
        for threshold in np.unique(column)[:-1]
    ]
    if not max_depth or not splits:
        return labels.sum(0).max()
    best_split = max(splits, key=score_split)
    return sum(
        count_correct_gini_predictions(features[mask], labels[mask], max_depth - 1)
        for mask in (best_split, ~best_split)
    )


def test_recommendations_exclude_purchased_products_and_stay_within_segment(spark):
    segment_rows = [(1, "x"), (2, "x"), (3, "x"), (4, "y")]
    purchase_rows = [(1, product_id) for product_id in (30, 10, 20, 20)] + [
        (2, 30),
        (2, 40),
        (3, None),
        (4, 50),
    ]
    recommendations_df = recommend_products(
        create_local_table(spark, segment_rows, "customer_id long, segment string"),
        create_local_table(spark, purchase_rows, "customer_id long, product_id long"),
        count=2,
    )
    assert collect_sorted_rows(recommendations_df) == [
        (1, 1, "x", 40, 1),
        (2, 1, "x", 10, 1),
        (2, 2, "x", 20, 1),
        (3, 1, "x", 30, 2),
        (3, 2, "x", 10, 1),
    ]


def test_rules_stop_splitting_at_pure_or_inseparable_nodes(spark):
    rows = [("A", 1, 1, 5.0, "z"), ("B", 2, 1, 5.0, "z")]
    rows += [("C", 9, 1, 5.0, "y"), ("D", 9, 1, 5.0, "x")]
    customers_df = create_local_table(spark, rows, f"{FEATURE_SCHEMA}, segment string")
    assert collect_sorted_rows(fit_filter_rules(customers_df)) == [
        (1, None, 2.0, None, None, None, None, "z", 2, 2),
        (2, 2.0, None, None, None, None, None, "x", 2, 1),
    ]
    assert fit_filter_rules(customers_df.limit(0)).isEmpty()


@pytest.mark.parametrize("tables", ["tiny", "odd"])
def test_rules_cover_each_customer_once_and_match_reference_tree_accuracy(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    customers_pdf = sql_to_pandas(SEGMENTS_FROM_CENTRES, data_dir)
    rules_df = segment_filter_rules(spark, data_dir)
    features = customers_pdf[list(FEATURES)].to_numpy(float)
    coverage_counts = 0
    correct_count = 0
    for rule in rules_df.collect():
        lower_bounds, upper_bounds = np.array(rule[1:7], float).reshape(-1, 2).T
        in_bounds = ~((features <= lower_bounds) | (features > upper_bounds)).any(
            axis=1
        )
        rule_segments = customers_pdf["segment"][in_bounds]
        assert rule[7:] == (
            rule_segments.mode()[0],
            len(rule_segments),
            rule_segments.value_counts().max(),
        )
        coverage_counts = coverage_counts + in_bounds
        correct_count = correct_count + rule.matching
    assert (coverage_counts == 1).all() and rules_df.count() <= 16
    labels = pd.get_dummies(customers_pdf["segment"]).to_numpy(int)
    assert correct_count >= count_correct_gini_predictions(
        features, labels, 4
    ) - 0.01 * len(customers_pdf)
