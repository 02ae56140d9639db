"""Tests for features, quartile scores and z-scores on datasets small enough to check by hand."""

from datetime import date

import pandas as pd
import pytest
from pytest import approx

from buyerscope.operators.bounded import create_local_table
from buyerscope.operators.features import build_features, build_features_by_period
from buyerscope.operators.scaling import SCALED_COLUMNS, fit_scaler
from buyerscope.operators.scoring import SCORE_COLUMNS, score_features
from tests.six_customers import SIX_CUSTOMERS, SIX_SCORED
from tests.tables import FEATURE_SCHEMA, TYPED_SCHEMA, orders, collect_sorted_rows


def test_tied_values_can_get_different_scores(spark):
    features_df = build_features(orders(spark, *SIX_CUSTOMERS), "2026-01-01")
    assert collect_sorted_rows(score_features(features_df)) == SIX_SCORED


def test_features_round_spend_after_summing_and_include_orders_after_analysis_date(
    spark,
):
    sub_cent_orders_df = orders(
        spark, ("A", "2026-01-01 06:00", 0.004), ("A", "2025-01-01", 0.004)
    )
    assert collect_sorted_rows(build_features(sub_cent_orders_df, "2026-01-01")) == [
        ("A", -1, 2, 0.01)
    ]


def test_quartile_scores_match_pandas_qcut_across_group_sizes(spark):
    sizes = range(1, 60)
    rows = [
        (size, customer_id, 0, 0, 0.0) for size in sizes for customer_id in range(size)
    ]
    features_df = create_local_table(
        spark, rows, f"size int, {FEATURE_SCHEMA.replace('string', 'long')}"
    )
    actual = collect_sorted_rows(
        score_features(features_df, ["size"]), "size", "customer_id", *SCORE_COLUMNS
    )
    expected = [(1, 0, None, None, None, None)] + [
        (size, customer_id, 4 - quartile, quartile + 1, quartile + 1, quartile + 6)
        for size in sizes[1:]
        for customer_id, quartile in enumerate(pd.qcut(range(size), 4, labels=False))
    ]
    assert actual == expected


def test_periods_include_start_and_exclude_end(spark):
    orders_df = orders(
        spark,
        ("A", "2025-01-01", 1.0),
        ("A", "2025-01-31 23:59:59", 2.0),
        ("A", "2025-02-01", 4.0),
    )
    january, february, march = (date(2025, month, 1) for month in (1, 2, 3))
    periods = [
        (date(2024, 1, 1), january),
        (january, february),
        (date(2025, 1, 2), march),
    ]
    assert collect_sorted_rows(build_features_by_period(orders_df, periods)) == [
        (february, "A", 0, 2, 3.0),
        (march, "A", 28, 2, 6.0),
    ]


def test_build_features_rejects_empty_input(spark):
    with pytest.raises(ValueError, match="no valid transaction"):
        build_features(orders(spark), "2026-01-01")


def test_build_features_rejects_null_features(spark):
    with pytest.raises(ValueError, match="null features"):
        build_features(
            create_local_table(spark, [("A", None, 1.0)], TYPED_SCHEMA), "2026-01-01"
        )


def test_scoring_requires_at_least_two_customers(spark):
    with pytest.raises(ValueError, match="two customers"):
        score_features(create_local_table(spark, [("A", 1, 1, 1.0)], FEATURE_SCHEMA))


def test_z_scores_use_population_stddev_and_handle_constant_features(spark):
    features_df = create_local_table(
        spark, [(str(n), n, 7, 0.1) for n in (1, 2, 3)], FEATURE_SCHEMA
    )
    scaler = fit_scaler(features_df)
    assert (scaler.means, scaler.deviations[1:], scaler.customers) == (
        (2, 7, 0.1),
        (1, 1),
        3,
    )
    assert collect_sorted_rows(scaler.transform(features_df), *SCALED_COLUMNS) == [
        (approx(z, abs=1e-6), 0, 0) for z in (-1.224745, 0, 1.224745)
    ]


@pytest.mark.parametrize("rows", [[], [("A", 1, 1, 1.0), ("B", 1, 1, float("inf"))]])
def test_fit_scaler_rejects_empty_input_and_infinite_values(spark, rows):
    with pytest.raises(ValueError):
        fit_scaler(create_local_table(spark, rows, FEATURE_SCHEMA))
