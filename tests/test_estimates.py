"""Tests that approximate jobs meet their error bounds and models beat a constant baseline."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when
from pytest import approx

from buyerscope.operators.features import FEATURES, filter_orders_before
from buyerscope.operators.prediction import predict_repeat_purchase, predict_spend
from buyerscope.operators.scoring import SCORE_COLUMN_BY_FEATURE
from buyerscope.plans import scores, timeline
from buyerscope.plans.intake_sql import CLEAN_TRANSACTIONS
from buyerscope.plans.retailer import WEB_SHOP_TABLE, Retailer
from buyerscope.plans.retailer_sql import TILL_ORDERS, WEB_ORDERS, exact_sum, features
from buyerscope.plans.scores_sql import RFM_FEATURES
from tests.tables import (
    assert_same_rows,
    orders,
    collect_sorted_rows,
    spark_to_pandas,
    sql_to_pandas,
)

LEARN_AT = date(2025, 7, 1)
PREDICT_AT = date(2025, 10, 1)


def outcomes(data_dir: str, source: str, cutoff: date) -> pd.DataFrame:
    sql = f"""WITH {TILL_ORDERS}, {WEB_ORDERS}
        SELECT *, (
            SELECT {exact_sum("amount")} FROM {source} AS later
            WHERE later.customer_id = known.customer_id
                AND order_ts >= DATE '{cutoff}' AND order_ts < DATE '{cutoff}' + 90) AS spend
        FROM (SELECT customer_id, {features(f"DATE '{cutoff}'")} FROM {source}
            WHERE order_ts < DATE '{cutoff}' GROUP BY 1) AS known"""
    return sql_to_pandas(sql, data_dir)


def error_ratio(predicted: pd.Series, actual: pd.Series, baseline: float) -> float:
    return ((predicted - actual) ** 2).mean() / ((baseline - actual) ** 2).mean()


def test_approximate_score_boundaries_are_close_to_quartiles(spark, small):
    scored = spark_to_pandas(scores.approx_rfm_scores(spark, small))
    pd.testing.assert_frame_equal(
        scored.iloc[:, :4], sql_to_pandas(RFM_FEATURES, small)
    )
    assert (
        scored[list(SCORE_COLUMN_BY_FEATURE.values())].sum(axis=1)
        == scored["rfm_score"]
    ).all()
    for feature, score_column in SCORE_COLUMN_BY_FEATURE.items():
        bucket = (
            5 - scored[score_column] if feature == "recency" else scored[score_column]
        )
        for quartile in (1, 2, 3):
            boundary = scored[feature][bucket <= quartile].max()
            assert ((scored[feature] <= boundary) == (bucket <= quartile)).all()
            low, high = scored[feature].quantile(
                [quartile / 4 - 0.003, quartile / 4 + 0.003]
            )
            assert low <= boundary <= high


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_approximate_quantiles_are_within_rank_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    accounts = pd.read_parquet(f"{data_dir}/shoppers.parquet")
    customers = sql_to_pandas(RFM_FEATURES, data_dir).merge(accounts, "left")
    customers = customers.fillna({"market": "unknown"})
    rows = scores.approx_feature_quantiles(spark, data_dir).collect()
    assert len(rows) == customers["market"].nunique() * 3 * 6
    for row in rows:
        values = customers[customers["market"] == row.market][row.feature]
        rank = len(values) * row.pct / 100
        tolerance = 0.002 * len(values) + 1
        assert row.customers == len(values)
        assert row.quantile_value in set(values)
        assert (values < row.quantile_value).sum() + 1 <= rank + tolerance
        assert (values <= row.quantile_value).sum() >= rank - tolerance


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_active_customer_counts_are_within_tolerance_in_every_window(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    sql = f"SELECT customer_id, order_ts::DATE AS day FROM ({CLEAN_TRANSACTIONS})"
    valid_orders = sql_to_pandas(sql, data_dir)
    day_ordinals = np.array([day.toordinal() for day in valid_orders["day"]])
    customer_codes = pd.factorize(valid_orders["customer_id"])[0]
    rows = scores.approx_active_customers(spark, data_dir).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 731 * 3
    for row in rows:
        age_days = row.activity_date.toordinal() - day_ordinals
        codes_in_window = customer_codes[(age_days >= 0) & (age_days < row.window_days)]
        assert row.order_count == len(codes_in_window)
        assert row.active_customers == approx(len(np.unique(codes_in_window)), rel=0.03)


def test_repeat_purchase_model_beats_base_rate(spark, small):
    predicted = spark_to_pandas(timeline.repeat_purchase_model(spark, small))
    training, actual = (
        outcomes(small, "till_orders", cutoff) for cutoff in (LEARN_AT, PREDICT_AT)
    )
    pd.testing.assert_frame_equal(predicted.iloc[:, :4], actual.iloc[:, :4])
    assert list(predicted["bought"]) == list(actual["spend"] > 0)
    assert predicted["probability"].between(0, 1).all()
    base_rate = (training["spend"] > 0).mean()
    assert (
        error_ratio(
            predicted["probability"], predicted["bought"].astype(float), base_rate
        )
        < 0.7
    )


def test_spend_model_beats_mean_baseline(spark, small):
    predicted = spark_to_pandas(timeline.future_spend_model(spark, small))
    training, actual = (
        outcomes(small, "web_orders", cutoff) for cutoff in (LEARN_AT, PREDICT_AT)
    )
    pd.testing.assert_frame_equal(predicted.iloc[:, :4], actual.iloc[:, :4])
    assert list(predicted["actual_spend"]) == approx(list(actual["spend"]))
    assert predicted["predicted_spend"].between(0, 1e9).all()
    assert (
        error_ratio(
            predicted["predicted_spend"], actual["spend"], training["spend"].mean()
        )
        < 0.75
    )


def test_spend_model_is_robust_to_outlier_account(spark, small):
    skewed_id = when(col("purchase_id") % 3 == 0, "huge").otherwise(col("customer_id"))
    skewed_df = (
        Retailer(spark, small)
        .orders(WEB_SHOP_TABLE)
        .withColumn("customer_id", skewed_id)
    )
    result = spark_to_pandas(predict_spend(skewed_df, LEARN_AT, PREDICT_AT)).set_index(
        "customer_id"
    )
    outlier = result.loc["huge"]
    others = result.drop("huge")
    assert outlier["predicted_spend"] == approx(outlier["actual_spend"], rel=0.5)
    actual = others["actual_spend"]
    assert error_ratio(others["predicted_spend"], actual, actual.mean()) < 0.8


@pytest.mark.parametrize("predict", [predict_repeat_purchase, predict_spend])
def test_future_orders_do_not_leak_into_predictions(spark, odd, predict):
    all_orders_df = Retailer(spark, odd).orders(WEB_SHOP_TABLE)
    results = [
        predict(orders_df, LEARN_AT, PREDICT_AT)
        .drop("bought", "actual_spend")
        .collect()
        for orders_df in (
            all_orders_df,
            filter_orders_before(all_orders_df, PREDICT_AT),
        )
    ]
    assert_same_rows(*results)


@pytest.mark.parametrize("predict", [predict_repeat_purchase, predict_spend])
def test_predictions_from_very_few_customers(spark, predict):
    initial_orders = [("A", "2025-01-01", 10.0), ("B", "2025-06-01", 30.0)]
    no_repeat_df = predict(orders(spark, *initial_orders), LEARN_AT, PREDICT_AT)
    assert [row[1 + len(FEATURES)] for row in collect_sorted_rows(no_repeat_df)] == [
        0,
        0,
    ]
    one_repeat_df = predict(
        orders(spark, *initial_orders, ("B", "2025-08-30", 30.0)), LEARN_AT, PREDICT_AT
    )
    prediction_a, prediction_b = (
        row[1 + len(FEATURES)] for row in collect_sorted_rows(one_repeat_df)
    )
    assert 0 <= prediction_a < prediction_b < 1000


def test_label_window_ending_after_prediction_date_raises(spark):
    with pytest.raises(ValueError, match="must be complete"):
        predict_spend(orders(spark), date(2025, 9, 1), PREDICT_AT)
