"""Repeat-purchase and spend models, trained on the outcomes after an earlier cutoff date.

Both are generalized linear models. MLlib fits them in a handful of passes, and the coefficients are
applied as a plain column expression.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exp,
    inline,
    least,
    lit,
    log,
    log1p,
    struct,
    when,
)

from buyerscope.functions.money import exact_sum
from buyerscope.functions.times import days, wall_clock, whole_days_between
from buyerscope.operators.features import FEATURES, feature_columns, order_totals
from buyerscope.sources.scratch import materialize

HORIZON_DAYS = 90
# Smoothing term added to customer age, so one order yesterday does not imply an order a day.
SETTLING_DAYS = 30
RIDGE = 1e-3
COEFFICIENT_TOLERANCE = 1e-3


def predict_repeat_purchase(
    transactions: DataFrame,
    learn_at: date,
    predict_at: date,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return each customer's purchase ``probability`` within the horizon and the actual outcome."""
    train, test = _build_features_and_outcomes(
        transactions, learn_at, predict_at, horizon_days
    )
    probability = _purchase_probability(train).alias("probability")
    return test.select("customer_id", *FEATURES, probability, "bought")


def predict_spend(
    transactions: DataFrame,
    learn_at: date,
    predict_at: date,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return each customer's ``predicted_spend`` and ``actual_spend`` within the horizon.

    The prediction is the purchase probability times the expected spend given a purchase. The latter
    is modelled as a multiple of the customer's own daily spend, so it generalizes to accounts of
    any size and to the longer histories at a later date.
    """
    train, test = _build_features_and_outcomes(
        transactions, learn_at, predict_at, horizon_days
    )
    frequency = col("frequency")
    monetary = col("monetary")
    predictors = [*_cadence_features(), 1 / frequency, log1p(monetary / frequency)]
    log_daily_spend = log((monetary + 1) / (col("age") + SETTLING_DAYS))
    buyers = train.filter("bought")
    buyer_spend = _fit_glm(
        buyers, col("actual_spend"), predictors, "poisson", log_daily_spend
    )
    spend = (_purchase_probability(train) * buyer_spend).alias("predicted_spend")
    return test.select("customer_id", *FEATURES, spend, "actual_spend")


def _build_features_and_outcomes(
    transactions: DataFrame, learn_at: date, predict_at: date, horizon_days: int
) -> tuple[DataFrame, DataFrame]:
    """Compute customer features before and outcomes after both cutoff dates in a single scan."""
    if horizon_days < 1 or learn_at + timedelta(horizon_days) > predict_at:
        raise ValueError(
            "The outcomes to learn from must be complete by the date to predict at."
        )
    ts = col("order_ts")
    cutoffs = (learn_at, predict_at)
    snapshots = []
    for cutoff in map(wall_clock, cutoffs):
        amount = when(
            (ts >= cutoff) & (ts < cutoff + days(horizon_days)), col("amount")
        )
        outcome = (count(amount) > 0).alias("bought"), exact_sum(amount).alias(
            "actual_spend"
        )
        snapshots.append(
            struct(cutoff.alias("cut"), *order_totals(ts < cutoff), *outcome)
        )
    age = whole_days_between(col("first_order_ts"), col("cut")).alias("age")
    customers = (
        transactions.groupBy("customer_id")
        .agg(array(*snapshots).alias("views"))
        .select("customer_id", inline("views"))
        .filter("frequency > 0")
        .select(
            "cut",
            "customer_id",
            *feature_columns(col("cut")),
            age,
            "bought",
            "actual_spend"
        )
    )
    customers = materialize(customers, "outcomes")
    train, test = (
        customers.filter(col("cut") == wall_clock(cutoff)) for cutoff in cutoffs
    )
    if train.isEmpty():
        raise ValueError("No customer had ordered by the date to learn at.")
    return train, test


def _cadence_features() -> list[Column]:
    """Build predictors from recency, customer age and the orders expected since the last one."""
    recency, age = col("recency"), col("age")
    missed_orders = recency * (col("frequency") / (age + SETTLING_DAYS))
    inactive_years = least(recency / 365, lit(2))
    return [log1p(recency), inactive_years, log1p(age), log1p(missed_orders)]


def _purchase_probability(train: DataFrame) -> Column:
    predictors = [*_cadence_features(), log("frequency"), log1p("monetary")]
    return _fit_glm(train, col("bought").cast("double"), predictors, "binomial")


def _fit_glm(
    train: DataFrame,
    label: Column,
    predictors: Sequence[Column],
    family: str,
    offset: Column | float = 0.0,
) -> Column:
    """Fit a GLM and return its predicted mean as an expression, or the label if it is constant."""
    min_label, max_label = train.agg(F.min(label), F.max(label)).first()
    if min_label == max_label:
        return lit(min_label or 0.0)
    examples = train.select(
        label.alias("label"),
        lit(offset).alias("offset"),
        array_to_vector(array(*predictors)).alias("features"),
    )
    model = GeneralizedLinearRegression(
        family=family, offsetCol="offset", regParam=RIDGE, tol=COEFFICIENT_TOLERANCE
    ).fit(examples)
    terms = zip(predictors, model.coefficients.toArray().tolist(), strict=True)
    linear = (
        sum(predictor * weight for predictor, weight in terms)
        + model.intercept
        + offset
    )
    return 1 / (1 + exp(-linear)) if family == "binomial" else exp(linear)
