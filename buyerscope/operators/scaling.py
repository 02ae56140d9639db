"""Standardize the three features to z-scores so that they have equal weight in clustering."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
    when,
)

from buyerscope.operators.bounded import join_group_aggregates
from buyerscope.operators.features import FEATURES

SCALED_COLUMNS = tuple(f"{name}_scaled" for name in FEATURES)


@dataclass(frozen=True)
class Scaler:
    """Fitted means and population standard deviations; a constant feature uses a deviation of 1.

    With ``logarithmic``, a feature x is first replaced by ln(1 + max(x, 0)), which keeps one
    outlier account from compressing the differences among all others.
    """

    means: tuple[float, ...]
    deviations: tuple[float, ...]
    customers: int
    logarithmic: bool = False

    @classmethod
    def from_record(cls, record: dict) -> "Scaler":
        return cls(
            **record | {name: tuple(record[name]) for name in ("means", "deviations")}
        )

    def transform(self, features: DataFrame) -> DataFrame:
        """Add the ``<feature>_scaled`` columns."""
        values = _feature_values(self.logarithmic)
        column_specs = zip(
            SCALED_COLUMNS, values, self.means, self.deviations, strict=True
        )
        return features.withColumns(
            {
                name: (value - mean) / stddev
                for name, value, mean, stddev in column_specs
            }
        )


def fit_scaler(features: DataFrame, logarithmic: bool = False) -> Scaler:
    """Fit a scaler on the features of all customers in one pass."""
    row = features.agg(
        count("*").alias("customers"), *_moment_aggregates(logarithmic)
    ).first()
    if not row.customers:
        raise ValueError("There are no customers to scale.")
    if not all(
        value is not None and math.isfinite(value)
        for value in row.means + row.deviations
    ):
        raise ValueError("The features are null or too large to be scaled.")
    return Scaler(tuple(row.means), tuple(row.deviations), row.customers, logarithmic)


def scale_by_group(
    features: DataFrame,
    by: Sequence[str],
    fitted_on: DataFrame | None = None,
    logarithmic: bool = False,
) -> DataFrame:
    """Add z-scores per group, using statistics from ``fitted_on`` (default: ``features``)."""
    fit_data = features if fitted_on is None else fitted_on
    moments = fit_data.groupBy(*by).agg(*_moment_aggregates(logarithmic))
    z_scores = {
        name: (value - col("means")[i]) / col("deviations")[i]
        for i, (name, value) in enumerate(
            zip(SCALED_COLUMNS, _feature_values(logarithmic), strict=True)
        )
    }
    return (
        join_group_aggregates(features, moments, by)
        .withColumns(z_scores)
        .drop("means", "deviations")
    )


def _feature_values(logarithmic: bool) -> list[Column]:
    values = [col(name) for name in FEATURES]
    return (
        [log1p(greatest(value, lit(0))) for value in values] if logarithmic else values
    )


def _moment_aggregates(logarithmic: bool) -> list[Column]:
    # Comparing min and max detects a constant feature even when its mean has rounding error.
    means, stddevs = [], []
    for value in _feature_values(logarithmic):
        has_variance = F.min(value) < F.max(value)
        means.append(when(has_variance, avg(value)).otherwise(F.min(value)))
        stddevs.append(when(has_variance, stddev_pop(value)).otherwise(1.0))
    return [array(*means).alias("means"), array(*stddevs).alias("deviations")]
