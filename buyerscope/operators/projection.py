"""Project z-scores onto the first two principal components for the segment chart."""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, covar_pop, floor, least, lit

from buyerscope.functions.draws import uniform
from buyerscope.operators.bounded import join_group_aggregates, create_local_table
from buyerscope.operators.features import FEATURES
from buyerscope.operators.labels import exact_mean
from buyerscope.operators.ordered import top_n_per_group
from buyerscope.operators.scaling import SCALED_COLUMNS

AXES = ("pc1", "pc2")


@dataclass(frozen=True)
class PrincipalComponents:
    """Unit covariance eigenvectors (largest loading positive) and explained variance ratios."""

    loadings: list[list[float]]
    shares: list[float | None]

    def transform(self, scaled: DataFrame) -> DataFrame:
        """Add ``pc1`` and ``pc2``."""
        return scaled.withColumns(
            {
                axis: sum(
                    col(name) * value
                    for name, value in zip(SCALED_COLUMNS, loading, strict=True)
                )
                for axis, loading in zip(AXES, self.loadings, strict=True)
            }
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per component with its loadings and ``explained_share``."""
        components = enumerate(zip(self.loadings, self.shares, strict=True), start=1)
        loadings_ddl = ", ".join(f"{name}_loading double" for name in FEATURES)
        return create_local_table(
            spark,
            [(number, *loading, share) for number, (loading, share) in components],
            f"component long, {loadings_ddl}, explained_share double",
        )


def fit_components(scaled: DataFrame) -> PrincipalComponents:
    """Compute the z-score covariance matrix in one pass and eigendecompose it on the driver."""
    pairs = combinations_with_replacement(SCALED_COLUMNS, 2)
    upper_triangle = scaled.agg(*(covar_pop(*pair) for pair in pairs)).first()
    if None in tuple(upper_triangle):
        raise ValueError("There are no customers to project.")
    covariance = np.zeros((len(SCALED_COLUMNS), len(SCALED_COLUMNS)))
    covariance[np.triu_indices(len(SCALED_COLUMNS))] = tuple(upper_triangle)
    variances, vectors = np.linalg.eigh(covariance, UPLO="U")
    variances, vectors = variances[::-1].clip(min=0), vectors.T[::-1][: len(AXES)]
    total = float(variances.sum())
    return PrincipalComponents(
        loadings=[
            (vector * np.sign(max(vector, key=abs))).tolist() for vector in vectors
        ],
        shares=[
            float(variance) / total if total else None
            for variance in variances[: len(AXES)]
        ],
    )


def chart_points(segmented: DataFrame) -> DataFrame:
    """Return each customer's chart coordinates, segment (for colour) and spend (for size)."""
    projected = fit_components(segmented).transform(segmented)
    return projected.select("customer_id", "segment", "monetary", *AXES)


def density_grid(points: DataFrame, cell_size: float) -> DataFrame:
    """Bin chart points by square grid cell and segment, so that millions can be plotted."""
    cell_x, cell_y = (floor(col(axis) / cell_size) for axis in AXES)
    return points.groupBy(
        cell_x.alias("cell_x"), cell_y.alias("cell_y"), "segment"
    ).agg(count("*").alias("customers"), exact_mean("monetary").alias("avg_monetary"))


def sample_per_segment(points: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample up to ``size`` customers per segment, with the inverse sampling rate as ``weight``.

    A customer's random key depends only on the seed and the id, so the sample is deterministic.
    """
    random_key = uniform(seed, "chart sample", "customer_id")
    weight = count("*") / least(count("*"), lit(size))
    sample = top_n_per_group(
        points, [random_key, "customer_id"], ["segment"], size
    ).drop("place")
    return join_group_aggregates(
        sample, points.groupBy("segment").agg(weight.alias("weight")), ["segment"]
    )
