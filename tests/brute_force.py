"""Single-machine reference implementations of the numerical operators, to verify the Spark jobs."""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from buyerscope.operators.centres import COORDINATES
from buyerscope.operators.features import FEATURES
from buyerscope.plans.retailer_sql import WEB_ORDERS, features, scored
from tests.tables import sql_to_pandas


@dataclass
class KMeansFit:
    centres: np.ndarray
    clusters: np.ndarray
    squared_distances: np.ndarray
    iterations: int

    @property
    def inertia(self) -> float:
        return float(self.squared_distances.sum())

    def sizes(self) -> np.ndarray:
        return np.bincount(self.clusters, minlength=len(self.centres))


def load_web_customers(data_dir: str, cutoff_date: str | None = None) -> pd.DataFrame:
    """Load scored web shop customers, sorted by ID, optionally as of a cutoff date."""
    as_of = f"TIMESTAMP '{cutoff_date or '2026-01-01'}'"
    condition = f"order_ts < {as_of}" if cutoff_date else "true"
    sql = f"""WITH {WEB_ORDERS},
        features AS (
            SELECT customer_id, {features(as_of)} FROM web_orders WHERE {condition} GROUP BY 1),
        {scored("features")} SELECT * FROM scored"""
    return sql_to_pandas(sql, data_dir)


def personas(data_dir: str) -> np.ndarray:
    centres_df = pd.read_parquet(f"{data_dir}/persona_centres.parquet").sort_values(
        "cluster_no"
    )
    return centres_df[list(COORDINATES)].to_numpy()


def to_feature_matrix(customers: pd.DataFrame) -> np.ndarray:
    return customers[list(FEATURES)].to_numpy(float)


def z_scores(values: np.ndarray, fit_values: np.ndarray | None = None) -> np.ndarray:
    reference = values if fit_values is None else fit_values
    return (values - reference.mean(0)) / np.where(
        np.ptp(reference, axis=0) > 0, reference.std(0), 1
    )


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centres) ** 2).sum(2)


def lloyd(
    points: np.ndarray, centres: np.ndarray, max_iterations: int = 300
) -> KMeansFit:
    iterations, shift = 0, np.inf
    while shift > 1e-4 and iterations < max_iterations:
        assignments = distances(points, centres).argmin(1)
        new_centres = centres.copy()
        for cluster in np.unique(assignments):
            new_centres[cluster] = points[assignments == cluster].mean(0)
        iterations = iterations + 1
        shift = ((new_centres - centres) ** 2).sum()
        centres = new_centres
    squared_distances = distances(points, centres)
    return KMeansFit(
        centres, squared_distances.argmin(1), squared_distances.min(1), iterations
    )


def find_lowest_inertia(points: np.ndarray, k: int, restarts: int = 20) -> float:
    """Return the lowest inertia across restarts with standard k-means++ initialization."""
    rng, inertias = np.random.default_rng(7), []
    for _ in range(restarts):
        centres = points[[rng.integers(len(points))]]
        while len(centres) < k:
            weights = distances(points, centres).min(1)
            centres = np.vstack(
                [centres, points[rng.choice(len(points), p=weights / weights.sum())]]
            )
        inertias.append(lloyd(points, centres).inertia)
    return min(inertias)


def fit_from_stored_starts(
    data_dir: str, points: np.ndarray, k: int
) -> list[KMeansFit]:
    initial_centres = pd.read_parquet(f"{data_dir}/start_centres.parquet").sort_values(
        "cluster_no"
    )
    restarts = initial_centres[initial_centres["k"] == k].groupby("restart_no")
    return [
        lloyd(points, centres[list(COORDINATES)].to_numpy()) for _, centres in restarts
    ]


def find_best_fit_index(fits: list[KMeansFit]) -> int:
    min_inertia = min(fit.inertia for fit in fits)
    return next(
        i for i, fit in enumerate(fits) if fit.inertia <= min_inertia * (1 + 1e-9)
    )


def compute_principal_axes(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    _, singular_values, axes = np.linalg.svd(points, full_matrices=False)
    axes *= np.sign(axes[np.arange(3), np.abs(axes).argmax(1)])[:, None]
    return axes[:2], (singular_values**2 / (singular_values**2).sum())[:2]


def labels(customers: pd.DataFrame) -> dict[int, tuple[str, float]]:
    """Return the segment label and quality score for each cluster of scored customers."""
    means = customers.groupby("cluster")[
        ["r_score", "f_score", "m_score", "rfm_score"]
    ].mean()
    quality = {
        c: np.round(0.4 * r + 0.3 * f + 0.3 * m, 2)
        for c, r, f, m, _ in means.itertuples()
    }
    result = {}
    for cluster, r, f, m, total in means.itertuples():
        if cluster == min(quality, key=quality.get):
            segment = "Lost Customers"
        elif cluster == max(quality, key=quality.get):
            segment = "Champions"
        elif r <= 2.75 and (f >= 2.5 or m >= 2.5 or total >= 7):
            segment = "At-Risk"
        else:
            segment = "Loyal Customers"
        result[cluster] = (segment, quality[cluster])
    return result


def assert_valid_segmentation(customers: pd.DataFrame, points: np.ndarray) -> None:
    """Assert that the clusters are a good K-Means fit and their labels match the reference."""
    clusters = customers["cluster"].to_numpy()
    k = clusters.max() + 1
    assert set(clusters) == set(range(k))
    squared_distances = distances(
        points, np.array([points[clusters == c].mean(0) for c in range(k)])
    )
    assert (squared_distances.argmin(1) == clusters).mean() >= 0.98
    assert squared_distances[
        np.arange(len(points)), clusters
    ].sum() <= 1.02 * find_lowest_inertia(points, k)
    expected = labels(customers)
    for row in customers.itertuples():
        assert (row.segment, row.cluster_quality_score) == expected[row.cluster]
