"""Tests for the K-Means operators, cluster diagnostics and PCA projection on synthetic points."""

import json
from datetime import date
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit
from pytest import approx
from buyerscope.operators.bounded import create_local_table
from buyerscope.operators.centres import Centres, find_two_nearest_centres
from buyerscope.operators.diagnostics import (
    adjusted_rand,
    find_outliers,
    compute_silhouettes,
)
from buyerscope.operators.kmeans import cells, lloyd
from buyerscope.operators.kmeans.grouped import cluster_by_group
from buyerscope.operators.kmeans.lloyd import Convergence, Points, Run
from buyerscope.operators.projection import fit_components
from tests import brute_force
from tests.tables import (
    FEATURE_SCHEMA,
    Z_SCORE_SCHEMA,
    assert_same_rows,
    collect_sorted_rows,
    spark_to_pandas,
)

CORNERS = np.vstack([np.zeros(3), 100 * np.eye(3)])
CLUSTERED_POINTS = np.array(
    [corner + offset for corner in CORNERS for offset in [*np.eye(3), *-np.eye(3)]]
)
LOGNORMAL_POINTS = brute_force.z_scores(
    np.random.default_rng(5).lognormal(size=(1500, 3))
)


def scaled(spark, values):
    rows = [(str(index), *map(float, point)) for index, point in enumerate(values)]
    return create_local_table(spark, rows, f"customer_id string, {Z_SCORE_SCHEMA}")


def points(spark, values) -> Points:
    return Points.of(scaled(spark, values), len(values))


def generate_points(distribution: str, count: int) -> np.ndarray:
    rng = np.random.default_rng(3)
    coordinates = {
        "skewed": rng.lognormal(size=(3, count)),
        "full of ties": rng.integers(-3, 4, (3, count)),
        "all equal": np.ones((3, count)),
    }
    return np.vstack(
        [coordinates[distribution], rng.integers(1, 4, count) / 2, np.arange(count)]
    )


def test_distance_computations_per_pass_grow_sublinearly(monkeypatch):
    def compute_evaluated_fraction(count: int) -> float:
        recorded_inputs = []
        original_distances = cells._distances
        ((_, block),) = cells.unpack_blocks(
            [cells.pack_block(0, generate_points("skewed", count))]
        )
        with monkeypatch.context() as patch:
            patch.setattr(
                cells,
                "_distances",
                lambda *args: recorded_inputs.append(args[0])
                or original_distances(*args),
            )
            block.run_totals([1 + CORNERS / 20], False)
        return sum(coordinates[0].size for coordinates in recorded_inputs) / count

    assert (
        compute_evaluated_fraction(2**18) < compute_evaluated_fraction(2**14) / 2 < 0.15
    )


def test_groups_packed_into_cells_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lloyd, "POINTS_PER_BLOCK", 5000)
    values = generate_points("skewed", 24_000)[:3].T
    grouped_points = Points.of(
        scaled(spark, values), len(values), expr("int(customer_id) % 2")
    )
    initial_runs = [
        Run(Centres.numbered(values[: 2 + 3 * group]), group=group) for group in (0, 1)
    ]
    for run in lloyd.run_lloyd(grouped_points, initial_runs, Convergence(1e-4, 12)):
        expected = brute_force.lloyd(
            values[run.group :: 2], values[: run.k], max_iterations=12
        )
        assert run.centres.points == approx(expected.centres)
        assert (run.iterations, run.sizes) == (
            expected.iterations,
            list(expected.sizes()),
        )
        assert run.inertia == approx(expected.inertia)


def test_packing_restores_session_config_on_error(spark):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session.conf.set(config_key, "32m")
    with pytest.raises(KeyError), points(session, CLUSTERED_POINTS).packed(4):
        raise KeyError
    assert session.conf.get(config_key) == "32m"


def test_inertia_never_increases_and_run_resumes_after_serialization(spark):
    history = []
    initial_run = Run(Centres.numbered(LOGNORMAL_POINTS[:4]))
    (finished,) = lloyd.run_lloyd(
        points(spark, LOGNORMAL_POINTS), [initial_run], on_pass=history.extend
    )
    inertias = [
        brute_force.distances(LOGNORMAL_POINTS, run.centres.points).min(1).sum()
        for run in history
    ]
    assert all(current <= previous for previous, current in pairwise(inertias))
    restored = Run.from_record(json.loads(json.dumps(history[-3].to_record())))
    (resumed,) = lloyd.run_lloyd(points(spark, LOGNORMAL_POINTS), [restored])
    assert resumed.to_record() == finished.to_record()


def test_cache_eviction_does_not_change_result(spark):
    initial_run = Run(Centres.numbered(LOGNORMAL_POINTS[:3]))
    convergence = Convergence(max_iterations=3)
    (run,) = lloyd.run_lloyd(
        points(spark, LOGNORMAL_POINTS),
        [initial_run],
        convergence,
        on_pass=lambda _: spark.catalog.clearCache(),
    )
    assert run.centres.points == approx(
        brute_force.lloyd(LOGNORMAL_POINTS, LOGNORMAL_POINTS[:3], 3).centres
    )


def test_single_centre_gives_null_second_nearest_and_zero_silhouette(spark):
    df = scaled(spark, [[3, 4, 0], [0, 0, 0]])
    centre = Centres.numbered([[0, 0, 0]])
    assert collect_sorted_rows(find_two_nearest_centres(df, centre))[0] == (
        "0",
        0,
        5.0,
        None,
        None,
    )
    assert collect_sorted_rows(compute_silhouettes(df, centre)) == [(0, 2, 0.0, 0)]


def test_large_and_small_groups_match_brute_force(spark):
    shops = ["big", "big", None, None, "small"]
    rows = [
        (shops[n % 5] if n else "alone", str(n), int(x * 50), int(y * 9), z)
        for n, (x, y, z) in enumerate(LOGNORMAL_POINTS[:300].tolist())
    ]
    features_df = create_local_table(spark, rows, f"shop string, {FEATURE_SCHEMA}")
    initial_centres = Centres((2, 5, 9), LOGNORMAL_POINTS[:3])
    clustered = spark_to_pandas(cluster_by_group(features_df, "shop", initial_centres))
    assert set(clustered["cluster"]) == {2, 5, 9}
    for _, members in clustered.groupby("shop", dropna=False):
        expected = brute_force.lloyd(
            brute_force.z_scores(brute_force.to_feature_matrix(members)),
            LOGNORMAL_POINTS[:3],
        )
        assert list(members["cluster"]) == [
            initial_centres.numbers[index] for index in expected.clusters
        ]
        assert set(members["rounds"]) == {expected.iterations}


def test_outliers_must_strictly_exceed_three_standard_deviations(spark):
    def collect_outliers(num_at_origin: int) -> list[tuple]:
        members_df = scaled(
            spark, [[num_at_origin + 1, 0, 0]] + [[0, 0, 0]] * num_at_origin
        )
        outliers_df = find_outliers(members_df.withColumn("cluster", lit(0)))
        return collect_sorted_rows(outliers_df, "customer_id", "distance", "threshold")

    assert collect_outliers(num_at_origin=9) == []
    assert collect_outliers(num_at_origin=16) == [
        ("0", approx(16), approx((32 + 3 * 60) / 17))
    ]


def test_adjusted_rand_is_invariant_to_label_permutation():
    assert adjusted_rand({(0, 1): 4, (1, 0): 6}) == adjusted_rand({(0, 0): 9}) == 1
    assert adjusted_rand({(0, 0): 1, (0, 1): 1, (1, 0): 1, (1, 1): 1}) == -0.5


def test_principal_components_align_with_highest_variance_axes(spark):
    axis_points = np.vstack([np.diag([3, 2, 1]), -np.diag([3, 2, 1])])
    df = scaled(spark, axis_points)
    projected_df = fit_components(df).transform(df).select("pc1", "pc2")
    assert_same_rows(projected_df.collect(), axis_points[:, :2].astype(float).tolist())


def test_explained_variance_ratio_is_none_for_identical_customers(spark):
    assert fit_components(scaled(spark, np.zeros((3, 3)))).shares == [None, None]
