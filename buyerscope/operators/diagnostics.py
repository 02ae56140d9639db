"""Quality and stability diagnostics for clusters and their segment labels."""

import json
import math
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    expr,
    least,
    lit,
    posexplode,
    sqrt,
    stddev_pop,
    var_pop,
    when,
)

from buyerscope.functions.constants import decode
from buyerscope.operators.bounded import (
    join_group_aggregates,
    collect_small,
    compute_once,
    create_local_table,
)
from buyerscope.operators.centres import Centres, assign_clusters, nearest_centre_index
from buyerscope.operators.kmeans.lloyd import Run, select_best_run
from buyerscope.operators.labels import (
    AT_RISK,
    CHAMPIONS,
    DEFAULT_RULES,
    LOST,
    LabelRules,
    label_clusters,
    label_rated_clusters,
    quality_score,
)
from buyerscope.operators.scaling import SCALED_COLUMNS

OUTLIER_DEVIATIONS = 3
# Tolerance so that floating-point error does not flag outliers in a cluster of identical points.
OUTLIER_MARGIN = 1e-9


def compute_silhouettes(scaled: DataFrame, centres: Centres) -> DataFrame:
    """Compute each cluster's mean squared Euclidean silhouette and its count of negative scores.

    The mean squared distance from a point to all members of a cluster is its squared distance to
    their mean plus their variance. This takes two passes and avoids pairwise comparisons.
    """
    clustered = assign_clusters(scaled, centres)
    cluster_stats = clustered.groupBy("cluster").agg(
        F.count("*"),
        array(*map(avg, SCALED_COLUMNS)),
        sum(map(var_pop, SCALED_COLUMNS)),
    )
    null_double = lit(None).cast("double")
    intra_distances = [null_double]
    inter_distances = [null_double, null_double]
    for cluster, size, mean, variance in collect_small(cluster_stats, "clusters"):
        is_member = col("cluster") == cluster
        mean_sq_distance = _squared_distance(mean) + variance
        inter_distances.append(when(~is_member, mean_sq_distance))
        if size > 1:
            intra_distances.append(
                when(is_member, mean_sq_distance * (size / (size - 1)))
            )
    silhouette = expr("coalesce(try_divide(other - own, greatest(own, other)), 0D)")
    return (
        clustered.withColumns(
            {"own": coalesce(*intra_distances), "other": least(*inter_distances)}
        )
        .groupBy("cluster")
        .agg(
            F.count("*").alias("customers"),
            avg(silhouette).alias("avg_silhouette"),
            count_if(silhouette < 0).alias("misfits"),
        )
    )


def find_outliers(
    clustered: DataFrame, num_stddevs: float = OUTLIER_DEVIATIONS
) -> DataFrame:
    """Return customers whose ``distance`` from their cluster's mean exceeds its ``threshold``.

    The threshold is the members' mean distance plus ``num_stddevs`` standard deviations.
    """
    means = clustered.groupBy("cluster").agg(
        array(*map(avg, SCALED_COLUMNS)).alias("_mean")
    )
    distance = sqrt(
        _squared_distance([col("_mean")[axis] for axis in range(len(SCALED_COLUMNS))])
    )
    distances_df = (
        join_group_aggregates(clustered, means, ["cluster"])
        .withColumn("distance", distance)
        .drop("_mean")
    )
    threshold = avg("distance") + num_stddevs * stddev_pop("distance")
    thresholds = distances_df.groupBy("cluster").agg(threshold.alias("threshold"))
    excess = col("distance") - col("threshold")
    return join_group_aggregates(distances_df, thresholds, ["cluster"]).filter(
        excess > OUTLIER_MARGIN
    )


def compare_restarts(scaled: DataFrame, runs: Sequence[Run]) -> DataFrame:
    """Return one row per finished run, with its adjusted Rand index against the best run."""
    schema = (
        "restart_no long, rounds long, inertia double, clusters_used long, is_best boolean,"
        " adjusted_rand double"
    )
    if not runs:
        return create_local_table(scaled.sparkSession, [], schema)
    best_run = select_best_run(runs)
    centres_json = json.dumps([run.centres.points.tolist() for run in runs])
    exploded_runs = posexplode(decode(centres_json, "array<array<array<double>>>"))
    pair_counts = (
        assign_clusters(scaled, best_run.centres)
        .select("*", exploded_runs.alias("run", "centres"))
        .groupBy(
            "run",
            "cluster",
            nearest_centre_index("centres", max(run.k for run in runs)),
        )
        .count()
    )
    contingency_tables = defaultdict(dict)
    for index, best_cluster, run_cluster, count in collect_small(
        pair_counts, "pairs of clusters"
    ):
        contingency_tables[index][best_cluster, run_cluster] = count
    rows = [
        (
            run.restart,
            run.iterations,
            run.inertia,
            sum(size > 0 for size in run.sizes),
            run is best_run,
            adjusted_rand(contingency_tables[index]),
        )
        for index, run in enumerate(runs)
    ]
    return create_local_table(scaled.sparkSession, rows, schema)


def adjusted_rand(contingency: Mapping[tuple[int, int], int]) -> float:
    """Compute the adjusted Rand index (Hubert and Arabie, 1985) from a contingency table."""
    left_sizes, right_sizes = Counter(), Counter()
    for (left_cluster, right_cluster), count in contingency.items():
        left_sizes[left_cluster] += count
        right_sizes[right_cluster] += count
    shared_pairs, left_pairs, right_pairs = (
        sum(math.comb(count, 2) for count in counts.values())
        for counts in (contingency, left_sizes, right_sizes)
    )
    if shared_pairs == left_pairs == right_pairs:
        return 1.0
    total_pairs = math.comb(left_sizes.total(), 2)
    chance_term = left_pairs * right_pairs
    return (
        2
        * (shared_pairs * total_pairs - chance_term)
        / ((left_pairs + right_pairs) * total_pairs - 2 * chance_term)
    )


def weight_sensitivity(
    profile: DataFrame, rules: LabelRules = DEFAULT_RULES
) -> DataFrame:
    """Compare labels with the baseline for all quality weights that sum to 1 in steps of 0.1."""
    weight_columns = ["r_tenths", "f_tenths", "m_tenths"]
    weight_grid = [(r, f, 10 - r - f) for r in range(11) for f in range(11 - r)]
    structs = ", ".join(f"struct({r}L, {f}L, {m}L)" for r, f, m in weight_grid)
    exploded_weights = expr(f"inline(array({structs}))")
    baseline = label_clusters(profile, rules=rules).withColumnRenamed(
        "segment", "usual_segment"
    )
    scored = baseline.select("*", exploded_weights.alias(*weight_columns)).withColumn(
        "quality_score", quality_score([col(name) / 10 for name in weight_columns])
    )
    segment = col("segment")
    cluster = col("cluster")
    customers = col("customers")
    outcomes = (
        label_rated_clusters(compute_once(scored), weight_columns, rules)
        .groupBy(*weight_columns)
        .agg(
            F.max(when(segment == CHAMPIONS, cluster)).alias("champion_cluster"),
            F.max(when(segment == LOST, cluster)).alias("lost_cluster"),
            F.sum(when(segment == AT_RISK, customers)).alias("at_risk_customers"),
            F.sum(when(segment != col("usual_segment"), customers)).alias(
                "moved_customers"
            ),
        )
    )
    grid_df = create_local_table(
        profile.sparkSession,
        weight_grid,
        ", ".join(f"{name} long" for name in weight_columns),
    )
    return join_group_aggregates(grid_df, outcomes, weight_columns).fillna(
        0, ["at_risk_customers", "moved_customers"]
    )


def _squared_distance(point: Sequence[float | Column]) -> Column:
    diffs = [
        col(name) - value for name, value in zip(SCALED_COLUMNS, point, strict=True)
    ]
    return sum(diff * diff for diff in diffs)
