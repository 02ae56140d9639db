"""Independent K-Means clustering for each group of customers, such as a market.

Groups of any size are distributed across executors and processed in the same passes.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit

from buyerscope.operators.bounded import (
    join_group_aggregates,
    collect_small,
    create_local_table,
)
from buyerscope.operators.centres import Centres, nearest_centre_index
from buyerscope.operators.kmeans.lloyd import (
    DEFAULT_CONVERGENCE,
    Convergence,
    Points,
    Run,
    run_lloyd,
)
from buyerscope.operators.scaling import scale_by_group


def cluster_by_group(
    features: DataFrame,
    by: str,
    initial_centres: Centres,
    convergence: Convergence = DEFAULT_CONVERGENCE,
) -> DataFrame:
    """Standardize and cluster each group independently, from the same initial centres.

    Adds the z-scores, ``cluster`` and ``rounds`` (the iteration count for the customer's group).
    """
    spark = features.sparkSession
    key_ddl = f"`{by}` {features.schema[by].dataType.simpleString()}"
    group_sizes = dict(collect_small(features.groupBy(by).count(), "groups"))
    scaled = scale_by_group(features, [by])
    group_ids = create_local_table(
        spark, enumerate(group_sizes), f"group_no int, {key_ddl}"
    )
    points = Points.of(
        join_group_aggregates(scaled, group_ids, [by]),
        sum(group_sizes.values()),
        col("group_no"),
    )
    runs = run_lloyd(
        points,
        [Run(initial_centres, group=group_id) for group_id in range(len(group_sizes))],
        convergence,
    )
    rows = [
        (group_key, run.centres.points.tolist(), run.iterations)
        for group_key, run in zip(group_sizes, runs, strict=True)
    ]
    models = create_local_table(
        spark, rows, f"{key_ddl}, centres array<array<double>>, rounds long"
    )
    nearest_idx = nearest_centre_index("centres", len(initial_centres.numbers))
    cluster_ids = lit(list(initial_centres.numbers)).cast("array<long>")
    joined = join_group_aggregates(scaled, models, [by])
    return joined.withColumn("cluster", get(cluster_ids, nearest_idx.cast("int"))).drop(
        "centres"
    )
