"""Streaming updates of cluster centres with exponential time decay.

Each centre is the weighted mean of its customers. A customer contributes one point, whose weight
resets to 1 when a purchase arrives and then halves with every half-life of stream time. Each
micro-batch removes its buyers' previous points from their clusters and assigns the updated points
to the nearest centre. Weight decay and recency growth are the same for all other customers, so
they are applied to the cluster aggregates without reading those customers.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.streaming import DataStreamWriter

from buyerscope.functions.times import MICROS_PER_DAY, micros_between, wall_clock
from buyerscope.operators.bounded import collect_small, create_local_table
from buyerscope.operators.centres import Centres, assign_clusters
from buyerscope.operators.cleaning import valid_transactions
from buyerscope.operators.features import feature_columns, merged_totals, order_totals
from buyerscope.operators.scaling import SCALED_COLUMNS, Scaler
from buyerscope.sources.stored import StoredTable
from buyerscope.streaming.batches import cached

HALF_LIFE = timedelta(days=180)

_DAY = timedelta(days=1)
# Weights below this threshold are floating-point noise and should not move a centre.
_MIN_WEIGHT = 1e-9
_CENTRE_HISTORY_SCHEMA = (
    "batch_no long, as_of timestamp_ntz, cluster_no long, recency_z double, frequency_z double,"
    " monetary_z double, customers long, weight double, shift double"
)


@dataclass(frozen=True)
class _ClusterState:
    """Cluster centres, customer counts and decayed weights at a point in time."""

    centres: Centres
    customers: np.ndarray
    weights: np.ndarray
    as_of: datetime


def build_centre_update_job(
    purchases: DataFrame,
    initial_centres: Centres,
    scaler: Scaler,
    customer_table: StoredTable,
    history_table: StoredTable,
    half_life: timedelta = HALF_LIFE,
) -> DataStreamWriter:
    """Build a job that upserts customer totals and clusters and appends centres to a history table.

    Stream time is the latest ``received_at`` seen so far, and recency is in fractional days. The
    scaler is never refitted, so centres are comparable across batches.
    """
    if scaler.logarithmic:
        raise ValueError(
            "On a logarithmic scale, customers do not all age by the same amount."
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The customer table is written last, so a batch committed there is fully processed.
        if customer_table.holds(batch_id):
            return
        seen_at = F.max("received_at").alias("seen_at")
        with cached(
            batch_df.groupBy("customer_id").agg(*order_totals(), seen_at)
        ) as buyers:
            if latest := buyers.agg(F.max("seen_at")).first()[0]:
                state = _load_previous_state(
                    history_table, batch_id, initial_centres, latest
                )
                update_clusters(buyers, state, max(latest, state.as_of), batch_id)
            else:
                append_history([], batch_id)

    def update_clusters(
        buyers: DataFrame, state: _ClusterState, now: datetime, batch_id: int
    ) -> None:
        buyers = buyers.withColumn("cluster", lit(None).cast("long"))
        with cached(
            customer_table.read(only=buyers)
            if customer_table.exists()
            else buyers.limit(0)
        ) as existing:
            totals = (
                existing.unionByName(buyers)
                .groupBy("customer_id")
                .agg(*merged_totals())
            )
            totals = totals.withColumn("seen_at", wall_clock(now))
            updated = assign_clusters(_points(totals, now, scaler), state.centres)
            deltas = _compute_cluster_deltas(
                _points(existing, now, scaler), updated, state.centres, now, half_life
            )
            append_history(
                _update_centres(state, deltas, now, scaler, half_life), batch_id
            )
            customer_table.upsert(
                updated.select(*buyers.columns), batch_id, ["customer_id"]
            )

    def append_history(centres: list[tuple], batch_id: int) -> None:
        df = create_local_table(
            history_table.spark,
            [(batch_id, *row) for row in centres],
            _CENTRE_HISTORY_SCHEMA,
        )
        history_table.append(df.coalesce(1), batch_id)

    return valid_transactions(purchases).writeStream.foreachBatch(process_batch)


def _load_previous_state(
    history_table: StoredTable, batch_id: int, initial_centres: Centres, now: datetime
) -> _ClusterState:
    num_clusters, rows = len(initial_centres.numbers), []
    if history_table.exists():
        history = history_table.read().filter(col("batch_no") < batch_id)
        rows = history.orderBy(desc("batch_no"), "cluster_no").take(num_clusters)
    if not rows:
        return _ClusterState(
            initial_centres, np.zeros(num_clusters), np.zeros(num_clusters), now
        )
    customer_counts, weights = np.array([(row.customers, row.weight) for row in rows]).T
    return _ClusterState(
        Centres.from_rows(rows), customer_counts, weights, rows[0].as_of
    )


def _points(totals: DataFrame, now: datetime, scaler: Scaler) -> DataFrame:
    *_, monetary = feature_columns(now)
    recency = micros_between(col("last_order_ts"), wall_clock(now)) / MICROS_PER_DAY
    return scaler.transform(totals.select("*", recency.alias("recency"), monetary))


def _compute_cluster_deltas(
    old_points: DataFrame,
    new_points: DataFrame,
    centres: Centres,
    now: datetime,
    half_life: timedelta,
) -> np.ndarray:
    """Return each cluster's net change in customer count, weight and weighted coordinate sums."""
    signed_points = old_points.withColumn("sign", lit(-1)).unionByName(
        new_points.withColumn("sign", lit(1))
    )
    days_since_seen = micros_between(col("seen_at"), wall_clock(now)) / MICROS_PER_DAY
    weight = col("sign") * F.pow(0.5, days_since_seen / (half_life / _DAY))
    agg_exprs = (
        F.sum("sign"),
        F.sum(weight),
        *(F.sum(weight * col(name)) for name in SCALED_COLUMNS),
    )
    rows = collect_small(signed_points.groupBy("cluster").agg(*agg_exprs), "clusters")
    deltas = {cluster_id: values for cluster_id, *values in rows}
    return np.array(
        [
            deltas.get(cluster_id, [0] * len(agg_exprs))
            for cluster_id in centres.numbers
        ],
        float,
    )


def _update_centres(
    state: _ClusterState,
    deltas: np.ndarray,
    now: datetime,
    scaler: Scaler,
    half_life: timedelta,
) -> list[tuple]:
    elapsed = now - state.as_of
    decayed_weights = state.weights * 0.5 ** (elapsed / half_life)
    aged_points = state.centres.points + [elapsed / _DAY / scaler.deviations[0], 0, 0]
    customer_counts = state.customers + deltas[:, 0]
    weights = np.where(customer_counts > 0, decayed_weights + deltas[:, 1], 0)
    points = state.centres.points.copy()
    has_weight = weights > _MIN_WEIGHT
    points[has_weight] = (decayed_weights[:, None] * aged_points + deltas[:, 2:])[
        has_weight
    ] / weights[has_weight, None]
    shifts = np.linalg.norm(points - state.centres.points, axis=1)
    clusters = zip(
        state.centres.numbers, points, customer_counts, weights, shifts, strict=True
    )
    return [
        (now, cluster_id, *point, int(count), weight, shift)
        for cluster_id, point, count, weight, shift in clusters
    ]
