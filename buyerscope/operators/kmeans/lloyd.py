"""Lloyd's algorithm as a loop of Spark aggregations. Only per-cluster totals are collected."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import atan, col, lit, shiftrightunsigned, xxhash64
from pyspark.sql.types import DoubleType, LongType, StructType

from buyerscope.operators.centres import Centres
from buyerscope.operators.kmeans.blocks import move_centres
from buyerscope.operators.kmeans.cells import PACKED, pack_block, unpack_blocks
from buyerscope.operators.scaling import SCALED_COLUMNS, Scaler

# A packed block takes about 12 MB.
POINTS_PER_BLOCK = 2**18
# One block per Arrow batch transfers to Python about twice as fast as Spark's default batch size.
BYTES_PER_BATCH = 2**20
MAX_POINTS_PER_TASK = 2_000_000
# Target number of points or point-to-centre distances per task, until all cores are in use.
POINTS_WORTH_A_TASK = 20_000
DISTANCES_WORTH_A_TASK = 4_000_000
# Above this many values across all tasks, aggregate partial totals in Spark before collecting.
MAX_COLLECTED_NUMBERS = 1_000_000
# Runs with inertias within this relative tolerance are treated as reaching the same optimum.
SAME_INERTIA = 1e-9

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TOTALS_PER_CLUSTER = len(SCALED_COLUMNS) + 2
_PARTIAL_TOTALS = StructType().add("slot", LongType()).add("total", DoubleType())


@dataclass(frozen=True)
class Convergence:
    """Stopping criteria. A run converges when its total squared centre shift <= ``tolerance``."""

    tolerance: float = 1e-4
    max_iterations: int = 300

    def __post_init__(self) -> None:
        if self.tolerance < 0 or self.max_iterations < 1:
            raise ValueError(
                "The tolerance cannot be negative, and one iteration is the minimum."
            )


DEFAULT_CONVERGENCE = Convergence()


@dataclass(frozen=True)
class Points:
    """K-Means input: ``rows`` of group, z-scores, weight and identity, with an approximate count.

    Inside the ``packed`` context, ``blocks`` holds the same points as binary blocks for each pass.
    """

    rows: DataFrame
    count: int
    blocks: DataFrame | None = None

    @classmethod
    def of(
        cls,
        scaled: DataFrame,
        count: int,
        group: Column | int = 0,
        weight: Column | int = 1,
    ) -> "Points":
        """Build points from z-scored features. Groups are zero-indexed and clustered separately."""
        group = lit(group).cast("int").alias("group")
        weight = lit(weight).cast("double").alias("weight")
        # Keep 53 bits of the ID hash, the most a double can represent exactly.
        id_hash = shiftrightunsigned(xxhash64("customer_id"), 11).cast("double")
        return cls(
            scaled.select(group, *SCALED_COLUMNS, weight, id_hash.alias("identity")),
            count,
        )

    @classmethod
    def of_customers(cls, features: DataFrame, scaler: Scaler) -> "Points":
        """Build one point per customer from the features that ``scaler`` was fitted on."""
        return cls.of(scaler.transform(features), scaler.customers)

    @contextmanager
    def packed(self, centres_per_point: float) -> Iterator["Points"]:
        """Yield the points with ``blocks`` cached for repeated passes. Lost blocks are recomputed.

        Already packed points are reused, so seeding and fitting share one shuffle.
        """
        if self.blocks is not None:
            yield self
            return
        blocks = _pack_points(self.rows, task_count(self, centres_per_point))
        conf = self.rows.sparkSession.conf
        original_batch_bytes = conf.get(_BATCH_SETTING)
        try:
            conf.set(_BATCH_SETTING, BYTES_PER_BATCH)
            yield replace(
                self, blocks=blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
            )
        finally:
            conf.set(_BATCH_SETTING, original_batch_bytes)
            blocks.unpersist()


@dataclass(frozen=True, eq=False)
class Run:
    """The state of one K-Means run over one group's points.

    A run is ``settled`` once it converges or reaches the iteration limit. It is ``finished`` after
    one more pass computes the per-cluster ``sizes`` (summed weights) and ``inertias``.
    """

    centres: Centres
    restart: int = 0
    group: int = 0
    iterations: int = 0
    settled: bool = False
    sizes: Sequence[float] = ()
    inertias: Sequence[float] = ()

    @property
    def k(self) -> int:
        return len(self.centres.numbers)

    @property
    def finished(self) -> bool:
        return bool(self.sizes)

    @property
    def inertia(self) -> float:
        return math.fsum(self.inertias)

    @classmethod
    def from_record(cls, record: dict) -> "Run":
        return cls(**record | {"centres": Centres.from_record(record["centres"])})

    def to_record(self) -> dict:
        return vars(self) | {"centres": self.centres.to_record()}


def run_lloyd(
    points: Points,
    runs: Iterable[Run],
    convergence: Convergence = DEFAULT_CONVERGENCE,
    on_pass: Callable[[list[Run]], None] | None = None,
) -> list[Run]:
    """Iterate each run until it finishes, calling ``on_pass`` with all runs after every pass."""
    runs = list(runs)
    if all(run.finished for run in runs):
        return runs
    num_groups = len({run.group for run in runs})

    def centres_per_point(selected_runs: Sequence[Run]) -> float:
        return sum(run.k for run in selected_runs) / num_groups

    with points.packed(centres_per_point(runs)) as packed:
        while pending := [index for index, run in enumerate(runs) if not run.finished]:
            active = [runs[index] for index in pending]
            totals = _compute_cluster_totals(
                packed.blocks, active, task_count(points, centres_per_point(active))
            )
            for index, run_totals in zip(pending, totals, strict=True):
                runs[index] = _advance_run(runs[index], run_totals, convergence)
            if on_pass:
                on_pass(list(runs))
    return runs


def select_best_run(runs: Iterable[Run]) -> Run:
    """Return the finished run with the lowest inertia, breaking ties by lowest restart number."""
    runs = sorted(runs, key=lambda run: run.restart)
    threshold = min(run.inertia for run in runs) * (1 + SAME_INERTIA)
    return next(run for run in runs if run.inertia <= threshold)


def _advance_run(run: Run, totals: np.ndarray, convergence: Convergence) -> Run:
    if run.settled:
        return replace(
            run, sizes=totals[:, -2].tolist(), inertias=totals[:, -1].tolist()
        )
    new_coordinates, shift = move_centres(run.centres.points, totals)
    iterations = run.iterations + 1
    should_stop = (
        shift <= convergence.tolerance or iterations >= convergence.max_iterations
    )
    centres = Centres(run.centres.numbers, new_coordinates)
    return replace(run, centres=centres, iterations=iterations, settled=should_stop)


def task_count(points: Points, centres_per_point: float) -> int:
    """Choose the number of tasks for a pass from its workload and the available cores."""
    num_distances = points.count * centres_per_point
    cores = points.rows.sparkSession.sparkContext.defaultParallelism
    target_tasks = max(
        points.count / POINTS_WORTH_A_TASK, num_distances / DISTANCES_WORTH_A_TASK
    )
    return math.ceil(
        max(min(target_tasks, cores), points.count / MAX_POINTS_PER_TASK, 1)
    )


def _pack_points(df: DataFrame, num_partitions: int) -> DataFrame:
    """Pack points into binary blocks to avoid converting rows to arrays on every pass.

    Each block holds nearby points from one group, which keeps its cells small. Including identity
    in the range partitioning key lets duplicate points be split across partitions.
    """
    block_size = POINTS_PER_BLOCK

    def split_by_group(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            groups = batch["group"].to_numpy()
            values = np.array([column.to_numpy() for column in batch.columns[1:]])
            for group in np.unique(groups).tolist():
                yield group, values.compress(groups == group, axis=1)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, chunks in groupby(split_by_group(batches), itemgetter(0)):
            buffer, count = [], 0
            for _, chunk in chunks:
                buffer.append(chunk)
                count += chunk.shape[1]
                while count > block_size:
                    full_block, remainder = np.hsplit(np.hstack(buffer), [block_size])
                    buffer, count = [remainder], count - block_size
                    yield pack_block(group, full_block)
            yield pack_block(group, np.hstack(buffer))

    partitioned = df.repartitionByRange(
        num_partitions, "group", *SCALED_COLUMNS, "identity"
    )
    # Encode the group and first coordinate as one key, which sorts faster than two columns.
    sort_key = col("group") + atan(SCALED_COLUMNS[0]) / 4
    return partitioned.sortWithinPartitions(sort_key).mapInArrow(pack_partition, PACKED)


def _compute_cluster_totals(
    blocks: DataFrame, runs: Sequence[Run], num_tasks: int
) -> list[np.ndarray]:
    """Compute the per-cluster totals for every run in a single pass over the points."""
    end_offsets = np.cumsum([run.k for run in runs])
    shape = (end_offsets[-1], _TOTALS_PER_CLUSTER)
    centres = np.vstack([run.centres.points for run in runs])
    slices_by_group = defaultdict(dict)
    for run, end in zip(runs, end_offsets.tolist(), strict=True):
        slices_by_group[run.group].setdefault(run.settled, []).append(
            slice(end - run.k, end)
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for group, block in unpack_blocks(batches):
            for settled, slices in slices_by_group[group].items():
                sums[np.r_[*slices]] += block.run_totals(
                    [centres[s] for s in slices], settled
                )
        yield pa.record_batch({"slot": np.arange(sums.size), "total": sums.ravel()})

    active_blocks = blocks.filter(
        f"`group` IN ({', '.join(map(str, slices_by_group))})"
    ).drop("identities")
    partial_totals = active_blocks.coalesce(num_tasks).mapInArrow(
        aggregate_partition, _PARTIAL_TOTALS
    )
    if num_tasks * math.prod(shape) > MAX_COLLECTED_NUMBERS:
        partial_totals = partial_totals.groupBy("slot").agg(
            F.sum("total").alias("total")
        )
    table = partial_totals.toArrow()
    sums = np.bincount(
        table["slot"].to_numpy(), table["total"].to_numpy(), math.prod(shape)
    )
    return np.split(sums.astype(float).reshape(shape), end_offsets[:-1])
