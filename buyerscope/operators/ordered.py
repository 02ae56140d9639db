"""Exact ranks and running totals for groups of any size.

A window function processes each group in a single task, which fails for a global window or for a
skewed account with a third of all orders. Here the rows, ordered by group and sort key, are
range-partitioned into *slices* of about equal size using sampled bounds. Windows run per group and
slice. Only groups that span a bound, at most two per slice, need aggregates from their preceding
slices; that small table is broadcast. Sampling affects task balance but never the result.

The input is read several times, so it should be a stored or materialized table. Sort keys are
ascending and should be nearly unique within a group: rows with equal keys cannot be split.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    get,
    greatest,
    isnull,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType

from buyerscope.functions.constants import decode, encode
from buyerscope.functions.evaluation import pushdown_barrier

ROWS_PER_SLICE = 250_000
MIN_SLICES = 2**5
MAX_SLICES = 2**15
# Slices are hashed to tasks, so each task needs several for the load to even out.
SLICES_PER_TASK = 2
SAMPLE_ROWS_PER_SLICE = 16
TOP_SHARDS = 32

SortKeys = Sequence[str | Column]


def with_rank(
    df: DataFrame, order_by: SortKeys, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``rank``, the 1-based row number within each group."""
    slices = _RangeSlices(df, order_by, partition_by)
    offset = F.sum("_rows").over(_preceding_pieces_window()).alias("_carried")
    piece_offsets = slices.totals(F.count("*").alias("_rows")).select("_piece", offset)
    rank = coalesce("_carried", lit(0)) + row_number().over(slices.window)
    return slices.join(piece_offsets).select(*df.columns, rank.alias("rank"))


def with_preceding(
    df: DataFrame,
    order_by: SortKeys,
    partition_by: Sequence[str],
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add named sums and maxima over the preceding rows in each group, null if there are none.

    Over the union of two tables this is an as-of join, and the maximum of the sort key is ``lag``.
    """
    agg_specs = [(name, F.sum, value) for name, value in (sums or {}).items()]
    agg_specs += [(name, F.max, value) for name, value in (maxima or {}).items()]
    slices = _RangeSlices(df, order_by, partition_by)
    preceding_window = slices.window.rowsBetween(Window.unboundedPreceding, -1)
    piece_aggs, prefix_aggs, results = [], [], []
    for name, agg_fn, value in agg_specs:
        piece_aggs.append(agg_fn(value).alias(name))
        prefix_aggs.append(
            agg_fn(name).over(_preceding_pieces_window()).alias(f"_{name}")
        )
        local = agg_fn(value).over(preceding_window)
        prefix = col(f"_{name}")
        combined = greatest(local, prefix) if agg_fn is F.max else local + prefix
        results.append(coalesce(combined, local, prefix).alias(name))
    joined = slices.join(slices.totals(*piece_aggs).select("_piece", *prefix_aggs))
    return joined.select(*df.columns, *results)


def top_n_per_group(
    df: DataFrame, order_by: SortKeys, partition_by: Sequence[str], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, ranked as ``place``, in a single scan.

    Groups are salted into hash shards, so only each shard's top rows reach the final ranking task.
    """
    shard = pmod(xxhash64(*order_by), lit(TOP_SHARDS))
    for partition_keys in ([*partition_by, shard], partition_by):
        rank = row_number().over(Window.partitionBy(*partition_keys).orderBy(*order_by))
        df = df.withColumn("place", rank).filter(col("place") <= count)
    return df.withColumn("place", col("place").cast("long"))


class _RangeSlices:
    """A DataFrame range-partitioned into slices, with helpers to aggregate across them.

    A *piece* is the part of a slice in the same group as its lower bound (id ``2 * slice``) or else
    its upper bound (id ``2 * slice + 1``). All other rows have a null piece id.
    """

    def __init__(
        self, df: DataFrame, order_by: SortKeys, partition_by: Sequence[str]
    ) -> None:
        self.window = Window.partitionBy(*partition_by, "_slice").orderBy(*order_by)
        keys = [
            col(key) if isinstance(key, str) else key
            for key in (*partition_by, *order_by)
        ]
        fields = [f"key{i}" for i in range(len(keys))]
        aliased_keys = [key.alias(name) for key, name in zip(keys, fields, strict=True)]
        keyed = df.withColumn("_key", struct(*aliased_keys))
        self._group_fields = fields[: len(partition_by)]
        self._key_type = keyed.schema["_key"].dataType
        self._cuts = _sample_range_bounds(keyed, self._key_type)
        sliced = self._with_piece(self._with_slice(keyed))
        self._rows = sliced.select(
            *df.columns, pushdown_barrier(col("_slice"), col("_piece"))
        )

    def totals(self, *aggregates: Column) -> DataFrame:
        """Aggregate per ``_piece`` and add a ``_group`` key shared by all pieces of a group."""
        bound = self._pick(self._cuts, expr("shiftright(_piece - 1, 1)"))
        # The first field is constant. It keeps the struct non-empty if there are no group columns.
        group_key = struct(
            isnull("_piece"), *(bound[name] for name in self._group_fields)
        )
        pieces = self._rows.filter("_piece IS NOT NULL").groupBy("_piece")
        return pieces.agg(*aggregates).withColumn("_group", group_key)

    def join(self, totals: DataFrame) -> DataFrame:
        """Left join all rows to the broadcast ``totals``, which has at most two rows per slice."""
        return self._rows.join(broadcast(totals), "_piece", "left")

    def _with_slice(self, keyed: DataFrame) -> DataFrame:
        """Assign ``_slice`` by a binary search over the range bounds, run in generated code."""
        # Without the generator, Spark evaluates these steps at planning time for in-memory tables.
        df = keyed.select("*", pushdown_barrier(lit(0).alias("_slice")))
        stride = len(self._cuts) + 1
        while stride > 1:
            midpoints = self._cuts[stride // 2 - 1 :: stride]
            df = df.withColumn("_cut", self._pick(midpoints, col("_slice")))
            df = df.withColumn("_slice", expr("2 * _slice + int(_key > _cut)"))
            stride //= 2
        return df

    def _with_piece(self, sliced: DataFrame) -> DataFrame:
        bound_indices = {"_below": expr("_slice - 1"), "_above": col("_slice")}
        in_lower, in_upper = (
            " AND ".join(
                f"_key.{name} <=> {side}.{name}" for name in self._group_fields
            )
            or "true"
            for side in bound_indices
        )
        piece = expr(
            f"2 * _slice + CASE WHEN {in_lower} THEN 0 WHEN {in_upper} THEN 1 END"
        )
        bounds = {
            side: self._pick(self._cuts, index) for side, index in bound_indices.items()
        }
        return sliced.withColumns(bounds).withColumn("_piece", piece)

    def _pick(self, bounds: Sequence[str], index: Column) -> Column:
        return get(decode(f"[{','.join(bounds)}]", ArrayType(self._key_type)), index)


def _sample_range_bounds(keyed: DataFrame, key_type: DataType) -> list[str]:
    """Sample ``2**k - 1`` encoded keys, in ascending order, that split the rows evenly."""
    row_count = max(keyed.count(), 1)
    num_tasks = int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slices_for_balance = min(
        num_tasks * SLICES_PER_TASK, row_count / SAMPLE_ROWS_PER_SLICE
    )
    target_slices = min(
        max(row_count / ROWS_PER_SLICE, slices_for_balance, MIN_SLICES), MAX_SLICES
    )
    num_slices = 2 ** math.ceil(math.log2(target_slices))
    sample_size = num_slices * SAMPLE_ROWS_PER_SLICE
    encoded_key = encode(col("_key"))
    sample = (
        keyed.sample(min(sample_size / row_count, 1.0), seed=0)
        .select(encoded_key.alias("text"), decode(encoded_key, key_type).alias("key"))
        .orderBy("key")
        .limit(2 * sample_size)
        .select("text")
    )
    sampled_keys = [row.text for row in sample.collect()] or ["{}"]
    return [
        sampled_keys[i * len(sampled_keys) // num_slices] for i in range(1, num_slices)
    ]


def _preceding_pieces_window() -> WindowSpec:
    return (
        Window.partitionBy("_group")
        .orderBy("_piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
