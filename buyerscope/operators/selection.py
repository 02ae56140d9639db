"""Exact quartiles, deciles and medians for groups of any size, without a full sort.

A log-scale histogram, which does not shuffle the input rows, locates the bin containing each target
rank. Only rows in those bins are ranked. Equal values share a bin, so bins can be heavily skewed;
a bin that is too large for one task is split across several.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, exists, explode, expr, floor, lit

from buyerscope.operators.bounded import join_group_aggregates, compute_once
from buyerscope.operators.ordered import with_preceding
from buyerscope.sources.scratch import materialize

# Bins are 0.4% wide. The largest double is about e^710, which bounds the number of bins per group.
BINS_PER_UNIT = 256
MAX_ROWS_PER_TASK = 500_000


def compute_order_statistics(
    df: DataFrame,
    value_col: str,
    tie_break: Sequence[str],
    partition_by: Sequence[str],
    ranks: Callable[[Column], Sequence[Column]],
) -> DataFrame:
    """Return each group's rows at the given ranks, ascending by ``value_col`` and ``tie_break``.

    ``ranks`` maps a group's size to the target ranks. The result has one row per group and target
    rank, with ``rank`` and ``group_size``. Without tie-break columns, only the values are selected,
    and equal values are pre-aggregated before the shuffle. The input is scanned twice.
    """
    bin_expr = expr(
        f"rint(signum(`{value_col}`) * log1p(abs(`{value_col}`)) * {BINS_PER_UNIT}) AS _bin"
    )
    sort_cols = [value_col, *tie_break]
    bin_keys = [*partition_by, "_bin"]
    binned = df.select(*partition_by, *sort_cols, bin_expr)
    target_ranks = array(*ranks(col("group_size")))
    bins = compute_once(_find_bins_for_ranks(target_ranks, binned, partition_by))
    candidates = join_group_aggregates(binned, bins, bin_keys, "inner").drop("count")
    if tie_break:
        candidates = candidates.withColumn("count", lit(1))
    else:
        candidates = candidates.groupBy(*candidates.columns).count()

    row_count = col("count")
    if bins.filter(row_count > MAX_ROWS_PER_TASK).isEmpty():
        bin_window = Window.partitionBy(*bin_keys).orderBy(*sort_cols)
        offset = F.sum(row_count).over(
            bin_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        with_offsets = candidates.withColumn("_earlier", offset)
    else:
        candidates = materialize(candidates, "candidates")
        with_offsets = with_preceding(
            candidates, sort_cols, bin_keys, sums={"_earlier": row_count}
        )
    return (
        with_offsets.withColumn("rank", explode(target_ranks))
        .filter("rank - _before - coalesce(_earlier, 0) BETWEEN 1 AND count")
        .select(*partition_by, *sort_cols, "rank", "group_size")
    )


def compute_medians(
    df: DataFrame, value_col: str, partition_by: Sequence[str]
) -> DataFrame:
    """Compute each group's exact ``median``, averaging the two middle values for even counts."""

    def get_median_ranks(size: Column) -> list[Column]:
        return [floor((size + 1) / 2), floor(size / 2) + 1]

    middle_rows = compute_order_statistics(
        df, value_col, [], partition_by, get_median_ranks
    )
    return middle_rows.groupBy(*partition_by).agg(avg(value_col).alias("median"))


def _find_bins_for_ranks(
    ranks: Column, binned: DataFrame, partition_by: Sequence[str]
) -> DataFrame:
    """Return the bins containing a target rank, with their ``count`` and row offset ``_before``."""
    running_window = Window.partitionBy(*partition_by).orderBy("_bin")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offset = col("_before")
    row_count = col("count")
    return (
        binned.groupBy(*partition_by, "_bin")
        .count()
        .withColumn("_before", F.sum(row_count).over(running_window) - row_count)
        .withColumn("group_size", F.sum(row_count).over(group_window))
        .filter(
            exists(ranks, lambda rank: (rank > offset) & (rank <= offset + row_count))
        )
    )
