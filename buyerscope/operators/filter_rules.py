"""Explain segments as feature ranges by fitting a shallow decision tree.

The tree grows level by level, minimizing Gini impurity. Every distinct value of every feature is
evaluated as a threshold, without sampling: cumulative counts per segment give both sides of each
candidate split, and only the best split of each leaf is collected to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, get, lit, struct, when

from buyerscope.operators.bounded import collect_small, create_local_table
from buyerscope.operators.features import FEATURES, stack_features
from buyerscope.operators.ordered import with_preceding
from buyerscope.sources.scratch import materialize

MAX_DEPTH = 4

_LIMITS = [(name, side) for name in FEATURES for side in ("above", "up_to")]


@dataclass(frozen=True)
class _Leaf:
    """A decision tree leaf with its feature bounds and customer count per segment."""

    counts: list[int]
    limits: dict[tuple[str, str], float] = field(default_factory=dict)

    def covers(self) -> Column:
        predicates = (
            col(feature) > threshold if side == "above" else col(feature) <= threshold
            for (feature, side), threshold in self.limits.items()
        )
        return reduce(and_, predicates, lit(True))

    def split(
        self, feature: str, threshold: float, left_counts: list[int]
    ) -> list["_Leaf"]:
        right_counts = [
            total - left for total, left in zip(self.counts, left_counts, strict=True)
        ]
        child_counts = {"up_to": left_counts, "above": right_counts}
        return [
            _Leaf(counts, self.limits | {(feature, side): threshold})
            for side, counts in child_counts.items()
        ]


def fit_filter_rules(segmented: DataFrame, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Fit at most ``2 ** max_depth`` non-overlapping rules that cover the whole feature space.

    Each rule has exclusive lower bounds (``_above``) and inclusive upper bounds (``_up_to``), where
    null means unbounded. Its ``segment`` is the most common among its ``customers``, with ties
    broken alphabetically, and ``matching`` counts those in that segment.
    """
    customers = materialize(segmented.select(*FEATURES, "segment").dropna(), "labelled")
    segment_sizes = dict(
        sorted(collect_small(customers.groupBy("segment").count(), "segments"))
    )
    segments, leaves = list(segment_sizes), (
        [_Leaf(list(segment_sizes.values()))] if segment_sizes else []
    )
    for _ in range(max_depth):
        splits = _find_best_splits(customers, leaves, segments)
        next_level = (
            leaf.split(*splits[i]) if i in splits else [leaf]
            for i, leaf in enumerate(leaves)
        )
        leaves = [leaf for nodes in next_level for leaf in nodes]
    rows = []
    for rule_no, leaf in enumerate(leaves, start=1):
        majority_count = max(leaf.counts)
        segment = segments[leaf.counts.index(majority_count)]
        rows.append(
            (
                rule_no,
                *map(leaf.limits.get, _LIMITS),
                segment,
                sum(leaf.counts),
                majority_count,
            )
        )
    bounds_ddl = ", ".join(f"{feature}_{side} double" for feature, side in _LIMITS)
    schema = (
        f"rule_no long, {bounds_ddl}, segment string, customers long, matching long"
    )
    return create_local_table(segmented.sparkSession, rows, schema)


def _find_best_splits(
    customers: DataFrame, leaves: Sequence[_Leaf], segments: Sequence[str]
) -> dict:
    """Map each splittable leaf's index to its best feature, threshold and left child counts."""
    impure_leaves = {
        i: leaf for i, leaf in enumerate(leaves) if max(leaf.counts) < sum(leaf.counts)
    }
    if not impure_leaves:
        return {}
    leaf_index = coalesce(
        *(when(leaf.covers(), i) for i, leaf in impure_leaves.items())
    )
    members = customers.withColumn("leaf", leaf_index).filter("leaf IS NOT NULL")
    counts = [
        count_if(col("segment") == segment).alias(f"at{i}")
        for i, segment in enumerate(segments)
    ]
    grouped = stack_features(members, "leaf", "segment").groupBy(
        "leaf", "feature", "value"
    )
    sum_exprs = {f"below{i}": col(f"at{i}") for i in range(len(segments))}
    candidates = with_preceding(
        materialize(grouped.agg(*counts), "values"),
        ["value"],
        ["leaf", "feature"],
        sums=sum_exprs,
        maxima={"cut": col("value")},
    )
    totals = get(lit([leaf.counts for leaf in leaves]), "leaf")
    left_counts = [col(name) for name in sum_exprs]
    purity = _purity(left_counts) + _purity(
        [totals[i] - left for i, left in enumerate(left_counts)]
    )
    best_split = F.min(struct(-purity, "feature", "cut", array(*left_counts)))
    split_rows = collect_small(
        candidates.filter("cut IS NOT NULL").groupBy("leaf").agg(best_split), "leaves"
    )
    return {i: split for i, (_, *split) in split_rows}


def _purity(counts: Sequence[Column]) -> Column:
    """Return a node's size-weighted purity, ``size * (1 - Gini impurity)``."""
    return sum(count.cast("double") * count for count in counts) / sum(counts)
