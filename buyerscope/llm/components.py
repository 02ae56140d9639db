"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a partially aggregated minimum followed by a join. The large-star join is salted to
handle skewed roots, so no single task has to hold all of a node's neighbours. The number of
iterations grows with the logarithm of a component's size, not with its diameter.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from buyerscope.operators.skew import salted_join
from buyerscope.sources.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component.

    ``edge_list`` has two long columns. Self-loops and edges with a null endpoint are ignored.
    Roots have no output row of their own.
    """
    endpoints = greatest(*edge_list.columns).alias("node"), least(
        *edge_list.columns
    ).alias("root")
    # The shuffle also avoids a second Python worker per task when the input is produced by one.
    edges = _materialize_edges(
        edge_list.select(*endpoints).filter("node != root").distinct()
    )
    while not _is_star_forest(edges):
        edges = _materialize_edges(_small_star(_large_star(edges)))
    return edges


def _materialize_edges(edges: DataFrame) -> DataFrame:
    # Contraction depends on which edges share a batch. Without the sort, a retried task would
    # produce different stars, and a shuffle mixing output from both attempts would lose edges.
    sorted_edges = edges.sortWithinPartitions("node", "root")
    contracted = sorted_edges.mapInArrow(_contract_edges, "node long, root long")
    return materialize(contracted.distinct(), "components")


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("node").alias(join_key)).agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = salted_join(edges, _min_neighbours(edges, "root"), ["root"], "left")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them.

    The join key is not skewed, since contraction leaves each node one smaller neighbour per batch.
    """
    joined = edges.join(_min_neighbours(edges, "node"), "node")
    return joined.selectExpr("if(root = lowest, node, root) AS node", "lowest AS root")


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (id, is_leaf)")
    degrees = endpoints.groupBy("id").agg(
        count("*").alias("edges"), F.max("is_leaf").alias("is_leaf")
    )
    return degrees.filter("is_leaf = 1 AND edges > 1").isEmpty()


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each batch's edges into stars with the same connectivity to reduce iterations."""
    for batch in batches:
        nodes, endpoints = np.unique(
            [column.to_numpy() for column in batch], return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root != root[root]).any():
                root = root[root]
        leaves = np.flatnonzero(root != np.arange(len(nodes)))
        yield pa.record_batch({"node": nodes[leaves], "root": nodes[root[leaves]]})
