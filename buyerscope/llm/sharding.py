"""Deterministically shuffle a corpus into shards with balanced row counts.

Rows are numbered in id order. A keyed Feistel network with cycle walking (Black and Rogaway, 2002)
maps each row number to a *position*, and positions are assigned to shards round-robin. Shard and
slot are therefore computed from the row number alone. The mapping is invertible, so a loader can
resume at any slot without an index.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, struct, xxhash64

from buyerscope.llm.batches import mix64
from buyerscope.operators.ordered import with_rank
from buyerscope.sources.files import publish

SHARDS = 24
_ROUNDS = 8


@dataclass(frozen=True)
class Permutation:
    """A pseudo-random permutation of the integers from 0 to ``size - 1``."""

    size: int
    seed: int = 0

    def positions(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to their shuffled positions."""
        return self._walk(row_numbers, self._round_keys())

    def numbers(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions (``slot * shards + shard``) back to their row numbers."""
        return self._walk(positions, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        seed = mix64(np.array([self.seed % 2**64], np.uint64))
        return mix64(seed + np.arange(_ROUNDS, dtype=np.uint64))

    def _walk(self, values: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Cycle-walk the Feistel network's power-of-four domain until every value is in range."""
        permuted = np.array(values, np.int64).view(np.uint64)
        if (permuted >= self.size).any():
            raise ValueError(
                f"Only the numbers from 0 to {self.size - 1} are permuted."
            )
        pending = np.arange(len(permuted))
        while len(pending):
            permuted[pending] = self._network(permuted[pending], keys)
            pending = pending[permuted[pending] >= self.size]
        return permuted.view(np.int64)

    def _network(self, values: np.ndarray, keys: np.ndarray) -> np.ndarray:
        half_bits = np.uint64(max(((self.size - 1).bit_length() + 1) // 2, 1))
        mask = np.uint64(2 ** int(half_bits) - 1)
        left, right = values >> half_bits, values & mask
        for key in keys:
            left, right = right, left ^ (mix64(right ^ key) & mask)
        return (right << half_bits) | left


def assign_shards(
    documents: DataFrame, shards: int = SHARDS, seed: int = 0
) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, replacing any existing columns with those names.

    Shard sizes differ by at most one row, and slots are contiguous from 0. The result depends on
    the rows and the seed, not on input order or partitioning. Every row gets a unique slot: null
    ids are numbered first, and rows with the same id are ordered by a hash of their content.

    The input is read several times, so it should be materialized.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    permutation = Permutation(documents.count(), seed)

    @arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.positions(row_numbers.to_numpy()))

    rows = documents.drop("shard", "slot").select("doc_id", struct("*").alias("row"))
    ranked = with_rank(rows, ["doc_id", xxhash64(col("row").cast("string"))])
    permuted = ranked.withColumn("position", permute(col("rank") - 1))
    return permuted.selectExpr(
        "row.*",
        f"int(position % {shards:d}) AS shard",
        f"position DIV {shards:d} AS slot",
    )


def write_shards(sharded: DataFrame, folder: str, name: str) -> str:
    """Publish one Parquet directory per shard, sorted by slot when read in file name order.

    Rows are range-partitioned by shard and slot, so a large shard can span many tasks.
    """
    sort_keys = "shard", "slot"
    writer = (
        sharded.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys).write
    )
    return publish(
        sharded.sparkSession, folder, name, writer.partitionBy("shard").parquet
    )
