"""Exact nearest neighbours among binary codes by multi-index hashing (Norouzi et al., 2012).

Codes are split into m segments, each with a lookup table from segment value to rows. Search step t
probes segment ``t % m`` for values exactly ``t // m`` bits from the query's, then computes the full
distance of each candidate. Any row not found by step t differs by more than t bits, so a query is
complete, ties included, once its k-th distance is at most t.

Rows are hash-partitioned by id into shards and queries into blocks, both of bounded size, so
duplicate codes do not cause skew. Each task indexes one shard, searches it for one block of
queries and emits only the top k per query.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    conv,
    explode,
    isnan,
    length,
    lit,
    lpad,
    nullif,
    pmod,
    regexp_extract_all,
    row_number,
    rpad,
    sequence,
    transform,
    unhex,
    when,
    xxhash64,
)

from buyerscope.llm.batches import (
    as_bytes,
    bounded_slices,
    places,
    run_lengths,
    group_offsets,
)
from buyerscope.llm.corpus import parallelism
from buyerscope.sources.scratch import materialize

NEIGHBOURS = 10
SHARD_ROWS = 1_000_000
BLOCK_QUERIES = 200_000

_MAX_SEGMENT_BITS = 20
_CANDIDATE_BATCH_SIZE = 2**20


def sign_code(vector: Column | str) -> Column:
    """Encode a vector as binary with one bit per component, set if the component is positive.

    Null and NaN components produce unset bits. Returns null for a null or empty vector.
    """
    bits = transform(vector, lambda x: when((x > 0) & ~isnan(x), "1").otherwise("0"))
    octets = regexp_extract_all(array_join(bits, ""), lit(".{1,8}"), 0)
    hex_digits = transform(octets, lambda x: lpad(conv(rpad(x, 8, "0"), 2, 16), 2, "0"))
    return when(array_size(vector) > 0, unhex(array_join(hex_digits, "")))


def find_nearest_codes(
    codes: DataFrame,
    queries: DataFrame,
    k: int = NEIGHBOURS,
    *,
    exclude_self: bool = True,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return the k nearest neighbours of each query by Hamming distance.

    Both inputs need an integer ``id`` and a binary ``code``. The output columns are ``query_id``,
    ``rank`` (1-based), ``neighbour_id`` and ``distance``.

    Ties are broken by smallest id. With ``exclude_self``, a query skips the row with its own id.
    A query is compared only with codes of the same length, so it may return fewer than k rows.
    Rows with a null id or a null or empty code are ignored. Rows are deduplicated by id, keeping
    the smallest code.
    """
    if k < 1:
        raise ValueError("At least one neighbour must be asked for.")
    codes = _materialize_codes(codes, "codes")
    queries = _materialize_codes(queries, "query-codes")
    num_shards = max(math.ceil(codes.count() / shard_rows), parallelism(codes))
    num_blocks = max(math.ceil(queries.count() / block_queries), 1)
    code_shards = _partition_and_replicate(
        codes, "shard", num_shards, "block", num_blocks
    )
    query_blocks = _partition_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        result = np.empty((3, 0), np.int64)
        if len(shard) and len(block):
            result = MultiIndex(*_to_numpy_arrays(shard), k + 1).search(
                *_to_numpy_arrays(block), k, exclude_self
            )
        return pa.table(list(result), names=["query_id", "neighbour_id", "distance"])

    group_keys = "shard", "block", "bytes"
    matches = code_shards.groupBy(*group_keys).cogroup(
        query_blocks.groupBy(*group_keys)
    )
    matches = matches.applyInArrow(
        search_shard, "query_id long, neighbour_id long, distance long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "neighbour_id", "distance")
    return ranked.filter(col("rank") <= k)


class MultiIndex:
    """Per-segment lookup tables over codes (rows of bytes), for up to ``max_k`` neighbours."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray, max_k: int) -> None:
        # Ties are broken by id, so only the smallest ids of each duplicate code need indexing.
        order = np.lexsort((ids, *_as_uint64_words(codes).T))
        sorted_codes = (
            np.ascontiguousarray(codes[order]).view(f"V{codes.shape[1]}").ravel()
        )
        rows = order[places(run_lengths(sorted_codes)) < max_k]
        rows = rows[np.argsort(ids[rows])]
        self._ids = ids[rows]
        self._words = _as_uint64_words(codes[rows])
        self._bits = 8 * codes.shape[1]
        num_segments = math.ceil(
            self._bits / min(len(rows).bit_length(), _MAX_SEGMENT_BITS)
        )
        self._edges = list(
            pairwise(self._bits * n // num_segments for n in range(num_segments + 1))
        )
        self._tables = []
        for values, (low, high) in zip(
            self._segments(codes[rows]), self._edges, strict=True
        ):
            bucket_sizes = np.bincount(values, minlength=2 ** (high - low))
            self._tables.append(
                (np.argsort(values), group_offsets(bucket_sizes), bucket_sizes)
            )

    def search(
        self, ids: np.ndarray, codes: np.ndarray, k: int, exclude_self: bool
    ) -> np.ndarray:
        """Return the top k per query as a 3 x n array of query ids, neighbour ids and distances."""
        # Encode each neighbour as distance * num_rows + row, which sorts by distance and then id.
        num_rows = len(self._ids)
        sentinel = (self._bits + 1) * num_rows
        top_k = np.full((len(ids), k), sentinel)
        words = _as_uint64_words(codes)
        values = self._segments(codes)
        for step in range(self._bits + 1):
            active_queries = np.flatnonzero(top_k[:, -1] // num_rows >= step)
            if not len(active_queries):
                break
            radius, segment = divmod(step, len(self._tables))
            for query, row in self._candidates(
                segment, radius, active_queries, values[segment]
            ):
                distance = np.bitwise_count(words[query] ^ self._words[row]).sum(
                    1, dtype=np.int64
                )
                candidates = distance * num_rows + row
                is_better = candidates < top_k[query, -1]
                if exclude_self:
                    is_better &= self._ids[row] != ids[query]
                _merge_top_k(top_k, query[is_better], candidates[is_better], sentinel)
        query, rank = np.nonzero(top_k < sentinel)
        distance, row = np.divmod(top_k[query, rank], num_rows)
        return np.stack([ids[query], self._ids[row], distance])

    def _segments(self, codes: np.ndarray) -> list[np.ndarray]:
        values = []
        for low, high in self._edges:
            value = np.zeros(len(codes), np.int64)
            for octet in codes.T[low // 8 : (high + 7) // 8]:
                value = (value << 8) | octet
            values.append((value >> (-high % 8)) & (2 ** (high - low) - 1))
        return values

    def _candidates(
        self, segment: int, radius: int, queries: np.ndarray, values: np.ndarray
    ):
        """Yield batches of (query, row) indices whose segment values differ by ``radius`` bits."""
        rows, offsets, bucket_sizes = self._tables[segment]
        masks = np.flatnonzero(np.bitwise_count(np.arange(len(bucket_sizes))) == radius)
        for batch in bounded_slices(
            np.full(len(queries), len(masks)), _CANDIDATE_BATCH_SIZE
        ):
            probes = (values[queries[batch], None] ^ masks).ravel()
            probe_queries = np.repeat(queries[batch], len(masks))
            counts = bucket_sizes[probes]
            for chunk in bounded_slices(counts, _CANDIDATE_BATCH_SIZE):
                entries = np.repeat(offsets[probes[chunk]], counts[chunk]) + places(
                    counts[chunk]
                )
                yield np.repeat(probe_queries[chunk], counts[chunk]), rows[entries]


def _merge_top_k(
    top_k: np.ndarray, queries: np.ndarray, candidates: np.ndarray, sentinel: int
) -> None:
    """Merge candidates into the sorted rows of ``top_k`` in place, dropping duplicates."""
    affected, k = np.unique(queries), top_k.shape[1]
    existing = affected[:, None] * (sentinel + 1) + top_k[affected]
    query, merged = np.divmod(
        np.union1d(existing, queries * (sentinel + 1) + candidates), sentinel + 1
    )
    rank = places(run_lengths(query))
    top_k[query[rank < k], rank[rank < k]] = merged[rank < k]


def _as_uint64_words(codes: np.ndarray) -> np.ndarray:
    return np.pad(codes, ((0, 0), (0, -codes.shape[1] % 8))).view(np.uint64)


def _to_numpy_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    octets = np.frombuffer(b"".join(as_bytes(table["code"].combine_chunks())), np.uint8)
    return table["id"].to_numpy(), octets.reshape(len(table), -1)


def _materialize_codes(codes: DataFrame, label: str) -> DataFrame:
    by_id = codes.filter("id IS NOT NULL").groupBy(col("id").cast("long").alias("id"))
    deduplicated = by_id.agg(F.min(nullif("code", lit(b""))).alias("code"))
    return materialize(deduplicated.filter("code IS NOT NULL"), label)


def _partition_and_replicate(
    codes: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Hash-partition rows by id and replicate each row once per partition of the other side."""
    return codes.select(
        "id",
        "code",
        length("code").alias("bytes"),
        pmod(xxhash64("id"), lit(num_partitions)).cast("int").alias(partition_col),
        explode(sequence(lit(0), lit(num_replicas - 1))).alias(replica_col),
    )
