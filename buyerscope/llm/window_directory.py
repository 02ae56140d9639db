"""Map each document segment to the segments of earlier documents it must be parsed against.

A *window* is a fixed number of consecutive words, and a *segment* contains the windows that start
within a fixed range of word positions. If a window also occurs in a document with a smaller id, its
segment gets a *route*: a reference to one segment of that document that contains the window.

Window hashes are shuffled as packed arrays (*packets*), one per hash bucket, at about ten bytes per
hash. Each task deduplicates locally and emits only the earliest document for each hash, so even a
passage in a third of all documents reaches its bucket only once per sender. When there are more
buckets than one task can fill packets for, the shuffle runs in stages that each deduplicate again.

Which packet contains a route depends on the task's input row order, which can change on a retry
after executor loss. Intermediate stages therefore sort their packets. The texts are too large to
sort, so shuffle checksums are enabled to make Spark rerun the downstream stage if attempts differ.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from buyerscope.llm.batches import (
    hash_words,
    group_indices,
    places,
    run_lengths,
    split_words,
    group_offsets,
    text_slices,
    window_hashes,
)
from buyerscope.llm.corpus import materialize_with_shuffle_cleanup, switched_on

ROUTE_COLUMNS = ("doc_id", "segment", "source_id", "source_segment")

_WINDOW_COLUMNS = ("hash", "doc_id", "segment")
_PACKET_SCHEMA = "bucket long, windows binary, routes binary"
_SHUFFLE_CHECKSUM_CONFS = (
    "spark.sql.shuffle.orderIndependentChecksum.enabled",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch",
)


@dataclass(frozen=True)
class SizingConfig:
    """Partition sizing parameters. None of them affects which words count as duplicates."""

    segment_windows: int = 256
    text_bytes_per_bucket: int = 12 * 2**20
    min_buckets: int = 256
    buckets_per_hop: int = 8192
    segments_per_task: int = 2048


def find_routes(corpus: DataFrame, window_size: int, sizing: SizingConfig) -> DataFrame:
    """Materialize the distinct routes for windows of ``window_size`` words.

    The result has the columns in ``ROUTE_COLUMNS``. Document ids and texts must not be null.
    """
    text_bytes = corpus.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = max(
        math.ceil(text_bytes / sizing.text_bytes_per_bucket), sizing.min_buckets
    )
    stride = 1
    while stride * sizing.buckets_per_hop < num_buckets:
        stride *= sizing.buckets_per_hop
    packets = corpus.mapInArrow(
        _ShuffleStage(num_buckets, stride).sender(window_size, sizing.segment_windows),
        _PACKET_SCHEMA,
    )
    while stride > 1:
        stride //= sizing.buckets_per_hop
        packets = packets.groupBy("bucket").applyInArrow(
            _ShuffleStage(num_buckets, stride).relay(), _PACKET_SCHEMA
        )
    route_schema = ", ".join(f"{name} long" for name in ROUTE_COLUMNS)
    routes = (
        packets.groupBy("bucket")
        .applyInArrow(_extract_final_routes, route_schema)
        .distinct()
    )
    with switched_on(corpus.sparkSession, *_SHUFFLE_CHECKSUM_CONFS):
        return materialize_with_shuffle_cleanup(routes, "routes")


@dataclass(frozen=True)
class _ShuffleStage:
    """A shuffle that sends each hash to the range of ``blur`` buckets containing its final one."""

    buckets: int
    blur: int

    def sender(self, window_size: int, segment_windows: int):
        def emit_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in text_slices(batch["text"]):
                    yield self._packets(
                        *_deduplicate_windows(
                            _hash_document_windows(
                                batch[row_slice], window_size, segment_windows
                            )
                        )
                    )

        return emit_packets

    def relay(self):
        def rebucket_packets(packets: pa.Table) -> pa.Table:
            sorted_packets = packets.sort_by(
                [("windows", "ascending"), ("routes", "ascending")]
            )
            return pa.table(self._packets(*_unpack_packets(sorted_packets)))

        return rebucket_packets

    def _packets(self, windows: np.ndarray, routes: np.ndarray) -> pa.RecordBatch:
        """Pack windows by bucket and distribute the known routes evenly across the packets."""
        salt = int(np.bitwise_xor.reduce(windows, axis=None)) % self.blur
        bucket_ids = windows[0] % self.buckets // self.blur * self.blur + salt
        order = np.argsort(bucket_ids, kind="stable")
        offsets = group_offsets(run_lengths(bucket_ids[order]))
        window_chunks = np.split(windows[:, order], offsets, axis=1)[1:]
        route_chunks = (
            np.array_split(routes, len(window_chunks), axis=1) if window_chunks else []
        )
        return pa.record_batch(
            {
                "bucket": bucket_ids[order[offsets]],
                "windows": _serialize_tables(window_chunks),
                "routes": _serialize_tables(route_chunks),
            }
        )


def _serialize_tables(tables: list[np.ndarray]) -> pa.Array:
    return pa.array([table.tobytes() for table in tables], pa.binary())


def _hash_document_windows(
    documents: pa.RecordBatch, window_size: int, segment_windows: int
) -> np.ndarray:
    """Hash every window and return an array with one row per field in ``_WINDOW_COLUMNS``."""
    words, word_counts = split_words(documents["text"])
    window_counts = np.maximum(word_counts - window_size + 1, 0)
    doc_indices = group_indices(window_counts)
    positions = places(window_counts)
    hashes = window_hashes(hash_words(words), window_size)[
        group_offsets(word_counts)[doc_indices] + positions
    ]
    doc_ids = documents["doc_id"].to_numpy()[doc_indices]
    return np.stack([hashes.view(np.int64), doc_ids, positions // segment_windows])


def _deduplicate_windows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct windows of each hash's earliest document, and routes from later ones."""
    order = np.argsort(windows[0])
    hash_counts = run_lengths(windows[0, order])
    duplicate_indices = order[np.repeat(hash_counts > 1, hash_counts)]
    candidates = _unique_columns(windows[:, duplicate_indices])
    hash_counts = run_lengths(candidates[0])
    earliest = candidates[:, np.repeat(group_offsets(hash_counts), hash_counts)]
    is_later = candidates[1] > earliest[1]
    routes = _unique_columns(
        np.vstack([candidates[1:, is_later], earliest[1:, is_later]])
    )
    return (
        np.hstack(
            [np.delete(windows, duplicate_indices, axis=1), candidates[:, ~is_later]]
        ),
        routes,
    )


def _unique_columns(table: np.ndarray) -> np.ndarray:
    """Return the distinct columns of a 2D array in lexicographic order."""
    sorted_table = table[:, np.lexsort(table[::-1])]
    is_first = np.ones(sorted_table.shape[1], bool)
    is_first[1:] = (sorted_table[:, 1:] != sorted_table[:, :-1]).any(axis=0)
    return sorted_table[:, is_first]


def _unpack_packets(packets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    def deserialize(column: str, num_fields: int) -> np.ndarray:
        chunks = (
            np.frombuffer(payload.as_buffer(), np.int64) for payload in packets[column]
        )
        return np.hstack([chunk.reshape(num_fields, -1) for chunk in chunks])

    windows, routes = _deduplicate_windows(deserialize("windows", len(_WINDOW_COLUMNS)))
    return windows, np.hstack([routes, deserialize("routes", len(ROUTE_COLUMNS))])


def _extract_final_routes(packets: pa.Table) -> pa.Table:
    return pa.table(list(_unpack_packets(packets)[1]), names=ROUTE_COLUMNS)
