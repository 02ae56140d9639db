"""Check that retried tasks produce the same output even if their input order changes.

After an executor is lost, some downstream tasks have read the first attempt's output while others
read the retry's. Rows that the two attempts send to different partitions could be lost.
"""

import random
from itertools import pairwise

import pyarrow as pa

from buyerscope.llm import components
from buyerscope.llm.packing import pack_pieces
from buyerscope.llm.window_directory import _ShuffleStage
from buyerscope.operators.bounded import create_local_table
from tests.llm.samples import generate_text
from tests.llm.test_simhash import ARROW_BATCH_SIZE_KEY
from tests.tables import collect_sorted_rows


def original_and_shuffled(rows):
    return rows, random.Random(0).sample(rows, len(rows))


def test_edge_contraction_is_independent_of_input_order(spark):
    orderings = original_and_shuffled(
        [(high, low) for low, high in pairwise(range(60))]
    )
    edge_dfs = [
        create_local_table(spark, edges, "node long, root long").coalesce(1)
        for edges in orderings
    ]
    spark.conf.set(ARROW_BATCH_SIZE_KEY, 7)
    try:
        first_attempt, retry = (
            collect_sorted_rows(components._materialize_edges(edges))
            for edges in edge_dfs
        )
    finally:
        spark.conf.unset(ARROW_BATCH_SIZE_KEY)
    assert first_attempt == retry


def test_packet_relay_is_independent_of_input_order():
    batches = [
        pa.record_batch(
            {
                "doc_id": [n, n + 10],
                "text": [f"{generate_text(n, 9)} {generate_text(99, 9)}"] * 2,
            }
        )
        for n in range(10)
    ]
    packets = list(_ShuffleStage(buckets=8, blur=8).sender(3, 4)(batches))
    relay = _ShuffleStage(buckets=8, blur=1).relay()
    first_attempt, retry = (
        relay(pa.Table.from_batches(ordering))
        for ordering in original_and_shuffled(packets)
    )
    assert any(first_attempt["routes"].to_pylist())
    assert first_attempt == retry


def test_packing_tie_break_is_independent_of_input_order(spark):
    pieces = [(doc_id, 0, 5, f"content {n}") for doc_id in (None, 1) for n in range(10)]
    schema = "doc_id long, piece int, length long, content string"
    first_attempt, retry = (
        collect_sorted_rows(pack_pieces(create_local_table(spark, rows, schema), 16))
        for rows in original_and_shuffled(pieces)
    )
    assert first_attempt == retry
