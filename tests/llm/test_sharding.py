import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from buyerscope.llm import jobs
from buyerscope.llm.sharding import Permutation, assign_shards, write_shards
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text
from tests.tables import sort_rows, collect_sorted_rows


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = Permutation(size, seed=-3)
    indices = np.arange(size)
    positions = permutation.positions(indices)
    assert sorted(positions) == list(indices) == list(permutation.numbers(positions))


def test_permutation_shuffles_by_seed_and_supports_large_sizes():
    indices = np.arange(10_000)
    positions_a, positions_b = (
        Permutation(10_000, seed).positions(indices) for seed in (0, 1)
    )
    assert (
        np.abs(
            np.corrcoef([indices, positions_a, positions_b, np.roll(positions_a, 1)])
            - np.eye(4)
        ).max()
        < 0.04
    )
    large_permutation = Permutation(10**15)
    assert list(
        large_permutation.numbers(large_permutation.positions(indices))
    ) == list(indices)
    with pytest.raises(ValueError, match="from 0 to 4"):
        Permutation(5).positions([5])


def test_shard_and_slot_are_derived_from_row_number(spark):
    sharded_df = assign_shards(
        documents(spark, [(n * n, "same") for n in range(100)]), 7, seed=5
    )
    expected = [
        (position % 7, position // 7)
        for position in Permutation(100, 5).positions(np.arange(100))
    ]
    assert [
        row[1:] for row in collect_sorted_rows(sharded_df, "doc_id", "shard", "slot")
    ] == expected


def test_edge_case_rows_get_contiguous_slots_independent_of_partitioning(spark):
    corpus_df = documents(spark, [*EDGE_CASE_ROWS, (1, generate_text(0, 50_000))])
    sharded_df = assign_shards(corpus_df, 4)
    assert sharded_df.columns == [*corpus_df.columns, "shard", "slot"]
    assert collect_sorted_rows(sharded_df.drop("shard", "slot")) == collect_sorted_rows(
        corpus_df
    )
    assert collect_sorted_rows(sharded_df, "slot", "shard") == [
        divmod(n, 4) for n in range(len(EDGE_CASE_ROWS) + 1)
    ]
    assert collect_sorted_rows(
        assign_shards(sharded_df.repartition(5), 4)
    ) == collect_sorted_rows(sharded_df)
    assert assign_shards(documents(spark, [])).count() == 0


def test_writes_each_shard_in_slot_order(spark, tmp_path):
    sharded_df = assign_shards(documents(spark, [(n, str(n)) for n in range(90)]), 3)
    output_dir = Path(write_shards(sharded_df, str(tmp_path), "shards"))
    for shard in range(3):
        part_files = sorted(output_dir.glob(f"shard={shard}/*.parquet"))
        slots = [
            slot
            for path in part_files
            for slot in pq.ParquetFile(path).read()["slot"].to_pylist()
        ]
        assert slots == list(range(30))


def test_job_reports_sizes_and_checksums(spark, tmp_path):
    documents(spark, EDGE_CASE_ROWS).write.parquet(str(tmp_path / "documents.parquet"))
    manifest_df = jobs.shard_manifest(spark, str(tmp_path))
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS]
    assert collect_sorted_rows(
        manifest_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == sort_rows(
        (doc_id, len(text_bytes) + 8, zlib.crc32(text_bytes), "rows", None)
        for doc_id, text_bytes in encoded_rows
    )
