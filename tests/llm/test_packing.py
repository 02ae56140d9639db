import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from buyerscope.llm import jobs
from buyerscope.llm.packing import assemble_sequences, pack_pieces, tokenize_into_pieces
from buyerscope.llm.packing_plan import plan_layouts, round_up_in_groups
from buyerscope.llm.tokens import Encoder
from buyerscope.sources.tables import read_table
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text
from tests.tables import sort_rows, collect_sorted_rows

SPECIAL_TEXTS = ["<|endoftext|>", " ", "\n", "'s", "́", " ", "\x1c", "Σ", "İ", "12"]


@pytest.fixture(scope="module", params=[jobs.TOKENIZER_FILE, "byte_bpe_50k.json"])
def tokenizers(request):
    path = Path(os.environ["TOKENIZER_DIR"], request.param)
    return Encoder(path, jobs.END_ID), Tokenizer.from_file(str(path))


def reference_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE))
    )
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = token_ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece_tokens), np.array(
                piece_tokens, "<u4"
            ).tobytes()


def count_sequences(packed_df, capacity):
    """Assert that no sequence has gaps or exceeds the capacity, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity and list(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.lists(st.text(max_size=6) | st.sampled_from(SPECIAL_TEXTS)), min_size=1)
)
def test_encoder_matches_full_text_tokenization(tokenizers, fragment_lists):
    encoder, tokenizer = tokenizers
    texts = ["".join(fragments) for fragments in fragment_lists]
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for ids in encoder.encode(pa.array(texts)).tolist()
    ]
    assert actual == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]


def test_groups_have_equal_cardinality_and_round_up():
    members = round_up_in_groups({9: 1, 8: 4, 6: 2, 5: 1}, groups=3)
    assert {size: list(length_counts) for size, length_counts in members.items()} == {
        9: [(9, 1), (8, 2)],
        8: [(8, 2), (6, 1)],
        6: [(6, 1), (5, 1)],
    }


@settings(max_examples=200, deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 9) | st.integers(1, 10**12)),
    st.integers(1, 40),
    st.sampled_from([0, 0.1, 0.25, 1]),
)
def test_plan_allocates_one_slot_per_piece(histogram, num_groups, large_share):
    layouts = plan_layouts(histogram, 60, num_groups, large_share)
    slot_counts = Counter()
    for layout in layouts:
        assert layout.repeats > 0 and layout.content
        assert (
            60 - sum(length * count for length, count in layout.content)
            == layout.room
            >= 0
        )
        for length, count in layout.content:
            slot_counts[length] += count * layout.repeats
    assert slot_counts == histogram and len(layouts) <= 3 * 60 + 2 * num_groups


def test_configuration_packing_beats_best_fit_on_adversarial_input():
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12000}
    assert (
        sum(layout.repeats for layout in plan_layouts(histogram, 100, 5, large_share=1))
        == 11000
    )
    assert (
        sum(
            layout.repeats
            for layout in plan_layouts(histogram, 100, 5, large_share=0.2)
        )
        == 9000
    )


def test_edge_case_rows_round_trip_through_sequences(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "a " * 63),
        (2, "a " * 64),
        (3, generate_text(0, 20_000)),
    ]
    rows += [(n, generate_text(n, n)) for n in range(4, 40)]
    pieces_df = tokenize_into_pieces(
        documents(spark, rows), jobs.standard_encoder(), 64
    )
    packed_df = pack_pieces(
        pieces_df.withColumns({"rank": lit("own"), "offset": lit("old")}), 64
    )
    count_sequences(packed_df, 64)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    restored = []
    for row in packed_df.collect():
        sequence = sequences[row.sequence_id]
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id
        assert row.rank == "own"
        restored.append(
            (*row[:4], sequence.ids[4 * row.offset : 4 * (row.offset + row.length)])
        )
    assert sort_rows(restored) == sort_rows(reference_pieces(rows, 64))


def test_empty_input_produces_no_pieces(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(documents(spark, []), jobs.standard_encoder())
        ).count()
        == 0
    )


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="from 1 to 8"):
        plan_layouts({9: 1}, 8)


def test_job_packs_within_half_a_percent_of_lower_bound(spark, small):
    packed_df = jobs.packed_pieces(spark, small)
    rows = collect_sorted_rows(read_table(spark, small, "documents"), "doc_id", "text")
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in reference_pieces(rows, 4096)
    ]
    assert (
        collect_sorted_rows(
            packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
        )
        == expected
    )
    assert (
        count_sequences(packed_df, 4096)
        <= 1.005 * sum(piece[3] for piece in expected) / 4096 + 1
    )
