import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from buyerscope.llm import jobs
from buyerscope.llm.decontamination import (
    find_best_match_end,
    drop_contaminated,
    find_contamination,
)
from buyerscope.operators.bounded import create_local_table
from buyerscope.sources.tables import read_table
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text
from tests.tables import sort_rows, collect_sorted_rows

ITEM_SCHEMA = "item_id long, text string"
# Synthetic benchmark question.
QUESTION = "Which of the nine green lamps was lit before dawn?"


def reference_closest_end(pattern, text):
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, symbol in enumerate(text, 1):
        previous, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    previous[row] + (pattern_symbol != symbol),
                    previous[row + 1] + 1,
                    column[-1] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


@given(st.text("abc", min_size=1, max_size=90), st.text("abcd", max_size=120))
def test_bit_parallel_edit_distance_matches_dynamic_programming(pattern, text):
    assert find_best_match_end(pattern, text) == reference_closest_end(pattern, text)


@pytest.mark.parametrize(
    ("rate", "block_bytes"), [(0.2, 10**6), (0.0, 10**6), (0.35, 400)]
)
def test_find_contamination_matches_brute_force(spark, rate, block_bytes):
    rng = random.Random(0)
    items = [rng.choices("abcdefgh", k=rng.randint(5, 70)) for _ in range(12)]
    corpus = []
    for _ in range(60):
        mutated = list(rng.choice(items))
        for _ in range(rng.randint(0, len(mutated) // 2)):
            pos = rng.randrange(len(mutated))
            mutated[pos : pos + rng.randint(0, 1)] = rng.choices(
                "abz", k=rng.randint(0, 1)
            )
        corpus.append(
            rng.choices("abcz", k=rng.randint(0, 9)) + mutated + rng.choices("abz", k=2)
        )
    expected = [
        (doc_id, item_id, *best_match)
        for doc_id, text in enumerate(corpus)
        for item_id, item in enumerate(items)
        if (best_match := reference_closest_end(item, text))[0] <= len(item) * rate
    ]
    matches_df = find_contamination(
        documents(spark, list(enumerate(map(" ".join, corpus)))),
        create_local_table(spark, enumerate(map(" ".join, items)), ITEM_SCHEMA),
        rate,
        block_bytes=block_bytes,
    )
    assert (
        expected
        and collect_sorted_rows(matches_df, "doc_id", "item_id", "distance", "end_word")
        == expected
    )


@pytest.mark.parametrize("block_bytes", [10**6, 40])
def test_handles_edge_case_documents_and_benchmark_items(spark, block_bytes):
    reworded = "So: WHICH of the ten green\nlamps, was lit before... dawn"
    contaminated_rows = [
        (1, reworded),
        (1, reworded),
        (None, QUESTION),
        (2, f"{generate_text(0, 50_000)} {QUESTION}"),
    ]
    clean_rows = [
        *EDGE_CASE_ROWS,
        (3, "Which of the ten red bulbs was lit before dawn?"),
    ]
    corpus_df = documents(spark, contaminated_rows + clean_rows)
    items_df = create_local_table(
        spark, [(5, QUESTION), (5, QUESTION), (6, None), (None, "one")], ITEM_SCHEMA
    )
    assert collect_sorted_rows(
        find_contamination(corpus_df, items_df, block_bytes=block_bytes)
    ) == [
        (None, 5, 10, 0, 0, 10),
        (1, 5, 10, 1, 1, 11),
        (1, 5, 10, 1, 1, 11),
        (2, 5, 10, 0, 50_000, 50_010),
    ]
    clean_df = drop_contaminated(corpus_df, items_df, block_bytes=block_bytes)
    assert clean_df.columns == corpus_df.columns and collect_sorted_rows(
        clean_df, "doc_id", "text"
    ) == sort_rows(clean_rows)


def test_handles_empty_tables(spark):
    items_df = create_local_table(spark, [(1, QUESTION)], ITEM_SCHEMA)
    corpus_df = documents(spark, [(1, QUESTION)])
    assert find_contamination(documents(spark, []), items_df).count() == 0
    assert drop_contaminated(corpus_df, items_df.limit(0)).count() == 1


def test_job_finds_all_exact_matches_with_few_extra_matches(spark, small):
    def read_normalized_texts(table_name, id_column):
        rows = collect_sorted_rows(
            read_table(spark, small, table_name), id_column, "text"
        )
        return [
            (row_id, " ".join(re.findall(r"\w+", text.casefold())))
            for row_id, text in rows
        ]

    items = read_normalized_texts("benchmark", "item_id")
    exact_matches = {
        (d, i)
        for d, text in read_normalized_texts("documents", "doc_id")
        for i, item in items
        if item in text
    }
    actual = set(
        collect_sorted_rows(jobs.benchmark_matches(spark, small), "doc_id", "item_id")
    )
    assert (
        exact_matches
        and exact_matches <= actual
        and len(actual) <= 1.2 * len(exact_matches)
    )
