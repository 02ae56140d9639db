"""Tests that salting large groups of duplicates does not change the results."""

import pytest

from buyerscope.llm.components import connected_components
from buyerscope.llm.lines import remove_boilerplate
from buyerscope.llm.simhash import find_near_duplicate_groups
from buyerscope.llm.substrings import remove_repeated_passages
from buyerscope.operators import skew
from buyerscope.operators.bounded import create_local_table
from tests.llm.samples import (
    assert_no_python_udfs,
    documents,
    get_executed_plan,
    generate_text,
)
from tests.llm.test_simhash import ARROW_BATCH_SIZE_KEY, reference_groups
from tests.tables import sort_rows, collect_sorted_rows


@pytest.fixture(autouse=True)
def small_salts(monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 2)


def test_near_duplicate_groups_match_brute_force(spark):
    original = generate_text(0, 600)
    rows = [(n, original) for n in range(20)]
    rows += [(n, f"{original} {generate_text(n, 2)}") for n in range(20, 50)]
    rows += [(n, generate_text(n, 30)) for n in range(50, 60)]
    groups = find_near_duplicate_groups(documents(spark, rows))
    assert "_salt" in get_executed_plan(groups)
    actual = [
        (doc_id, fingerprint % 2**64, root)
        for doc_id, fingerprint, root in groups.collect()
    ]
    assert sort_rows(actual) == reference_groups(rows)


def test_connected_components_relabels_large_star_with_smallest_id(spark):
    edges = [*((10, leaf) for leaf in range(11, 60)), (1, 59)]
    spark.conf.set(ARROW_BATCH_SIZE_KEY, 5)
    try:
        roots = connected_components(create_local_table(spark, edges, "a long, b long"))
    finally:
        spark.conf.unset(ARROW_BATCH_SIZE_KEY)
    assert collect_sorted_rows(roots) == [(node, 1) for node in range(10, 60)]


def test_removes_boilerplate_only_when_source_threshold_is_met(spark):
    def body_text(n):
        return generate_text(n, 5) + ("\nmenu of four sites" if n % 8 < 4 else "")

    rows = [
        (n, f"{body_text(n)}\nfooter of all sites", "en", f"site{n % 8}")
        for n in range(48)
    ]
    cleaned = remove_boilerplate(documents(spark, rows))
    assert "_salt" in get_executed_plan(cleaned)
    assert_no_python_udfs(cleaned)
    assert collect_sorted_rows(cleaned, "doc_id", "text") == [
        (n, body_text(n)) for n in range(48)
    ]


def test_keeps_repeated_passage_only_in_first_document(spark):
    rows = [(n, f"own{n} {generate_text(0, 20)} end{n}") for n in range(30)]
    cleaned = remove_repeated_passages(documents(spark, rows))
    assert collect_sorted_rows(cleaned, "doc_id", "n_removed") == [
        (n, 20 if n else 0) for n in range(30)
    ]
