import random
import re
from itertools import combinations, pairwise

import pytest
import xxhash

from buyerscope.llm import jobs
from buyerscope.llm.components import connected_components
from buyerscope.llm.simhash import (
    find_pairs_within_radius,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from buyerscope.operators.bounded import create_local_table
from buyerscope.sources.tables import read_table
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    get_executed_plan,
    generate_text,
)
from tests.tables import sort_rows, collect_sorted_rows

ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def reference_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = [{index} for index in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2:
            for member in (merged := groups[i] | groups[j]):
                groups[member] = merged
    group_ids = [
        min({rows[member][0] for member in group} - {None}, default=None)
        for group in groups
    ]
    return sort_rows(
        zip((row[0] for row in rows), fingerprints, group_ids, strict=True)
    )


@pytest.mark.parametrize(
    ("radius", "tile_size", "ranges"),
    [(2, 1024, None), (2, 4, 1), (3, 2, 5), (0, 8, 2), (2, 8, 16)],
)
def test_tiled_search_finds_each_pair_within_radius_once(
    spark, radius, tile_size, ranges
):
    rng = random.Random(0)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    for _ in range(400):
        values.append(rng.choice(values) ^ (1 << rng.randrange(64)))
    signed_values = sorted({value - 2**63 for value in values} | {0, -1, 1})
    fingerprints_df = create_local_table(
        spark, [(value,) for value in signed_values], "fingerprint long"
    )
    pairs_df = find_pairs_within_radius(fingerprints_df, radius, tile_size, ranges)
    assert sorted(tuple(sorted(row)) for row in pairs_df.collect()) == [
        (a, b)
        for a, b in combinations(signed_values, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]
    assert not re.search("Cartesian|NestedLoop", get_executed_plan(pairs_df))


def test_all_zero_and_all_one_bit_ranges_produce_no_duplicate_pairs(spark):
    halves = [0, 1, 2**31 - 1, 2**32 - 1]
    signed_values = sorted(
        (high << 32 | low) - (high >> 31 << 64) for high in halves for low in halves
    )
    fingerprints_df = create_local_table(
        spark, [(value,) for value in signed_values], "fingerprint long"
    )
    pairs = find_pairs_within_radius(fingerprints_df, radius=64, ranges=2).collect()
    assert sorted(tuple(sorted(row)) for row in pairs) == list(
        combinations(signed_values, 2)
    )


def test_connected_components_handles_chain_and_star_across_partitions(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(500, 700)),
        (7, 7),
        (None, 800),
    ]
    spark.conf.set(ARROW_BATCH_SIZE_KEY, 3)
    try:
        roots_df = connected_components(
            create_local_table(spark, edges, "a long, b long").repartition(4)
        )
    finally:
        spark.conf.unset(ARROW_BATCH_SIZE_KEY)
    expected = [(n, 0) for n in range(1, 200)] + [
        (n, 500) for n in (*range(501, 700), 999)
    ]
    assert collect_sorted_rows(roots_df) == expected


def test_groups_and_deduplicates_edge_case_rows(spark):
    long_text = generate_text(0, 40_000)
    rows = [
        *EDGE_CASE_ROWS,
        (3, long_text),
        (2, f"{long_text.upper()} more"),
        (None, long_text),
    ]
    rows += [(4, "straße"), (5, "É")]
    corpus_df = documents(spark, rows)
    expected = reference_groups(rows)
    actual = find_near_duplicate_groups(corpus_df).collect()
    assert (
        sort_rows(
            (doc_id, fingerprint % 2**64, root) for doc_id, fingerprint, root in actual
        )
        == expected
    )
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    expected_ids = [None, -7, 2, 4, 5, 900, 903, 904, 905, 906, 906, 2**63 - 1]
    assert [
        doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df, "doc_id")
    ] == expected_ids


def test_empty_input_produces_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0


def test_job_matches_brute_force(spark, tiny):
    expected = reference_groups(
        collect_sorted_rows(read_table(spark, tiny, "documents"), "doc_id", "text")
    )
    assert any(doc_id != root for doc_id, _, root in expected)
    expected_hex = [
        (doc_id, f"{fingerprint:016x}", root) for doc_id, fingerprint, root in expected
    ]
    assert collect_sorted_rows(jobs.simhash_groups(spark, tiny)) == expected_hex
