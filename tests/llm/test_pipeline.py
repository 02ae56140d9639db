import pytest

import corpus_pipeline
from buyerscope.llm.packing import assemble_sequences
from buyerscope.operators.bounded import create_local_table
from buyerscope.sources.scratch import materialize
from buyerscope.sources.tables import read_table
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text
from tests.tables import collect_sorted_rows

FOOTER = "All rights reserved."
BENCHMARK_ITEM = generate_text(999, 30)
CLEAN, SPAM = set(range(40)), set(range(40, 60))
FOOTER_ONLY, COPY, LEAK = 60, 61, 62


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a synthetic corpus with documents for each filter stage to remove; return its path."""
    shared_text = generate_text(998, 80)
    texts = {n: f"{generate_text(n, 150)}\n{shared_text}\n{FOOTER}" for n in CLEAN}
    texts |= {n: f"WIN{n}!!! " * 90 for n in SPAM}
    texts |= {FOOTER_ONLY: shared_text, COPY: generate_text(7, 150).replace(" ", "  ")}
    texts[LEAK] = f"{generate_text(LEAK, 100)} {BENCHMARK_ITEM}"
    tables = {
        "documents": (
            [(n, text, "en", f"site{n % 8}", len(text)) for n, text in texts.items()],
            "doc_id long, text string, lang string, source string, n_chars long",
        ),
        "labels": (
            [(n, int(n in CLEAN)) for n in CLEAN | SPAM],
            "doc_id long, quality int",
        ),
        "benchmark": ([(0, BENCHMARK_ITEM)], "item_id long, text string"),
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, (rows, schema) in tables.items():
        create_local_table(spark, rows, schema).write.parquet(
            str(path / f"{name}.parquet")
        )
    return str(path)


def test_each_stage_removes_only_expected_documents(spark, folder):
    docs_df, removed_ids = read_table(spark, folder, "documents"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, folder), name)
        assert docs_df.dtypes == input_df.dtypes
        removed_ids.append(
            {row.doc_id for row in input_df.join(docs_df, "doc_id", "anti").collect()}
        )
    assert removed_ids == [SPAM, {FOOTER_ONLY}, {COPY}, {LEAK}]
    remaining_rows = docs_df.collect()
    assert [row.doc_id for row in remaining_rows if FOOTER in row.text] == [0]
    assert all(row.n_chars == len(row.text) for row in remaining_rows)


def test_pipeline_packs_clean_documents_into_sequences(spark, folder):
    sequences = assemble_sequences(corpus_pipeline.run(spark, folder)).collect()
    assert sorted(doc_id for row in sequences for doc_id in row.doc_ids) == sorted(
        CLEAN
    )
    assert all(len(row.ids) <= 4 * 4096 for row in sequences)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_tables(spark, folder, name, stage):
    edge_case_df = documents(spark, [*EDGE_CASE_ROWS, (1, generate_text(1, 30_000))])
    result_df = materialize(
        stage(spark, materialize(edge_case_df, "odd"), folder), name
    )
    assert (1,) in collect_sorted_rows(result_df, "doc_id")
    assert (
        stage is corpus_pipeline.pack_sequences
        or result_df.dtypes == edge_case_df.dtypes
    )
    assert (
        stage(spark, materialize(edge_case_df.limit(0), "empty"), folder).count() == 0
    )
