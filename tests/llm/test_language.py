import random
import zlib

import pytest
from pyspark.sql.functions import col, when

from buyerscope.llm import jobs
from buyerscope.llm.language import (
    LanguageDictionaries,
    fit_dictionaries,
    identify_languages,
)
from buyerscope.sources.tables import read_table
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text
from tests.tables import collect_sorted_rows

VOCABULARIES = {
    "aa": generate_text(0, 300).split(),
    "xx": generate_text(1, 300).split(),
}


def generate_language_text(lang, seed, num_words):
    return " ".join(random.Random(seed).choices(VOCABULARIES[lang], k=num_words))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, generate_language_text(lang, n, 200), lang)
        for n, lang in enumerate(["aa", "xx"] * 40)
    ]
    return documents(
        spark, [*rows, *EDGE_CASE_ROWS, (80, None, "none"), (81, "123", "digits")]
    )


def test_sample_is_bounded_and_independent_of_partitioning(labelled):
    dictionaries = fit_dictionaries(labelled, passages_per_language=3)
    assert {lang: len(content) for lang, content in dictionaries.contents.items()} == {
        "aa": 1540,
        "xx": 1540,
    }
    assert (
        fit_dictionaries(labelled.repartition(7), passages_per_language=3)
        == dictionaries
    )


def test_classifies_full_text_and_rejects_low_margin_predictions(spark, labelled):
    rows = [
        (1, generate_language_text("aa", 100, 30).upper()),
        (
            2,
            f"{generate_language_text('aa', 101, 5_000)} {generate_language_text('xx', 102, 60_000)}",
        ),
        (3, "Ωμέγα"),
        (4, "12 + 30 = 42"),
    ]
    predictions_df = identify_languages(
        documents(spark, rows + EDGE_CASE_ROWS), fit_dictionaries(labelled)
    )
    results = collect_sorted_rows(
        predictions_df, "doc_id", "best_language", "language", "score"
    )
    by_id = {doc_id: rest for doc_id, *rest in results}
    assert len(results) == len(rows + EDGE_CASE_ROWS) and all(
        0 <= row[3] <= 1 for row in results
    )
    assert by_id[1][:2] == ["aa", "aa"] and by_id[2][:2] == ["xx", "xx"]
    assert by_id[3] == ["aa", "und", 0.5]
    assert by_id[4] == by_id[900] == by_id[901] == ["und", "und", 0.0]


def test_handles_empty_input_and_single_language(spark):
    empty_df = documents(spark, [])
    single_doc_df = documents(spark, [(1, "text")])
    assert collect_sorted_rows(
        identify_languages(single_doc_df, fit_dictionaries(empty_df)), "language"
    ) == [("und",)]
    single_language = LanguageDictionaries({"aa": b"a"})
    assert collect_sorted_rows(
        identify_languages(single_doc_df, single_language), "language", "score"
    ) == [("aa", 1.0)]
    assert identify_languages(empty_df, single_language).count() == 0


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, small, tmp_path
):
    corpus_df = read_table(spark, small, "documents")
    true_labels = dict(collect_sorted_rows(corpus_df, "doc_id", "lang"))
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    corrupted_label = when(col("doc_id").isin(held_out_ids), "wrong").otherwise(
        col("lang")
    )
    corpus_df.withColumn("lang", corrupted_label).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    predictions = (
        jobs.document_languages(spark, str(tmp_path)).filter("held_out").collect()
    )
    assert {row.doc_id for row in predictions} == held_out_ids
    assert sum(
        row.lang_pred == true_labels[row.doc_id] for row in predictions
    ) >= 0.97 * len(predictions)
