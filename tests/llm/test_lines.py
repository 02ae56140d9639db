from pyspark.sql.functions import array_join, col, lit, sequence

from buyerscope.llm import jobs, jobs_sql
from buyerscope.llm.lines import (
    extract_line_occurrences,
    remove_boilerplate,
    find_boilerplate_lines,
    clean_documents,
)
from buyerscope.sources.tables import read_table
from tests.llm.samples import EDGE_CASE_ROWS, assert_no_python_udfs, documents
from tests.tables import assert_matches_sql, sort_rows, collect_sorted_rows

ROWS = [
    (1, "Menu\nfirst story\n\nlocal footer", None, "a"),
    (2, " Menu\r\nsecond story\n\nMenu\nlocal footer", None, "b"),
    (3, "Menu\n", None, "c"),
    (4, "local footer\nmenu", None, "a"),
    (4, "local footer\nmenu", None, "a"),
    (None, "Menu\nlocal footer", None, None),
    (5, None, None, "d"),
]


def test_removes_lines_by_distinct_site_count_not_occurrence_count(spark):
    assert collect_sorted_rows(
        remove_boilerplate(documents(spark, ROWS), min_sites=3)
    ) == [
        (None, "local footer", 2, 1),
        (1, "first story\n\nlocal footer", 4, 1),
        (2, "second story\n\nlocal footer", 5, 2),
        (3, "", 2, 1),
        (4, "local footer\nmenu", 2, 0),
        (4, "local footer\nmenu", 2, 0),
        (5, None, 0, 0),
    ]


def test_keeps_first_occurrence_and_drops_emptied_documents(spark):
    corpus_df = documents(spark, ROWS + EDGE_CASE_ROWS)
    cleaned_df = clean_documents(corpus_df, min_sites=3, keep_first=True)
    modified_rows = [(None, "local footer"), (2, "second story\n\nlocal footer")]
    unchanged_rows = [row[:2] for row in ROWS if row[0] in (1, 4, 5)]
    assert cleaned_df.columns == corpus_df.columns
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == sort_rows(
        modified_rows + unchanged_rows + EDGE_CASE_ROWS
    )


def test_uses_exact_counts_instead_of_sketch_estimates_near_threshold(spark):
    # Site s contains lines s through 1000, so line n appears on exactly n sites.
    text = array_join(sequence("id", lit(1000)).cast("array<string>"), "\n").alias(
        "text"
    )
    corpus_df = spark.range(1, 1001).select(col("id").alias("doc_id"), text, "id")
    boilerplate_df = find_boilerplate_lines(
        extract_line_occurrences(corpus_df, "id"), min_sites=400, sketch_bits=8
    )
    assert boilerplate_df.count() == 601
    assert 0 < boilerplate_df.filter("is_exact").count() < 300
    first_doc = (
        remove_boilerplate(corpus_df, 400, site="id", sketch_bits=8)
        .filter("doc_id = 1")
        .first()
    )
    assert first_doc.text.split() == [str(number) for number in range(1, 400)]


def test_handles_long_document_and_empty_table(spark):
    rows = [(1, "Menu\nown\n" * 100_000, None, "a"), (2, "Menu", None, "b")]
    cleaned_df = clean_documents(documents(spark, rows), min_sites=2)
    assert collect_sorted_rows(cleaned_df, "text") == [("own\n" * 100_000,)]
    assert remove_boilerplate(documents(spark, [])).count() == 0


def test_job_matches_reference_sql_without_python_udfs(spark, small):
    cleaned_df = jobs.boilerplate_free_texts(spark, small)
    assert_matches_sql(cleaned_df, jobs_sql.BOILERPLATE_FREE_TEXTS, small)
    assert_no_python_udfs(cleaned_df)
    assert_no_python_udfs(
        extract_line_occurrences(read_table(spark, small, "documents"))
    )
