"""Five-stage pipeline that turns raw documents into packed training tokens.

Each stage takes a Spark session, the previous stage's output, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All but the last preserve their input columns,
regardless of name. Empty input produces empty output, and null text is treated as an empty string.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from buyerscope.llm.corpus import materialize_with_shuffle_cleanup
from buyerscope.llm.decontamination import drop_contaminated
from buyerscope.llm.jobs import quality_network, standard_encoder
from buyerscope.llm.lines import clean_documents
from buyerscope.llm.packing import pack_pieces, tokenize_into_pieces
from buyerscope.llm.quality import drop_low_quality
from buyerscope.llm.simhash import drop_near_duplicates
from buyerscope.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality classifier, or all documents if there are no labels.

    Only the text is scored, so duplicates get the same result and nulls elsewhere have no effect.
    """
    return drop_low_quality(docs, quality_network(spark, sf_dir))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by five or more sources and recompute ``n_chars``.

    Each line is kept in the document with the lowest ID that contains it, including duplicate
    rows, so widely copied text is not lost entirely. Documents left empty are dropped. Null
    sources do not count towards the threshold.
    """
    cleaned = clean_documents(docs, keep_first=True)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID (nulls last) in each group of near-duplicates.

    Identical rows count as duplicates, as do all texts that contain no words.
    """
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, based only on each row's text."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's pieces with token ``ids`` and positions, for ``assemble_sequences``."""
    pieces = tokenize_into_pieces(docs, standard_encoder())
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_with_shuffle_cleanup(stage(spark, docs, sf_dir), name)
    return docs
