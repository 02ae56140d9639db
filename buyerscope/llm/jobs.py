"""Jobs that run the corpus operators with production settings on a folder of ``<table>.parquet``.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding). Where an operator returns
full texts or token ids, the job reports their digests, so that two runs are cheap to compare.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from buyerscope.llm.attention import AttentionNetwork
from buyerscope.llm.corpus import fold_id, sanitized_text, words
from buyerscope.llm.decontamination import find_contamination
from buyerscope.llm.hamming_search import find_nearest_codes, sign_code
from buyerscope.llm.language import fit_dictionaries, identify_languages
from buyerscope.llm.lines import remove_boilerplate
from buyerscope.llm.markov import fit_randomness
from buyerscope.llm.packing import pack_pieces, tokenize_into_pieces
from buyerscope.llm.quality import MIN_SCORE, fit_quality, score_quality
from buyerscope.llm.secret_scan import RULES, find_secrets, build_labelled_tokens
from buyerscope.llm.sharding import assign_shards
from buyerscope.llm.simhash import find_near_duplicate_groups
from buyerscope.llm.substrings import remove_repeated_passages
from buyerscope.llm.tokens import Encoder
from buyerscope.sources.scratch import materialize
from buyerscope.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
RECORD_HEADER_BYTES = 8
QUERY_ID_STEP = 50


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's position and checksum."""
    pieces = tokenize_into_pieces(
        read_table(spark, data_dir, "documents"), standard_encoder(tokenizer_dir)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets detected in each document.

    Includes match counts per rule, a digest of the rule matches, and all spans detected by either
    the rules or the randomness model.
    """
    documents = read_table(spark, data_dir, "documents")
    findings = find_secrets(documents, fit_randomness(build_labelled_tokens(documents)))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    kinds = [rule.kind for rule in RULES]
    return findings.select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        size(filter_spans("random")).cast("long").alias("n_random"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% of the labelled documents."""
    documents = read_table(spark, data_dir, "documents")
    is_holdout = fold_id(4).eqNullSafe(2)
    predictions = identify_languages(
        documents, fit_dictionaries(documents.filter(~is_holdout))
    )
    return predictions.select(
        "doc_id",
        is_holdout.alias("held_out"),
        col("best_language").alias("lang_pred"),
        "score",
        "margin",
        col("language").alias("lang_accepted"),
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum, for 24 shards of equal row counts."""
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(sanitized_text()).cast("long") + RECORD_HEADER_BYTES).alias(
            "size"
        ),
        crc32(sanitized_text()).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    # Adding a shard reassigns every row, so grown_shard does not apply and is left null.
    assignments = assign_shards(materialize(records, "records"))
    return assignments.withColumn("grown_shard", lit(None).cast("int"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items contained in each document, with up to 20% of words changed."""
    documents, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, items)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def boilerplate_free_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from every document."""
    return remove_boilerplate(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 50th embedding by sign-bit Hamming distance."""
    codes = read_table(spark, data_dir, "embeddings").select(
        col("vec_id").alias("id"), sign_code("embedding").alias("code")
    )
    return find_nearest_codes(codes, codes.filter(col("id") % QUERY_ID_STEP == 0))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on 80% of the labels."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"), quality_network(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        _is_quality_holdout().alias("held_out"),
        "score",
        (col("score") >= MIN_SCORE).cast("int").alias("predicted"),
        "n_passages",
        "top_passage",
        "top_attention",
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in passages repeated from earlier documents and hash the rest."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    digest = sha2(array_join(words("text"), " "), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def quality_network(spark: SparkSession, data_dir: str) -> AttentionNetwork:
    """Fit the quality classifier on the labels in ``data_dir``, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_quality_holdout())
    return fit_quality(read_table(spark, data_dir, "documents"), labels)


def standard_encoder(tokenizer_dir: str | None = None) -> Encoder:
    """Return the encoder used for training runs.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    return Encoder(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), END_ID
    )


def _is_quality_holdout() -> Column:
    return fold_id(5).eqNullSafe(0)
