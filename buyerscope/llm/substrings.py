"""Cross-document substring deduplication using relative Lempel-Ziv parsing.

Documents with smaller ids form the *reference* (Kuruppu, Puglisi and Zobel, 2010). It is split into
blocks of bounded size, each indexed by its windows of ``min_words`` words. A text is factored
greedily against a block (see ``factoring``), taking the longest match from the first window found
in the index. A greedy split can miss a match that straddles it, so parsing resumes with the windows
that cross the factor's boundary. Factors of at least ``min_words`` words become spans to remove.

``window_directory`` routes each segment to only the blocks it needs, which avoids a cross join and
gives the same result as parsing against every block. Factors are verified word for word, so a hash
collision never causes a false positive; at worst, with a probability of one in 2**64 per pair of
windows, a duplicate is missed.
"""

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from buyerscope.llm.batches import split_words, text_slices
from buyerscope.llm.corpus import (
    WORD_PATTERN,
    materialize_with_shuffle_cleanup,
    parallelism,
    row_key,
    select_texts,
    words,
)
from buyerscope.llm.factoring import FACTOR_COLUMNS, factor_excerpts
from buyerscope.llm.window_directory import SizingConfig, find_routes
from buyerscope.operators.skew import salted_join

MIN_WORDS = 13

# Number of consecutive segments of a reference document assigned to the same block.
_SEGMENTS_PER_GROUP = 64
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long,"
    " spans array<struct<start long, end long>>"
)


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    sizing: SizingConfig = SizingConfig(),
) -> DataFrame:
    """Remove passages that also appear in a document with a smaller id.

    Returns ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed`` and ``spans`` for every row.

    A word is removed if it lies in a window of ``min_words`` words that also occurs in the original
    text of a document with a smaller id. Words are split on ASCII whitespace and compared exactly.
    Spans are zero-based word offsets with exclusive ends; their trailing whitespace is removed too.

    Null text is treated as empty. Repeats within a document are kept, and rows with the same id are
    not deduplicated against each other. Rows with null ids are excluded from matching.
    """
    factors = find_repeated_factors(documents, min_words, sizing)
    key = struct(col("doc_id").alias("id"), col("text_hash").alias("hash")).alias("key")
    span = struct("start", (col("start") + col("length")).alias("end"))
    spans = factors.groupBy(key).agg(sort_array(collect_set(span)).alias("spans"))
    rows = select_texts(documents).withColumn("key", row_key())
    with_spans = rows.join(spans.hint("shuffle_hash"), "key", "left")
    return with_spans.select("doc_id", "text", "spans").mapInArrow(
        _remove_spans_from_batches, _RESULT_SCHEMA
    )


def find_repeated_factors(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    sizing: SizingConfig = SizingConfig(),
) -> DataFrame:
    """Return the factors of at least ``min_words`` words that match an earlier document.

    ``doc_id`` and ``text_hash`` identify the row. Its ``length`` words from ``start`` equal those
    from ``source_start`` in document ``source_id``. Factors may overlap, and a long passage is
    split across several factors.
    """
    if min_words < 1:
        raise ValueError("A repeated passage needs at least one word.")
    corpus = select_texts(documents).filter("doc_id IS NOT NULL")
    routes = find_routes(corpus, min_words, sizing)
    excerpts = _extract_excerpts(
        corpus,
        _build_segment_requests(routes, sizing),
        min_words,
        sizing.segment_windows,
    )

    def factor_group(group: pa.Table) -> pa.Table:
        return factor_excerpts(group, min_words)

    schema = ", ".join(f"{name} long" for name in FACTOR_COLUMNS)
    factors = excerpts.groupBy("block", "shard").applyInArrow(factor_group, schema)
    return materialize_with_shuffle_cleanup(factors, "factors")


def _build_segment_requests(routes: DataFrame, sizing: SizingConfig) -> DataFrame:
    """List the blocks that need each document's segments, as reference text or as text to parse.

    Hot blocks are replicated to several shards, and the segments to parse are spread across them.
    """
    per_task = sizing.segments_per_task
    n_blocks = max(math.ceil(routes.count() / per_task), parallelism(routes))
    block_expr = f"pmod(xxhash64(source_id, source_segment DIV {_SEGMENTS_PER_GROUP}), {n_blocks}) AS block"
    targets = routes.selectExpr("doc_id", "segment", block_expr).distinct()
    references = routes.selectExpr(
        "source_id AS doc_id", "source_segment AS segment", block_expr
    )
    shard_counts = targets.groupBy("block").agg(
        ceil(count("*") / per_task).alias("shards")
    )
    segments = targets.withColumn("is_reference", lit(False)).unionByName(
        references.distinct().withColumn("is_reference", lit(True))
    )
    requests = collect_list(struct("segment", "block", "shards", "is_reference"))
    sharded = salted_join(
        segments, shard_counts, ["block"], counts=references.groupBy("block").count()
    )
    return sharded.groupBy("doc_id").agg(requests.alias("wanted"))


def _extract_excerpts(
    corpus: DataFrame, requests: DataFrame, window_size: int, stride: int
) -> DataFrame:
    """Return each requested segment's text and ``first`` word offset, once per task that needs it."""

    def with_text(request: Column) -> Column:
        segment_words = F.slice(
            "words",
            (request["segment"] * stride + 1).cast("int"),
            stride + window_size - 1,
        )
        return request.withField("text", array_join(segment_words, " "))

    requested_docs = corpus.join(requests.hint("shuffle_hash"), "doc_id").select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        words("text").alias("words"),
        "wanted",
    )
    excerpts = requested_docs.select(
        "doc_id", "text_hash", inline(transform("wanted", with_text))
    )
    return excerpts.selectExpr(
        "block",
        "explode(if(is_reference, sequence(0, shards - 1),"
        " array(pmod(xxhash64(doc_id, segment), shards)))) AS shard",
        "is_reference",
        "doc_id",
        "text_hash",
        f"segment * {stride} AS first",
        "text",
    )


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            ids, chunk, factors = batch[row_slice].columns
            spans = [
                _merge_factor_spans(row_factors or [])
                for row_factors in factors.to_pylist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": ids,
                    "text": pa.array(
                        map(_remove_spans, chunk.to_pylist(), spans), chunk.type
                    ),
                    "n_words": split_words(chunk)[1],
                    "n_removed": [
                        sum(end - start for start, end in row_spans)
                        for row_spans in spans
                    ],
                    "spans": pa.array(spans, _SPANS_TYPE),
                }
            )


def _merge_factor_spans(factors: list[dict]) -> list[tuple[int, int]]:
    spans = []
    for factor in factors:
        start, end = factor["start"], factor["end"]
        if spans and start <= spans[-1][1]:
            start, prev_end = spans.pop()
            end = max(end, prev_end)
        spans.append((start, end))
    return spans


def _remove_spans(text: str, spans: list[tuple[int, int]]) -> str:
    if not spans:
        return text
    word_offsets = [*map(re.Match.start, re.finditer(WORD_PATTERN, text)), len(text)]
    bounds = [0, *(word_offsets[index] for span in spans for index in span), len(text)]
    return "".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    )
