"""A document quality classifier that uses attention pooling over all passages of a document.

Each text is split into passages of roughly equal length. Passage features are histograms of bytes,
hashed words, word lengths and n-gram repetitions. The network in ``attention`` is fitted on a
bounded sample of labelled documents, and then scores the corpus without a shuffle.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, octet_length

from buyerscope.llm.attention import AttentionNetwork, TrainingConfig, fit_network
from buyerscope.llm.batches import (
    hash_words,
    group_indices,
    places,
    run_lengths,
    split_words,
    group_offsets,
    make_text_udf,
    window_hashes,
)
from buyerscope.llm.corpus import (
    bounded_sample,
    repartition_if_small,
    select_texts,
    sanitized_text,
)
from buyerscope.sources.scratch import materialize

MIN_SCORE = 0.3
PASSAGE_WORDS = 64

_BYTE_VALUES = 256
_WORD_BUCKETS = 128
_WORD_LENGTHS = 16
_REPEAT_WIDTHS = (1, 2, 3)
_REPEAT_LEVELS = 4
NUM_FEATURES = (
    _BYTE_VALUES
    + _WORD_BUCKETS
    + _WORD_LENGTHS
    + len(_REPEAT_WIDTHS) * _REPEAT_LEVELS
    + 1
)

_PREDICTION_SCHEMA = (
    "struct<score double, n_passages long, top_passage long, top_attention double>"
)


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    *,
    max_documents: int = 4000,
    max_bytes: int = 16 * 2**20,
    training: TrainingConfig = TrainingConfig(),
) -> AttentionNetwork:
    """Fit the classifier on documents whose ``doc_id`` has a ``label_col`` of 0 or 1 in ``labels``.

    The sample contains whole documents, up to ``max_documents`` and ``max_bytes`` of text. Null ids
    and labels are ignored. Rows are deduplicated by id, using the mean label and the first text in
    sort order. With no training examples, every score is 0.5.
    """
    doc_labels = labels.filter(col(label_col).isNotNull()).groupBy("doc_id")
    doc_labels = doc_labels.agg(avg(col(label_col).cast("double")).alias("target"))
    matched = doc_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    sampled = broadcast(bounded_sample(matched, max_documents, training.seed))
    examples = documents.select("doc_id", sanitized_text().alias("text")).join(
        sampled, "doc_id"
    )
    examples = examples.groupBy("place", "target").agg(F.min("text").alias("text"))
    examples = materialize(examples, "quality-sample")
    selected, remaining_bytes = [], max_bytes
    for rank, size in sorted(examples.select("place", octet_length("text")).collect()):
        if size <= remaining_bytes:
            selected.append(rank)
            remaining_bytes -= size
    within_budget = (
        col("place").isin(selected) if len(selected) < examples.count() else lit(True)
    )
    encode = make_text_udf(_serialize_bags, "binary")
    bags = repartition_if_small(examples.filter(within_budget)).select(
        "place", "target", encode("text")
    )
    rows = sorted(bags.collect())
    passages = np.frombuffer(b"".join(row[2] for row in rows), np.float16).reshape(
        -1, NUM_FEATURES
    )
    bag_sizes = np.array(
        [len(row[2]) // (NUM_FEATURES * passages.itemsize) for row in rows], np.int64
    )
    targets = np.array([row.target for row in rows])
    return fit_network(passages.astype(np.float32), bag_sizes, targets, training)


def score_quality(documents: DataFrame, network: AttentionNetwork) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``n_passages``, ``top_passage`` and ``top_attention``.

    ``top_passage`` is the zero-based index of the first passage with the highest attention weight.
    A null or blank text is one passage with all-zero features. Rows are scored independently, so
    duplicate rows and null ids pass through.
    """
    scored = select_texts(documents).select(
        "doc_id", _predict_quality(network, col("text")).alias("verdict")
    )
    return scored.select("doc_id", "verdict.*")


def drop_low_quality(
    documents: DataFrame, network: AttentionNetwork, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with all their columns."""
    return repartition_if_small(documents).filter(
        _predict_quality(network, sanitized_text())["score"] >= min_score
    )


def encode_passages(chunk: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the passage feature matrix for a chunk of texts, and the passage count per text."""
    words, word_counts = split_words(chunk)
    bag_sizes = np.maximum(-(-word_counts // PASSAGE_WORDS), 1)
    text_ids = group_indices(word_counts)
    n_passages = bag_sizes.sum()
    passage_ids = (
        group_offsets(bag_sizes)[text_ids]
        + places(word_counts) * bag_sizes[text_ids] // word_counts[text_ids]
    )
    lengths = pc.binary_length(words).to_numpy()
    hashes = hash_words(words)
    word_bytes = np.frombuffer(words.buffers()[2] or b"", np.uint8, lengths.sum())

    def sqrt_frequencies(
        rows: np.ndarray, values: np.ndarray, n_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            rows * n_bins + values, minlength=n_passages * n_bins
        ).reshape(n_passages, n_bins)
        return np.sqrt(
            counts / np.maximum(counts.sum(axis=1, keepdims=True), 1), dtype=np.float32
        )

    features = [
        sqrt_frequencies(np.repeat(passage_ids, lengths), word_bytes, _BYTE_VALUES),
        sqrt_frequencies(
            passage_ids, hashes.view(np.int64) % _WORD_BUCKETS, _WORD_BUCKETS
        ),
        sqrt_frequencies(
            passage_ids, np.minimum(lengths, _WORD_LENGTHS) - 1, _WORD_LENGTHS
        ),
        *(
            sqrt_frequencies(
                *_count_ngram_repeats(passage_ids, hashes, n), _REPEAT_LEVELS
            )
            for n in _REPEAT_WIDTHS
        ),
        np.bincount(passage_ids, minlength=n_passages)[:, None] / PASSAGE_WORDS,
    ]
    return np.hstack(features, dtype=np.float32), bag_sizes


def _count_ngram_repeats(
    passage_ids: np.ndarray, hashes: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word n-gram's passage id and capped count of earlier occurrences in that passage."""
    ngrams = window_hashes(hashes, n).view(np.int64)
    start_passages = passage_ids[: len(ngrams)]
    keys = np.sort(
        ((start_passages << 32) | (ngrams & 0xFFFFFFFF))[
            start_passages == passage_ids[n - 1 :]
        ]
    )
    return keys >> 32, np.minimum(places(run_lengths(keys)), _REPEAT_LEVELS - 1)


def _serialize_bags(chunk: pa.Array) -> pa.Array:
    passages, bag_sizes = encode_passages(chunk)
    bags = np.split(passages.astype(np.float16), group_offsets(bag_sizes)[1:])
    return pa.array([bag.tobytes() for bag in bags], pa.binary())


def _predict_quality(network: AttentionNetwork, text: Column) -> Column:
    def predict_chunk(chunk: pa.Array) -> pa.Array:
        passages, bag_sizes = encode_passages(chunk)
        scores, attention = network.predict(passages, bag_sizes)
        top_indices = np.lexsort((-attention, group_indices(bag_sizes)))[
            group_offsets(bag_sizes)
        ]
        names = ["score", "n_passages", "top_passage", "top_attention"]
        columns = [
            scores,
            bag_sizes,
            top_indices - group_offsets(bag_sizes),
            attention[top_indices],
        ]
        return pa.StructArray.from_arrays(columns, names)

    return make_text_udf(predict_chunk, _PREDICTION_SCHEMA)(text)
