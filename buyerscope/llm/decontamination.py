"""Benchmark contamination detection using approximate word-level matching.

An item allowed k word edits is split into k + 1 pieces. Each edit affects at most one piece, so
any match within k edits contains a piece unchanged. Candidates are found by hash lookup of exact
piece hits, and the words around each hit are verified with the bit-parallel edit distance of Myers
(1999). There are no false negatives or false positives with respect to the edit limit.

The corpus is scanned without a shuffle. The benchmark is broadcast in blocks of bounded size, and
the corpus is read once per block.
"""

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, octet_length, pmod, size, xxhash64

from buyerscope.llm.batches import (
    mix64,
    group_indices,
    places,
    group_offsets,
    make_text_udf,
    window_hashes,
)
from buyerscope.llm.corpus import (
    broadcast_model,
    repartition_if_small,
    select_texts,
    sanitized_text,
)
from buyerscope.sources.scratch import materialize

ERROR_RATE = 0.2
MIN_ITEM_WORDS = 5
BLOCK_BYTES = 16 * 2**20

_WORD_PATTERN = re.compile(r"\w+")
# Longer pieces are looked up by a prefix of this many words, which yields a superset of their hits.
_KEY_WORDS = 8
# A prefilter on the leading hash bits rejects all but 1/16 of the windows before the binary search.
_SPARE_FILTER_BITS = 4
_MATCH_FIELDS = ("item_id", "item_words", "distance", "start_word", "end_word")


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_item_words: int = MIN_ITEM_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document and matching ``benchmark`` item (``item_id``, ``text``).

    Words are sequences of letters, digits and underscores, compared case-insensitively, so
    punctuation and whitespace are ignored. An item of n words matches with up to
    ``floor(n * error_rate)`` insertions, deletions or substitutions. The output has ``doc_id``,
    ``item_id``, ``item_words``, and the best match's ``distance``, ``start_word`` and exclusive
    ``end_word``. Ties are broken by earliest end, then by shortest span.

    Items with null text or fewer than ``min_item_words`` words, such as "yes", are too generic and
    never match. Items are deduplicated. Duplicate documents and null ids are passed through.
    """
    corpus, matches = select_texts(documents), None
    for match_udf in _build_matchers(
        benchmark, error_rate, min_item_words, block_bytes
    ):
        block_matches = corpus.select("doc_id", inline(match_udf("text")))
        matches = (
            block_matches
            if matches is None
            else materialize(matches, "contamination").unionByName(block_matches)
        )
    return matches


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_item_words: int = MIN_ITEM_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, preserving all columns."""
    clean_df = None
    for match_udf in _build_matchers(
        benchmark, error_rate, min_item_words, block_bytes
    ):
        input_df = (
            repartition_if_small(documents)
            if clean_df is None
            else materialize(clean_df, "decontaminated")
        )
        clean_df = input_df.filter(size(match_udf(sanitized_text())) == 0)
    return clean_df


def find_best_match_end(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """Return the edit distance and earliest end offset of the pattern's best substring match."""
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    # Each column of the DP matrix is stored as bit vectors of its +1 and -1 vertical deltas.
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_or_neg = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = (((match_or_neg & vert_pos) + vert_pos) ^ vert_pos) | match_or_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        vert_neg = (horiz_pos << 1) & diag_zero & full_mask
        vert_pos = ((horiz_neg << 1) | ~(diag_zero | (horiz_pos << 1))) & full_mask
        if distance < best[0]:
            best = distance, end
    return best


class PieceIndex:
    """Index over a block of benchmark items, storing their word ids and sorted piece hashes."""

    def __init__(
        self, items: Sequence[tuple], error_rate: float, min_item_words: int
    ) -> None:
        self._vocabulary: dict[str, int] = {}
        self._ids, self._items = [], []
        for item_id, text in items:
            if len(words := _WORD_PATTERN.findall(text.casefold())) >= max(
                min_item_words, 1
            ):
                vocabulary = self._vocabulary
                word_ids = [
                    vocabulary.setdefault(word, len(vocabulary) + 1) for word in words
                ]
                self._ids.append(item_id)
                self._items.append(np.array(word_ids, np.int32))
        lengths = np.array([len(item) for item in self._items], np.int64)
        self._budgets = np.floor(lengths * error_rate + 1e-9).astype(np.int64)
        piece_counts = self._budgets + 1
        item_idx = group_indices(piece_counts)
        piece_idx = places(piece_counts)
        offset, end = (
            lengths[item_idx] * bound // piece_counts[item_idx]
            for bound in (piece_idx, piece_idx + 1)
        )
        key_widths = np.minimum(end - offset, _KEY_WORDS)
        self._widths = np.unique(key_widths).tolist()
        hashes = mix64(np.concatenate([np.empty(0, np.int32), *self._items]))
        starts = group_offsets(lengths)[item_idx] + offset
        keys = np.zeros(len(item_idx), np.uint64)
        for width in self._widths:
            keys[key_widths == width] = window_hashes(hashes, width)[
                starts[key_widths == width]
            ]
        order = np.argsort(keys)
        self._keys = keys[order]
        self._pieces = np.stack([item_idx, offset], axis=1)[order]
        filter_bits = len(keys).bit_length() + _SPARE_FILTER_BITS
        self._filter = np.zeros(2**filter_bits, bool)
        self._shift = np.uint64(64 - filter_bits)
        self._filter[keys >> self._shift] = True

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the list of matches for each text."""
        encoded_texts = [self._numbers(text) for text in texts.to_pylist()]
        word_counts = np.array([len(word_ids) for word_ids in encoded_texts])
        text_offsets = group_offsets(word_counts)
        hits = self._piece_hits(np.concatenate(encoded_texts))
        matches = [[] for _ in encoded_texts]
        for row, row_hits in enumerate(
            np.split(hits, np.searchsorted(hits[:, 0], text_offsets[1:]))
        ):
            candidates = defaultdict(set)
            for position, low, high in row_hits.tolist():
                for item_idx, offset in self._pieces[low:high].tolist():
                    candidates[item_idx].add(position - int(text_offsets[row]) - offset)
            verified = (
                self._verify(item_idx, encoded_texts[row], starts)
                for item_idx, starts in candidates.items()
            )
            matches[row].extend(chain.from_iterable(verified))
        return pa.array(
            matches, pa.list_(pa.struct(dict.fromkeys(_MATCH_FIELDS, pa.int64())))
        )

    def _numbers(self, text: str) -> np.ndarray:
        """Encode a text as word ids, using 0 for out-of-vocabulary words."""
        words = _WORD_PATTERN.findall(text.casefold())
        return np.fromiter(
            map(self._vocabulary.get, words, repeat(0)), np.int32, len(words)
        )

    def _piece_hits(self, word_ids: np.ndarray) -> np.ndarray:
        """Return each hit's start position and its range in the sorted pieces, in text order."""
        hashes = mix64(word_ids)
        hit_arrays = [np.empty((0, 3), np.int64)]
        for width in self._widths:
            windows = window_hashes(hashes, width)
            positions = np.flatnonzero(self._filter[windows >> self._shift])
            low = self._keys.searchsorted(windows[positions], "left")
            high = self._keys.searchsorted(windows[positions], "right")
            hit_arrays.append(np.stack([positions, low, high], axis=1)[low < high])
        hits = np.concatenate(hit_arrays)
        return hits[np.argsort(hits[:, 0])]

    def _verify(
        self, item_idx: int, word_ids: np.ndarray, candidate_starts: set[int]
    ) -> Iterator[tuple]:
        """Yield the item's best match, if any, near the candidate start positions."""
        pattern = self._items[item_idx].tolist()
        max_edits = int(self._budgets[item_idx])
        regions = []
        for candidate in sorted(candidate_starts):
            start = max(candidate - max_edits, 0)
            end = candidate + len(pattern) + max_edits
            if regions and start <= regions[-1][1]:
                start = regions.pop()[0]
            regions.append((start, end))
        pattern_words = set(pattern)
        best = (max_edits + 1, 0)
        for start, end in regions:
            region = word_ids[start:end].tolist()
            # Each item word missing from the region costs an edit, which prunes most candidates.
            if sum(map(pattern_words.__contains__, region)) >= len(pattern) - max_edits:
                distance, length = find_best_match_end(pattern, region)
                best = min(best, (distance, start + length))
        distance, end = best
        if distance <= max_edits:
            reversed_region = word_ids[max(end - len(pattern) - max_edits, 0) : end][
                ::-1
            ].tolist()
            _, length = find_best_match_end(pattern[::-1], reversed_region)
            yield self._ids[item_idx], len(pattern), distance, end - length, end


def _build_matchers(
    benchmark: DataFrame, error_rate: float, min_item_words: int, block_bytes: int
) -> Iterator[Callable[..., Column]]:
    """Yield one UDF per benchmark block that maps a text to its matches."""
    if not 0 <= error_rate < 1:
        raise ValueError("The error rate must be at least 0 and below 1.")
    items = benchmark.select(
        col("item_id").cast("long"), sanitized_text().alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(octet_length("text") + 8)).first()[0] or 1
    num_blocks = math.ceil(total_bytes / block_bytes)
    return_type = (
        f"array<struct<{', '.join(f'{name} long' for name in _MATCH_FIELDS)}>>"
    )
    for block in range(num_blocks):
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block
        )
        index = PieceIndex(block_items.collect(), error_rate, min_item_words)
        index_bc = broadcast_model(benchmark, index)
        yield make_text_udf(
            lambda texts, index_bc=index_bc: index_bc.value.search(texts), return_type
        )
