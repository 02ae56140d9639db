"""Greedy relative Lempel-Ziv factorization against a single reference block, run per task."""

import numpy as np
import pyarrow as pa

from buyerscope.llm.batches import (
    mix64,
    group_indices,
    split_words,
    group_offsets,
    window_hashes,
)

FACTOR_COLUMNS = ("doc_id", "text_hash", "start", "length", "source_id", "source_start")


def factor_excerpts(excerpts: pa.Table, width: int) -> pa.Table:
    """Return the factors of at least ``width`` words as a table with ``FACTOR_COLUMNS``.

    An excerpt is the ``text`` of a document, identified by ``doc_id`` and ``text_hash``, starting
    at word offset ``first``. Excerpts flagged ``is_reference`` form the reference block, and the
    rest are parsed against it. Each factor is the longest match in a document with a smaller id,
    with ties broken by earliest position. Parsing resumes at the first window that extends past
    the end of the factor.
    """
    excerpts = excerpts.sort_by([("doc_id", "ascending"), ("first", "ascending")])
    words, counts = split_words(excerpts["text"].combine_chunks())
    word_rows = group_indices(counts)
    ids = excerpts["doc_id"].to_numpy()
    offsets = group_offsets(counts)
    is_reference = excerpts["is_reference"].to_numpy()[word_rows]
    index = _WindowIndex(
        words.dictionary_encode().indices.to_numpy(), counts, is_reference, width
    )
    # Excerpts are sorted by id, so each can match any words before the start of its own document.
    search_limits = offsets[ids.searchsorted(ids)]
    seeds, sources = index.known_windows()
    is_earlier = sources < search_limits[word_rows[seeds]]
    seeds = seeds[is_earlier]
    sources = sources[is_earlier]
    factors, i = [], 0
    while i < len(seeds):
        pos = seeds[i]
        src_pos, length = index.longest_match(
            pos, sources[i], search_limits[word_rows[pos]]
        )
        if length >= width:
            factors.append((pos, src_pos, length))
        i = max(seeds.searchsorted(pos + length - width + 1), i + 1)
    pos, src_pos, length = np.array(factors, np.int64).reshape(-1, 3).T
    shift = excerpts["first"].to_numpy() - offsets
    row, src_row = word_rows[pos], word_rows[src_pos]
    text_hash = excerpts["text_hash"].to_numpy()[row]
    columns = [
        ids[row],
        text_hash,
        pos + shift[row],
        length,
        ids[src_row],
        src_pos + shift[src_row],
    ]
    return pa.table(columns, names=FACTOR_COLUMNS)


class _WindowIndex:
    """Hash index of reference window positions over the concatenated word ids of all excerpts."""

    def __init__(
        self,
        symbols: np.ndarray,
        counts: np.ndarray,
        is_reference: np.ndarray,
        width: int,
    ) -> None:
        self._symbols, self._width = symbols, width
        self._room = np.repeat(np.cumsum(counts), counts) - np.arange(len(symbols))
        self._hashes = window_hashes(mix64(symbols), width)
        self._asked = np.flatnonzero((self._room >= width) & ~is_reference)
        ref_positions = np.flatnonzero((self._room >= width) & is_reference)
        self._places = ref_positions[
            np.argsort(self._hashes[ref_positions], kind="stable")
        ]
        self._keys = self._hashes[self._places]

    def known_windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of target windows found in the reference and their first matches."""
        hashes = self._hashes[self._asked]
        key_idx = np.minimum(self._keys.searchsorted(hashes), len(self._keys) - 1)
        is_match = self._keys[key_idx] == hashes
        return self._asked[is_match], self._places[key_idx[is_match]]

    def longest_match(
        self, pos: int, src_pos: int, search_limit: int
    ) -> tuple[int, int]:
        """Return the position and length of the longest match before ``search_limit``.

        ``src_pos`` is the position of the earliest match.
        """
        length = self._common_length(pos, src_pos)
        while self._width <= length < self._room[pos]:
            candidates = self._matches_beyond(pos, length, search_limit)
            if (
                not len(candidates)
                or (new_len := self._common_length(pos, candidates[0])) <= length
            ):
                break
            src_pos, length = candidates[0], new_len
        return src_pos, length

    def _common_length(self, pos: int, src_pos: int) -> int:
        max_len = min(self._room[pos], self._room[src_pos])
        mismatches = (
            self._symbols[pos : pos + max_len]
            != self._symbols[src_pos : src_pos + max_len]
        )
        return mismatches.argmax() if mismatches.any() else max_len

    def _matches_beyond(self, pos: int, length: int, search_limit: int) -> np.ndarray:
        """Return the positions whose window hashes match for more than ``length`` words.

        Any such match must contain the window ending at the next word. Checking that window first
        usually eliminates every candidate.
        """
        last_offset = length - self._width + 1
        last_hash = self._hashes[pos + last_offset]
        low, high = (
            self._keys.searchsorted(last_hash, side) for side in ("left", "right")
        )
        matches = self._places[low:high]
        if len(matches):
            matches = (
                matches[(matches >= last_offset) & (matches < search_limit)]
                - last_offset
            )
            matches = matches[self._room[matches] > length]
            for offset in range(0, last_offset, self._width):
                matches = matches[
                    self._hashes[matches + offset] == self._hashes[pos + offset]
                ]
        return matches
