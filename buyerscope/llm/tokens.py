"""Encode whole texts as token ids, using a tokenizer file from the ``tokenizers`` library."""

from functools import cached_property
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import Model

from buyerscope.llm.batches import split_words

ID_BYTES = 4
# Enough to cache the token ids of about a million words.
MAX_CACHE_BYTES = 24 * 2**20

_SPACING_PROBE = " It's a  test,\tof 12 (odd)\nspacings: \r\n- déjà vu . "


class Encoder:
    """Encodes each text as its token ids followed by ``end_id``, packed as little-endian uint32.

    A tokenizer that discards whitespace gives a word the same ids regardless of context. In that
    case, each worker tokenizes a word once and caches the result, which is several times faster.
    """

    def __init__(self, tokenizer_file: str | Path, end_id: int) -> None:
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._end = _pack_ids([end_id])
        # The cache is two parallel arrays, which take a quarter of the memory of a dict.
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        if self._ignores_spacing:
            ids = self._encode_by_word(texts)
        else:
            ids = pa.array(map(self._text_ids, texts.to_pylist()), pa.binary())
        return pc.binary_join_element_wise(ids, self._end, b"")

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _model(self) -> Model:
        return self._tokenizer.model

    @cached_property
    def _has_only_markers_added(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return not any(token.content.isalpha() for token in added_tokens)

    @cached_property
    def _ignores_spacing(self) -> bool:
        per_word_ids = b"".join(map(self._word_ids, _SPACING_PROBE.split()))
        return per_word_ids == self._text_ids(_SPACING_PROBE)

    def _text_ids(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _word_ids(self, word: str) -> bytes:
        # Fast path: normalization and pre-tokenization dominate runtime but are no-ops for a-z words.
        if (
            word.isascii()
            and word.isalpha()
            and word.islower()
            and self._has_only_markers_added
        ):
            return _pack_ids([token.id for token in self._model.tokenize(word)])
        return self._text_ids(word)

    def _encode_by_word(self, texts: pa.Array) -> pa.Array:
        words, word_counts = split_words(texts)
        encoded = words.dictionary_encode()
        per_word_ids = self._look_up(encoded.dictionary.cast(pa.string())).take(
            encoded.indices
        )
        per_text_ids = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(word_counts)), per_word_ids
        )
        return pc.binary_join(per_text_ids, b"")

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        """Return each word's token ids. Cache misses are tokenized, then cached if they fit."""
        input_indices = (
            pc.index_in(self._known_words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(new_words)
        )
        new_ids = pa.array(
            map(self._word_ids, new_words.to_numpy(zero_copy_only=False)), pa.binary()
        )
        ids = pa.concat_arrays([self._known_ids, new_ids])
        if ids.nbytes <= MAX_CACHE_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, new_words]),
                ids,
            )
        return ids.take(cache_indices)


def _pack_ids(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)
