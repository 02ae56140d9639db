"""Executor-side array helpers for processing text in chunks of a few megabytes."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

CHUNK_BYTES = 4 * 2**20

# SplitMix64 constants: the odd increment, then the (shift, multiplier) pairs.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``. Oversized items get their own."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(cumulative_sizes):
        offset = cumulative_sizes[start - 1] if start else 0
        stop = max(
            int(np.searchsorted(cumulative_sizes, offset + limit, side="right")),
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    return bounded_slices(pc.binary_length(texts).to_numpy(), chunk_bytes)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES // 4,
) -> Callable[..., Column]:
    """Build an Arrow UDF from a function that maps a chunk of non-null texts to one value each."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        results = [func(texts[rows]) for rows in text_slices(texts, chunk_bytes)]
        # Workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    return arrow_udf(apply_in_chunks, return_type)


def as_bytes(strings: pa.Array) -> np.ndarray:
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and the word count per text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    text_indices = group_indices(pc.list_value_length(word_lists).to_numpy())
    return words.filter(non_empty), np.bincount(
        text_indices[non_empty], minlength=len(texts)
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across tasks."""
    encoded = words.dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(encoded.dictionary)), np.uint64
    )
    return hashes[encoded.indices.to_numpy()]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.astype(np.uint64) + np.uint64(_GOLDEN_GAMMA)
    for shift, multiplier in _MIX_STEPS:
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes, indexed by start position."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        combined ^= combined >> np.uint64(32)
        combined *= np.uint64(_GOLDEN_GAMMA)
        combined += hashes[offset : offset + num_windows]
    return combined


def group_offsets(group_sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each group, given the sizes of contiguous groups."""
    return np.cumsum(group_sizes, dtype=np.int64) - group_sizes


def group_indices(group_sizes: np.ndarray) -> np.ndarray:
    """Return the group index of each item, given the sizes of contiguous groups."""
    return np.repeat(np.arange(len(group_sizes)), group_sizes)


def places(group_sizes: np.ndarray) -> np.ndarray:
    """Return each item's position within its group, given the sizes of contiguous groups."""
    return np.arange(group_sizes.sum()) - np.repeat(
        group_offsets(group_sizes), group_sizes
    )


def run_lengths(values: np.ndarray) -> np.ndarray:
    """Return the length of each run of consecutive equal values."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return (
        np.diff(boundaries, prepend=0, append=len(values))
        if len(values)
        else boundaries
    )
