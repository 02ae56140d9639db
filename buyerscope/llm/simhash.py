"""Near-duplicate detection with SimHash (Charikar, 2002) and an exact, tiled Hamming search.

Distinct fingerprints are grouped into *tiles* of bounded size by their popcounts over a few bit
ranges. Flipping a bit changes one popcount by one, so two tiles whose popcounts differ by more than
the radius contain no match. Such tile pairs are never enumerated: each tile looks up only the
popcounts within the radius. The remaining pairs are compared exhaustively with XOR and popcount.
Larger corpora use more ranges, which keeps the work per fingerprint nearly constant. The number of
ranges and the tile size never affect the result. A tile's popcounts are packed into one mixed-radix
long, so computing a neighbour's key takes one addition and the join key is eight bytes.

Exact duplicates skew the fingerprint key, and near duplicates skew the popcount and component keys.
Joins on these keys are salted to spread the tile pairs and rows of a hot key across tasks.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    pmod,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from buyerscope.functions.constants import decode
from buyerscope.llm.batches import as_bytes, make_text_udf
from buyerscope.llm.components import connected_components
from buyerscope.llm.corpus import to_keyed_rows, row_key, select_texts
from buyerscope.operators.skew import salted_join
from buyerscope.sources.scratch import materialize

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
RADIUS = 2
TILE_SIZE = 1024

_MAX_RANGES = 16
_VOTES_PER_STEP = 2**15
# Shuffling a fingerprint to another tile takes about as long as this many comparisons.
_SHUFFLE_COST = 200


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints within Hamming distance ``radius`` are connected, and ``component_id`` is the
    smallest id in the connected component. Texts without words have fingerprint 0 and are matched
    like any other. Duplicate rows are preserved. Rows with null ids are matched too, but
    ``component_id`` is null only if every id in the component is null.
    """
    fingerprints, distinct = _fingerprint_documents(documents, shingle_words)
    return salted_join(
        fingerprints,
        _group_fingerprints(distinct, radius),
        ["fingerprint"],
        counts=distinct,
    ).select(
        col("key.id").alias("doc_id"),
        "fingerprint",
        col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep exactly one full row per near-duplicate group, choosing the smallest id (nulls last)."""
    _, distinct = _fingerprint_documents(documents, shingle_words)
    canonical_keys = (
        _group_fingerprints(distinct, radius)
        .filter("is_root")
        .select(col("first").alias("key"))
    )
    canonical_rows = to_keyed_rows(documents).join(
        canonical_keys.hint("shuffle_hash"), "key", "left_semi"
    )
    return canonical_rows.dropDuplicates(["key"]).select("row.*")


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a text's 64-bit SimHash as a long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Only A-Z are
    lower-cased. A text with fewer than ``shingle_words`` words is treated as one shingle.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    def fingerprint_chunk(chunk: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(data, shingle_words) for data in as_bytes(chunk)],
            pa.int64(),
        )

    return make_text_udf(fingerprint_chunk, "long")(coalesce(text, lit("")))


def find_pairs_within_radius(
    fingerprints: DataFrame,
    radius: int = RADIUS,
    tile_size: int = TILE_SIZE,
    ranges: int | None = None,
) -> DataFrame:
    """Return each pair (``one``, ``other``) within Hamming distance ``radius`` exactly once.

    The input fingerprints must be distinct.
    """
    if not 0 <= radius <= BITS:
        raise ValueError(f"The radius must be from 0 to {BITS} bits.")
    if ranges is not None and not 1 <= ranges <= _MAX_RANGES:
        raise ValueError(f"There must be from 1 to {_MAX_RANGES} ranges.")
    ranges = ranges or _choose_range_count(fingerprints.count(), radius)
    tiles = materialize(_build_tiles(fingerprints, ranges, tile_size), "tiles")
    offsets = [
        offset
        for offset in _neighbour_key_offsets(_range_widths(ranges), radius)
        if offset >= 0
    ]
    exploded = tiles.select(
        "*", explode(decode(str(offsets), "array<long>")).alias("step")
    )
    probes = exploded.selectExpr(
        "counts + step AS counts",
        "if(step = 0, part, -1) AS from_part",
        "members AS visitors",
    )
    pairs = salted_join(tiles, probes, ["counts"], rows_per_salt=1).filter(
        "from_part <= part"
    )
    candidates = pairs.selectExpr("visitors", "members", "from_part = part AS is_same")
    return candidates.mapInArrow(
        partial(_compare_tiles, radius), "one long, other long"
    )


def _fingerprint_documents(
    documents: DataFrame, shingle_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints, and the distinct ones with their ``first`` row and ``count``."""
    columns = row_key().alias("key"), fingerprint("text", shingle_words).alias(
        "fingerprint"
    )
    fingerprints = materialize(select_texts(documents).select(*columns), "fingerprints")
    first = F.min(struct(isnull("key.id").alias("is_nameless"), "key")).alias("first")
    distinct = fingerprints.groupBy("fingerprint").agg(first, count("*").alias("count"))
    return fingerprints, materialize(distinct, "distinct-fingerprints")


def _group_fingerprints(distinct: DataFrame, radius: int) -> DataFrame:
    """Return each distinct fingerprint with its group's ``first`` row key and an ``is_root`` flag."""
    roots = connected_components(find_pairs_within_radius(distinct, radius))
    with_roots = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = with_roots.withColumn("root", coalesce("root", "fingerprint"))
    canonical_keys = with_roots.groupBy("root").agg(
        F.min("first")["key"].alias("first")
    )
    members = with_roots.select("fingerprint", "root")
    component_sizes = roots.groupBy("root").count()
    groups = salted_join(members, canonical_keys, ["root"], counts=component_sizes)
    return groups.selectExpr("fingerprint", "first", "fingerprint = root AS is_root")


def _compute_simhash(data: bytes, shingle_words: int) -> int:
    words = data.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    while digests := b"".join(islice(hashes, _VOTES_PER_STEP)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def _range_widths(ranges: int) -> list[int]:
    boundaries = (BITS * i // ranges for i in range(ranges + 1))
    return [end - start for start, end in pairwise(boundaries)]


def _radix(width: int) -> int:
    """Return a radix about twice the maximum popcount, so no offset carries into another tile's key."""
    return 2 * width + 1


def _popcount_key(widths: list[int]) -> Column:
    """Pack the per-range popcounts into a mixed-radix key, with the first range least significant."""
    key, weight, start = lit(0).cast("long"), 1, 0
    for width in widths:
        bits = shiftrightunsigned(shiftleft("fingerprint", start), BITS - width)
        key += bit_count(bits).cast("long") * weight
        weight = weight * _radix(width)
        start = start + width
    return key


def _choose_range_count(n_fingerprints: int, radius: int) -> int:
    """Return the number of ranges with the lowest estimated cost, assuming uniformly random bits.

    More ranges give smaller tiles but more neighbours per tile.
    """

    def estimate_cost(ranges: int) -> float:
        change_counts = range(ranges + 1)
        neighbours = sum(
            2**n * math.comb(ranges, n) * math.comb(radius, n) for n in change_counts
        )
        widths = _range_widths(ranges)
        collision_prob = math.prod(
            math.comb(2 * width, width) / 4**width for width in widths
        )
        return neighbours * (_SHUFFLE_COST + n_fingerprints * collision_prob)

    return min(range(1, _MAX_RANGES + 1), key=estimate_cost)


def _neighbour_key_offsets(widths: list[int], radius: int) -> list[int]:
    """Return every ``_popcount_key`` offset that flipping at most ``radius`` bits can produce."""
    if not widths:
        return [0]
    width, *remaining_widths = widths
    max_delta = min(radius, width)
    return [
        delta + _radix(width) * offset
        for delta in range(-max_delta, max_delta + 1)
        for offset in _neighbour_key_offsets(remaining_widths, radius - abs(delta))
    ]


def _build_tiles(fingerprints: DataFrame, ranges: int, tile_size: int) -> DataFrame:
    """Collect fingerprints into ``members`` by ``counts``, splitting large groups by ``part``."""
    keyed = fingerprints.select(
        "fingerprint", _popcount_key(_range_widths(ranges)).alias("counts")
    )
    part_counts = keyed.groupBy("counts").agg(
        ceil(count("*") / tile_size).alias("parts")
    )
    part = pmod(xxhash64("fingerprint"), "parts").alias("part")
    members = collect_list("fingerprint").alias("members")
    return (
        salted_join(keyed, part_counts, ["counts"]).groupBy("counts", part).agg(members)
    )


def _compare_tiles(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [np.empty((2, 0), np.uint64)]
        for probes, members, is_same_tile in zip(*batch.columns, strict=True):
            left, right = (
                tile.values.to_numpy().view(np.uint64) for tile in (probes, members)
            )
            is_match = np.bitwise_count(left[:, None] ^ right) <= radius
            if is_match.any():
                rows, columns = np.nonzero(
                    np.triu(is_match, 1) if is_same_tile.as_py() else is_match
                )
                edges.append(np.stack([left[rows], right[columns]]))
        yield pa.record_batch(
            list(np.hstack(edges).view(np.int64)), names=["one", "other"]
        )
