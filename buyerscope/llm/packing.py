"""Bin packing of tokenized documents into a near-minimal number of fixed-length training sequences.

Only the histogram of piece lengths, which has at most ``capacity`` rows, is collected to the
driver. It is packed by linear grouping (see ``packing_plan``), and the plan assigns a position to
the n-th piece of each length. Pieces are ranked within their length and joined to the plan, so the
corpus is packed globally without being collected.
"""

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from buyerscope.llm.batches import CHUNK_BYTES, make_text_udf
from buyerscope.llm.corpus import broadcast_model, select_texts
from buyerscope.llm.packing_plan import GROUPS, LARGE_SHARE, Layout, plan_layouts
from buyerscope.llm.tokens import ID_BYTES, Encoder
from buyerscope.operators.bounded import create_local_table
from buyerscope.operators.ordered import with_rank
from buyerscope.sources.scratch import materialize

CAPACITY = 4096

_PLACEMENT_SCHEMA = "length long, first long, last long, copies long, first_sequence long, first_offset long"


def tokenize_into_pieces(
    documents: DataFrame, encoder: Encoder, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and the binary ``ids`` of every piece.

    Each document is encoded as its token ids followed by the end id; a null or empty text yields
    only the end id. Documents longer than ``capacity`` are split into full pieces and a remainder.
    Rows are encoded independently, so duplicate rows and null ids are preserved.
    """
    if capacity < 1:
        raise ValueError("A sequence must have room for at least one token.")
    broadcast_encoder = broadcast_model(documents, encoder)
    encode = make_text_udf(
        lambda batch: broadcast_encoder.value.encode(batch), "binary", CHUNK_BYTES
    )
    encoded = select_texts(documents).select("doc_id", encode("text").alias("all_ids"))
    piece_bytes = capacity * ID_BYTES
    starts = sequence(lit(1), F.length("all_ids"), lit(piece_bytes))
    pieces = transform(starts, lambda start: substring("all_ids", start, piece_bytes))
    return encoded.select("doc_id", posexplode(pieces).alias("piece", "ids")).select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * capacity).alias("start"),
        (F.length("ids") / ID_BYTES).cast("long").alias("length"),
        "ids",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    groups: int = GROUPS,
    large_share: float = LARGE_SHARE,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, replacing those columns if present.

    Pieces need a ``doc_id``, a ``piece`` and a ``length`` between 1 and ``capacity``. Sequences
    are numbered from 0 and filled from offset 0 without gaps. Pieces of equal length are assigned
    in id order, nulls first, with a content hash as the tiebreaker. Duplicate rows each get their
    own position.
    """
    rows = pieces.drop("sequence_id", "offset")
    rows = rows.select("length", "doc_id", "piece", struct("*").alias("row"))
    materialized = materialize(
        rows.withColumn("tie", xxhash64(col("row").cast("string"))), "pieces"
    )
    histogram = dict(materialized.groupBy("length").count().take(capacity + 1))
    layouts = plan_layouts(histogram, capacity, groups, large_share)
    # Safe to broadcast: at most 3 * capacity + 2 * groups layouts, regardless of corpus size.
    placements = broadcast(
        create_local_table(pieces.sparkSession, _places(layouts), _PLACEMENT_SCHEMA)
    )
    ranked = with_rank(materialized, ["doc_id", "piece", "tie"], ["length"])
    assigned = ranked.join(placements, "length").filter("rank BETWEEN first AND last")
    return assigned.selectExpr(
        "row.*",
        "first_sequence + (rank - first) DIV copies AS sequence_id",
        "first_offset + (rank - first) % copies * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate binary ``ids`` per ``sequence_id`` and collect ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _places(layouts: list[Layout]) -> Iterator[tuple]:
    """Yield one placement row per layout and piece length, with the range of ranks it covers."""
    assigned_counts, first_sequence = Counter(), 0
    for layout in layouts:
        copies_by_length, offset = Counter(), 0
        for length, copies in layout.content:
            copies_by_length[length] += copies
        for length, copies in copies_by_length.items():
            first_rank = assigned_counts[length] + 1
            assigned_counts[length] += copies * layout.repeats
            yield length, first_rank, assigned_counts[
                length
            ], copies, first_sequence, offset
            offset += length * copies
        first_sequence += layout.repeats
