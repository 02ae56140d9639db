"""Removal of boilerplate lines that recur across sites, such as menus, footers and licence notes.

The number of distinct sites per line hash is estimated with a HyperLogLog sketch. Sketches are
built map-side and merged during aggregation, so the state per line stays small regardless of its
frequency. Exact counts are computed only where the estimate is too close to the threshold to
trust. Joins back to the line occurrences are salted for hot keys to avoid skew. All steps use
built-in Spark functions.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    lit,
    posexplode,
    sequence,
    split,
    transform,
    when,
    xxhash64,
)

from buyerscope.functions.evaluation import pushdown_barrier
from buyerscope.llm.corpus import bind, to_keyed_rows, row_key, select_texts
from buyerscope.operators.skew import salted_join
from buyerscope.sources.scratch import materialize

MIN_SITES = 5
SKETCH_BITS = 12

# Estimates within this many standard errors of the threshold fall back to an exact count.
_SKETCH_MARGIN_STD_ERRORS = 6
_PADDING = " \t\r\v\f"


def remove_boilerplate(
    documents: DataFrame,
    min_sites: int = MIN_SITES,
    *,
    site: str = "source",
    keep_first: bool = False,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` distinct sites.

    Lines are split on line feeds and compared exactly after trimming whitespace. Blank lines are
    never removed. With ``keep_first``, a line is kept in the document with the smallest id, so one
    copy of an article duplicated across many sites is retained.

    Returns ``doc_id``, ``text``, ``n_lines`` and ``n_removed`` for every input row, including
    duplicates and rows with a null id. A null text stays null and has zero lines. Null sites do
    not count towards ``min_sites``, but their documents are still cleaned.
    """
    cleaned = _strip_boilerplate_lines(
        documents, min_sites, site, keep_first, sketch_bits
    )
    return cleaned.select("row.doc_id", "row.text", "n_lines", "n_removed")


def clean_documents(
    documents: DataFrame,
    min_sites: int = MIN_SITES,
    *,
    site: str = "source",
    keep_first: bool = False,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Like ``remove_boilerplate``, but keep the input schema and drop documents it makes blank."""
    cleaned = _strip_boilerplate_lines(
        documents, min_sites, site, keep_first, sketch_bits
    )
    return cleaned.filter(
        (col("n_removed") == 0) | col("row.text").rlike(r"\S")
    ).select("row.*")


def extract_line_occurrences(documents: DataFrame, site: str = "source") -> DataFrame:
    """Return ``key``, ``site_hash``, ``line_no`` and ``line_hash`` for every non-blank line."""
    site_hash = when(col(site).isNotNull(), xxhash64(site)).alias("site_hash")
    rows = select_texts(documents, site_hash).select(
        row_key().alias("key"), "site_hash", "text"
    )
    lines = rows.select("*", posexplode(split("text", "\n")).alias("line_no", "line"))
    line = btrim("line", lit(_PADDING))
    line_hash = xxhash64(line).alias("line_hash")
    return lines.filter(line != "").select("key", "site_hash", "line_no", line_hash)


def find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Find lines that appear on at least ``min_sites`` distinct sites.

    Returns ``line_hash``, ``first_id``, ``count``, ``sites`` and ``is_exact``.
    """
    if min_sites < 2:
        raise ValueError("A line must be on at least two sites to recur across sites.")
    error_margin = 1 + _SKETCH_MARGIN_STD_ERRORS * min_sites * 1.04 / math.sqrt(
        2**sketch_bits
    )
    estimates = occurrences.groupBy("line_hash").agg(
        F.min("key.id").alias("first_id"),
        count("*").alias("count"),
        hll_sketch_estimate(hll_sketch_agg("site_hash", sketch_bits)).alias("sites"),
    )
    candidates = estimates.filter(col("sites") >= max(min_sites - error_margin, 2))
    candidates = candidates.withColumn(
        "is_exact", col("sites") <= min_sites + error_margin
    )
    candidates = materialize(candidates, "line-spread")
    borderline = candidates.filter("is_exact")
    exact_counts = (
        salted_join(occurrences, borderline, ["line_hash"], counts=borderline)
        .groupBy("line_hash", "first_id", "count", "is_exact")
        .agg(count_distinct("site_hash").alias("sites"))
    )
    return candidates.filter("NOT is_exact").unionByName(
        exact_counts.filter(col("sites") >= min_sites)
    )


def _strip_boilerplate_lines(
    documents: DataFrame, min_sites: int, site: str, keep_first: bool, sketch_bits: int
) -> DataFrame:
    """Return each ``row`` with its cleaned text and line counts.

    Texts are shuffled once as whole documents, never as exploded lines.
    """
    occurrences = materialize(extract_line_occurrences(documents, site), "lines")
    boilerplate = materialize(
        find_boilerplate_lines(occurrences, min_sites, sketch_bits), "shared-lines"
    )
    lines_to_remove = salted_join(
        occurrences, boilerplate, ["line_hash"], counts=boilerplate
    )
    if keep_first:
        lines_to_remove = lines_to_remove.filter("NOT key.id <=> first_id")
    removals = lines_to_remove.groupBy("key").agg(
        collect_set("line_no").alias("removed")
    )
    rows = to_keyed_rows(documents).join(removals.hint("shuffle_hash"), "key", "left")
    lines = split(col("row.text").cast("string"), "\n")
    text = when(isnull("removed"), col("row.text")).otherwise(
        bind(lines, _remaining_text)
    )
    return rows.select(
        pushdown_barrier(col("row").withField("text", text).alias("row")),
        coalesce(array_size(lines), lit(0)).cast("long").alias("n_lines"),
        coalesce(array_size("removed"), lit(0)).cast("long").alias("n_removed"),
    )


def _remaining_text(lines: Column) -> Column:
    line_numbers = array_except(sequence(lit(0), array_size(lines) - 1), "removed")
    return array_join(
        transform(line_numbers, lambda line_no: get(lines, line_no)), "\n"
    )
