"""DataFrame helpers shared by the corpus operators."""

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    create_map,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    row_number,
    struct,
    transform,
    xxhash64,
)

from buyerscope.functions.draws import uniform
from buyerscope.operators.bounded import collect_small
from buyerscope.sources.scratch import materialize

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SMALL_TABLE_BYTES = 32 * 2**20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 bytes replaced."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def select_texts(documents: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select ``doc_id``, a sanitized non-null ``text`` and any extra columns."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return repartition_if_small(
        documents.select(doc_id, sanitized_text().alias("text"), *extra_cols)
    )


def words(text: Column | str) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``func`` references it for every array element."""
    return transform(array(value), lambda bound: func(bound))[0]


def row_key() -> Column:
    """Build a non-null join key that distinguishes rows with the same id but different text."""
    doc_id = col("doc_id").cast("long")
    return struct(doc_id.alias("id"), xxhash64(sanitized_text()).alias("hash"))


def to_keyed_rows(documents: DataFrame) -> DataFrame:
    """Pack each row into a ``key`` and a ``row`` struct to avoid column name collisions."""
    return documents.select(row_key().alias("key"), struct("*").alias("row"))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table across all cores, as it is often one row group read by one task."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return df.repartition(parallelism(df)) if size_bytes <= SMALL_TABLE_BYTES else df


def parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def broadcast_model(df: DataFrame, model: object) -> Broadcast:
    """Broadcast an object of bounded size along with its code. Workers cache it across tasks."""
    return df.sparkSession.sparkContext.broadcast(_Pickled(cloudpickle.dumps(model)))


def fold_id(num_folds: int) -> Column:
    """Assign each document to a fold for held-out evaluation, based only on its id."""
    return crc32(col("doc_id").cast("string")) % num_folds


def bounded_sample(
    df: DataFrame, size: int, seed: int, by: str | None = None
) -> DataFrame:
    """Deterministically sample at most ``size`` rows, overall or per value of ``by``.

    Adds each row's rank in its group as ``place``. Groups are first downsampled to about twice
    ``size`` to limit the number of rows a task has to rank.
    """
    group_key = col(by).cast("string") if by else lit("")
    counts = collect_small(df.groupBy(group_key).count(), "groups to sample from")
    fractions = [(lit(name), lit((2 * size + 32) / count)) for name, count in counts]
    draw = uniform(seed, "sample", "doc_id")
    downsampled = (
        df.filter(draw < create_map(*chain(*fractions))[group_key]) if fractions else df
    )
    rank = row_number().over(Window.partitionBy(group_key).orderBy(draw, xxhash64("*")))
    return downsampled.withColumn("place", rank).filter(col("place") <= size)


def materialize_with_shuffle_cleanup(df: DataFrame, label: str) -> DataFrame:
    """Call ``materialize`` with eager cleanup of shuffle files enabled."""
    with switched_on(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, label)


@contextmanager
def switched_on(spark: SparkSession, *settings: str) -> Iterator[None]:
    """Temporarily enable boolean session configs, restoring their previous values on exit."""
    previous_values = {name: spark.conf.get(name) for name in settings}
    try:
        for name in settings:
            spark.conf.set(name, "true")
        yield
    finally:
        for name, value in previous_values.items():
            spark.conf.set(name, value)


@dataclass(frozen=True)
class _Pickled:
    """Wrapper that unpickles to the object serialized in ``data``."""

    data: bytes

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.data,)
