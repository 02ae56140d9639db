"""Collect and broadcast helpers that enforce size limits."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, expr, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from buyerscope.functions.constants import decode, encode
from buyerscope.sources.scratch import materialize

MAX_SMALL_ROWS = 50_000
MAX_SMALL_BYTES = 32 * 2**20


def collect_small(df: DataFrame, description: str) -> list[Row]:
    """Collect a small DataFrame, such as cluster centres. Raise if it exceeds the row limit."""
    rows = df.limit(MAX_SMALL_ROWS + 1).collect()
    if len(rows) > MAX_SMALL_ROWS:
        raise ValueError(f"Expected at most {MAX_SMALL_ROWS} {description}.")
    return rows


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], columns: str
) -> DataFrame:
    """Create a small local DataFrame that needs no Python workers and has size statistics."""
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def compute_once(df: DataFrame) -> DataFrame:
    """Evaluate a typically small DataFrame into memory, or materialize it if over the limits."""
    head = df.limit(MAX_SMALL_ROWS + 1).toArrow()
    if head.num_rows > MAX_SMALL_ROWS or head.nbytes > MAX_SMALL_BYTES:
        return materialize(df, "lookup")
    return df.sparkSession.createDataFrame(head, df.schema)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Evaluate one side of a join and add a broadcast hint if it is within the size limits."""
    computed = compute_once(df)
    return broadcast(computed) if computed.isLocal() else computed


def join_group_aggregates(
    df: DataFrame, aggregates: DataFrame, by: Sequence[str] = (), how: str = "left"
) -> DataFrame:
    """Join ``aggregates``, which has one row per ``by`` group, onto ``df``.

    The join is null-safe. If ``by`` is empty, ``aggregates`` must have a single row, whose values
    are added as constant columns.
    """
    if by:
        key_aliases = {name: f"_by{index}" for index, name in enumerate(by)}
        condition = expr(
            " AND ".join(f"`{name}` <=> {alias}" for name, alias in key_aliases.items())
        )
        joined = df.join(
            broadcast_if_small(aggregates.withColumnsRenamed(key_aliases)),
            condition,
            how,
        )
        return joined.drop(*key_aliases.values())
    (encoded,) = aggregates.select(encode(struct("*"))).first()
    with_constants = df.withColumn("_figures", decode(encoded, aggregates.schema))
    return with_constants.select("*", "_figures.*").drop("_figures")
