"""Helpers shared by the streaming jobs."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_micros

from buyerscope.functions.times import micros_between, wall_clock

ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics adds a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def enable_rocksdb_state_store(spark: SparkSession) -> None:
    """Use the RocksDB state store for new queries, without overriding existing session settings.

    Per-row state outgrows the JVM heap, and each micro-batch should checkpoint only its changes.
    """
    for name, value in ROCKSDB_STATE_CONF.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


@contextmanager
def cached(batch: DataFrame, eager: bool = True) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block.

    If ``eager`` is set, the cache is materialized up front so that joins are planned with accurate
    size statistics. Otherwise, it is populated on first use.
    """
    batch.persist()
    try:
        if eager:
            batch.count()
        yield batch
    finally:
        batch.unpersist()


def deduplicate_stream(
    stream: DataFrame, key: str, disorder: timedelta | None = None
) -> DataFrame:
    """Keep the first row per key, however late its duplicates arrive. The key must not be null.

    By default, keys stay in state indefinitely. Set ``disorder`` only if the source guarantees that
    no original record lags the latest ``received_at`` by more than that delay. Older records are
    then dropped as duplicates, and a watermark bounds the state to that interval.
    """
    enable_rocksdb_state_store(stream.sparkSession)
    if disorder is None:
        return stream.dropDuplicates([key])
    event_time = timestamp_micros(
        micros_between(wall_clock("1970-01-01"), col("received_at"))
    )
    return (
        stream.withColumn("_clock", event_time)
        .withWatermark("_clock", f"{disorder.total_seconds():f} seconds")
        .dropDuplicates([key, "_clock"])
        .drop("_clock")
    )
