"""Run streaming jobs on a schedule and backfill them from tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile, unix_date, when, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from buyerscope.sources.files import FileSystemClient, publish
from buyerscope.streaming.batches import ROCKSDB_STATE_CONF

DELIVERIES = 3
MIN_ROWS_PER_FILE = 25_000
ROWS_PER_STATE_PARTITION = 500_000


@dataclass(frozen=True)
class Feed:
    """A source table and the name of its arrival timestamp column."""

    table: DataFrame
    arrival: str

    def split(self, folder: str, count: int) -> int:
        """Partition the table into ``count`` deliveries by arrival date and return its row count.

        Rows are written unchanged, in deliveries of roughly equal size. Rows with a null arrival
        time go into the first delivery. An existing split in ``folder`` is not overwritten.
        """
        spark = self.table.sparkSession
        if FileSystemClient(spark, folder).exists(join(folder, "waiting")):
            return self.table.count()
        arrival_day = unix_date(col(self.arrival).cast("date"))
        daily_counts = self.table.groupBy(arrival_day.alias("day")).count()
        quantiles = [i / count for i in range(1, count + 1)]
        cutoffs_expr = percentile("day", quantiles, frequency=col("count"))
        cutoffs, row_count = daily_counts.agg(
            cutoffs_expr, zeroifnull(F.sum("count"))
        ).first()
        delivery_id = sum(
            (when(arrival_day > cutoff, 1).otherwise(0) for cutoff in cutoffs or []),
            lit(0),
        )
        # Target at least one file per core per delivery, so each batch can use the whole cluster.
        num_files = count * spark.sparkContext.defaultParallelism
        writer = self.table.withColumn("delivery", delivery_id).write.partitionBy(
            "delivery"
        )
        writer.option(
            "maxRecordsPerFile", max(row_count // num_files + 1, MIN_ROWS_PER_FILE)
        )
        publish(spark, folder, "waiting", writer.parquet)
        return row_count

    def deliver(self, folder: str, number: int) -> DataFrame:
        """Move a staged delivery into the inbox directory and return a stream over the inbox."""
        spark = self.table.sparkSession
        fs = FileSystemClient(spark, folder)
        inbox = join(folder, "inbox")
        staged_path = join(folder, "waiting", f"delivery={number}")
        target_path = join(inbox, str(number))
        if fs.exists(staged_path):
            fs.rename(staged_path, target_path)
        elif not fs.exists(target_path):
            self.table.limit(0).write.parquet(target_path)
        return spark.readStream.schema(self.table.schema).parquet(
            inbox, recursiveFileLookup=True
        )


def catch_up(job: DataStreamWriter, checkpoint_dir: str) -> None:
    """Start a job from its checkpoint, process all available data, and stop."""
    query = (
        job.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay(
    build_job: Callable[..., DataStreamWriter],
    folder: str,
    *feeds: Feed,
    num_deliveries: int = DELIVERIES,
) -> None:
    """Backfill a streaming job from historical tables by simulating scheduled runs.

    Each feed gets an inbox under ``folder``, passed to ``build_job`` as a stream with the table's
    schema. After each delivery, the job runs from its checkpoint and stops. Calling this again
    with the same folder and tables resumes where the previous call ended.
    """
    spark = feeds[0].table.sparkSession
    feeds_by_path = {join(folder, f"feed-{i}"): feed for i, feed in enumerate(feeds)}
    row_count = sum(
        feed.split(path, num_deliveries) for path, feed in feeds_by_path.items()
    )
    for delivery_id in range(num_deliveries):
        streams = [
            feed.deliver(path, delivery_id) for path, feed in feeds_by_path.items()
        ]
        with _override_stream_settings(spark, row_count):
            catch_up(build_job(*streams), join(folder, "checkpoint"))


@contextmanager
def _override_stream_settings(spark: SparkSession, rows: int) -> Iterator[None]:
    """Cap shuffle partitions by row count, reverting this and any added RocksDB settings on exit.

    A streaming query fixes its partition count on first start, never coalesces partitions, and
    commits files for every partition in every micro-batch.
    """
    conf_key = "spark.sql.shuffle.partitions"
    original_partitions = spark.conf.get(conf_key)
    unset_keys = [
        name for name in ROCKSDB_STATE_CONF if spark.conf.get(name, None) is None
    ]
    target_partitions = max(
        spark.sparkContext.defaultParallelism, rows // ROWS_PER_STATE_PARTITION
    )
    spark.conf.set(conf_key, min(int(original_partitions), target_partitions))
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_partitions)
        for name in unset_keys:
            spark.conf.unset(name)
