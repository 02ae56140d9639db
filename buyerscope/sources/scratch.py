"""Intermediate tables in the cluster's shared checkpoint folder.

Materialized tables survive executor loss, so a failure never triggers a rescan of the
transactions. Downstream steps also benefit from column pruning and accurate size statistics.
"""

import tempfile
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from buyerscope.sources.files import FileSystemClient, unique_name

ROW_ID = "_row_id"

# Unique per process, so everything under this folder was written by the current process.
_PROCESS_SCRATCH_NAME = unique_name("buyerscope-scratch")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="buyerscope-"))
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for outputs with no explicit destination."""
    return join(get_shared_folder(spark), "buyerscope-outputs", unique_name(prefix))


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for intermediate data, cleaned up by ``release_scratch``."""
    return join(get_shared_folder(spark), _PROCESS_SCRATCH_NAME, unique_name(prefix))


def release_scratch(spark: SparkSession) -> None:
    """Delete this process's intermediate tables, invalidating any DataFrames built on them."""
    scratch_dir = join(get_shared_folder(spark), _PROCESS_SCRATCH_NAME)
    FileSystemClient(spark, scratch_dir).remove_tree(scratch_dir)


def materialize(df: DataFrame, prefix: str, split_by: str | None = None) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, truncating its lineage.

    ``split_by`` is an optional partition column. It moves to the end of the schema, and filters on
    it benefit from partition pruning.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path, partitionBy=split_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_row_id(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize with a unique ``ROW_ID``, so a sort can spread duplicates across partitions."""
    return materialize(df.withColumn(ROW_ID, monotonically_increasing_id()), prefix)
