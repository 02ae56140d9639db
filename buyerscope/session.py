"""SparkSession setup for the jobs."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from buyerscope.sources.scratch import release_scratch

# Performance tuning only; these settings do not affect results.
SPARK_TUNING_CONF = {
    # Capturing the Python call site of every column operation slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run generates more classes than the default 100-entry codegen cache holds, and reuses many.
    "spark.sql.codegen.cache.maxEntries": "5000",
}


def session_builder() -> SparkSession.Builder:
    """Return a tuned session builder. Master, memory and folders are left to the deployment."""
    return SparkSession.builder.appName("buyerscope").config(map=SPARK_TUNING_CONF)


@contextmanager
def command_session(given: SparkSession | None = None) -> Iterator[SparkSession]:
    """Yield the given or active session, or create one if there is none.

    A session created here has its scratch tables deleted and is stopped on exit.
    """
    if spark := given or SparkSession.getActiveSession():
        yield spark
        return
    with session_builder().getOrCreate() as spark:
        try:
            yield spark
        finally:
            release_scratch(spark)
