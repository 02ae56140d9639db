"""Parquet tables that jobs keep up to date across runs."""

from collections.abc import Sequence
from functools import reduce
from posixpath import join

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number
from pyspark.sql.types import StructType

from buyerscope.sources.files import FileSystemClient, Journal, unique_name

BatchId = str | int

MAX_UPSERT_PARTS = 16
# Retain a superseded part for this many writes, so in-flight readers can finish.
GRACE_WRITES = 4


class StoredTable:
    """A table of immutable Parquet parts, with a journal that tracks which parts are live.

    A write is committed once its journal record exists, so an interrupted writer leaves the last
    committed version readable. Each write has a batch ID: a delivery name or an increasing
    micro-batch number. Rewriting a batch replaces its rows instead of duplicating them.
    Concurrent writers are not supported.

    A writer deletes its own parts once they are superseded, so long-running jobs do not accumulate
    stale files. Parts from earlier runs are left to the storage's retention policy.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._journal = Journal(spark, join(path, "journal"))
        # Maps each part folder this instance wrote to the number of writes since it was superseded.
        self._own_parts: dict[str, int] = {}

    def version(self) -> int:
        """Return the number of committed writes."""
        return self._journal.length()

    def exists(self) -> bool:
        return self.version() > 0

    def holds(self, batch: BatchId) -> bool:
        """Return whether a batch has been committed."""
        state = self._state()
        return (
            batch in state["names"]
            if isinstance(batch, str)
            else batch <= state["number"]
        )

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered to rows whose key appears in ``only``.

        The next ``GRACE_WRITES`` writes do not affect the returned DataFrame.
        """
        state = self._state()
        if not state["parts"]:
            raise FileNotFoundError(f"No table has been written at {self.path}.")
        reader = self.spark.read.schema(StructType.fromJson(state["schema"]))
        paths = [join(self.path, part["folder"]) for part in state["parts"]]
        if not state["key"]:
            return reader.parquet(*paths)
        parts = (
            reader.parquet(path).withColumn("_part", lit(i))
            for i, path in enumerate(paths)
        )
        df = reduce(DataFrame.union, parts)
        if only is not None:
            df = df.join(only, state["key"], "left_semi")
        if len(paths) > 1:
            dedup_window = Window.partitionBy(*state["key"]).orderBy(desc("_part"))
            df = df.withColumn("_age", row_number().over(dedup_window)).filter(
                "_age = 1"
            )
        return df.drop("_part", "_age")

    def replace(self, df: DataFrame, batch: BatchId) -> None:
        """Overwrite the table with ``df``."""
        self._commit(df, batch, keep_earlier=False)

    def append(self, df: DataFrame, batch: BatchId) -> None:
        self._commit(df, batch, keep_earlier=True)

    def upsert(self, df: DataFrame, batch: BatchId, key: Sequence[str]) -> None:
        """Upsert one row per key. Only ``df`` is written, apart from occasional compaction."""
        if self._commit(df, batch, keep_earlier=True, key=key) > MAX_UPSERT_PARTS:
            self._commit(self.read(), None, keep_earlier=False, key=key)

    def _state(self) -> dict:
        return self._journal.latest() or {"parts": [], "names": [], "number": -1}

    def _commit(
        self,
        df: DataFrame,
        batch: BatchId | None,
        keep_earlier: bool,
        key: Sequence[str] = (),
    ) -> int:
        """Write one part, commit it to the journal and return the number of live parts."""
        folder = join("data", unique_name("part"))
        df.write.parquet(join(self.path, folder))
        state = self._state()
        parts = [
            part for part in state["parts"] if keep_earlier and part["batch"] != batch
        ]
        parts.append({"batch": batch, "folder": folder})
        state.update(parts=parts, key=list(key), schema=df.schema.jsonValue())
        if isinstance(batch, int):
            state["number"] = batch
        elif batch is not None and batch not in state["names"]:
            state["names"].append(batch)
        self._journal.append(state)
        self._own_parts[folder] = 0
        self._prune(live={part["folder"] for part in parts})
        return len(parts)

    def _prune(self, live: set[str]) -> None:
        for folder in self._own_parts.keys() - live:
            self._own_parts[folder] += 1
            if self._own_parts[folder] > GRACE_WRITES:
                FileSystemClient(self.spark, self.path).remove_tree(
                    join(self.path, folder)
                )
                del self._own_parts[folder]
