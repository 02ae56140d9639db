"""Publish output folders and small JSON records to any Hadoop-compatible file system.

Outputs are never deleted or overwritten. A replaced output is moved to a sibling ``_replaced``
folder for rollback, where it stays until the storage's retention policy removes it.
"""

import json
from collections import deque
from collections.abc import Callable, Iterable
from contextlib import ExitStack
from datetime import UTC, datetime
from itertools import product
from posixpath import dirname, join
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

MAX_RETAINED_RECORDS = 8


def unique_name(prefix: str) -> str:
    """Return a folder name that is unique across writers."""
    return f"{prefix}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:12]}"


class FileSystemClient:
    """Hadoop FileSystem wrapper for operations that DataFrame readers and writers do not offer."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(location).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last file name matching a glob pattern, or None."""
        matches = self._system.globStatus(self._path(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder, failing if the target already exists."""
        self._system.mkdirs(self._path(dirname(target)))
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(
                f"Could not rename {source} to {target}; is another job writing there?"
            )

    def remove_tree(self, path: str) -> None:
        self._system.delete(self._path(path), True)

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class Journal:
    """A log of sequentially numbered JSON records in a folder. Appends are atomic.

    Of the records written by this instance, only the latest ``MAX_RETAINED_RECORDS`` are retained.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._files = FileSystemClient(spark, folder)
        self._folder = folder
        self._own_records: deque[str] = deque()

    def latest(self) -> Any:
        """Return the latest record, or None if the journal is empty."""
        sequence_no = self.length()
        return (
            json.loads(self._files.read_text(self._record(sequence_no)))
            if sequence_no
            else None
        )

    def append(self, record: Any) -> None:
        temp_path = join(self._folder, unique_name("_draft"))
        self._files.create_text(temp_path, json.dumps(record))
        path = self._record(self.length() + 1)
        self._files.rename(temp_path, path)
        self._own_records.append(path)
        if len(self._own_records) > MAX_RETAINED_RECORDS:
            self._files.remove_tree(self._own_records.popleft())

    def length(self) -> int:
        name = self._files.last_name(join(self._folder, "[0-9]" * 10 + ".json"))
        return int(name.removesuffix(".json")) if name else 0

    def _record(self, sequence_no: int) -> str:
        return join(self._folder, f"{sequence_no:010d}.json")


def publish(
    spark: SparkSession, folder: str, name: str, write_fn: Callable[[str], None]
) -> str:
    """Run ``write_fn`` on a staging path, move the result to ``folder/name`` and return that path.

    Readers never see partial output, and a failed write leaves the previous output in place.
    """
    publish_parts(
        spark, folder, [name], lambda staging_dir: write_fn(join(staging_dir, name))
    )
    return join(folder, name)


def publish_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Publish a DataFrame as a Parquet table and return the written copy."""
    spark = df.sparkSession
    path = publish(spark, folder, name, df.write.parquet)
    return spark.read.schema(df.schema).parquet(path)


def publish_parts(
    spark: SparkSession,
    folder: str,
    names: Iterable[str],
    write_fn: Callable[[str], None],
) -> None:
    """Replace the named entries in ``folder`` with those ``write_fn`` writes to a staging folder.

    A named entry that ``write_fn`` does not write ends up absent. Other entries are untouched. If
    any step fails, completed renames are rolled back to restore all previous entries.
    """
    fs = FileSystemClient(spark, folder)
    staging_dir = join(folder, unique_name("_staging"))
    backup_dir = join(folder, "_replaced", unique_name("until"))
    try:
        write_fn(staging_dir)
        with ExitStack() as rollback:
            for name, (source, target) in product(
                names, [(folder, backup_dir), (staging_dir, folder)]
            ):
                if fs.exists(join(source, name)):
                    fs.rename(join(source, name), join(target, name))
                    rollback.callback(fs.rename, join(target, name), join(source, name))
            rollback.pop_all()
    finally:
        fs.remove_tree(staging_dir)
