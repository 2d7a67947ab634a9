"""Stream sources, sinks and the driver loop shared by the streaming jobs."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from marquee.sources.versioned import VersionedTable
from marquee.workspace import complete_tables


@dataclass(frozen=True)
class FileSource:
    """A folder of Parquet files read as a stream, optionally filtered by file name."""

    folder: str
    file_filter: str = "*.parquet"
    max_files_per_trigger: int | None = None

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        reader = spark.readStream.schema(schema).option("pathGlobFilter", self.file_filter)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        return reader.parquet(self.folder)


def run_available(queries: Sequence[StreamingQuery], timeout_s: float | None = None) -> None:
    """Wait for queries started with ``trigger(availableNow=True)`` to finish; re-raise failures."""
    for q in queries:
        if timeout_s is None:
            q.awaitTermination()
        else:
            q.awaitTermination(timeout_s)
        if q.exception() is not None:
            raise q.exception()


class UpsertByKey:
    """``foreachBatch`` sink: replace the rows of the keys in each batch of an update-mode stream.

    An update-mode aggregation emits the full current value of every key it
    changed, so applying a batch twice gives the same table (idempotent replay).
    """

    def __init__(self, table: VersionedTable, keys: Sequence[str]):
        self.table = table
        self.keys = list(keys)

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        updates = updates.persist()
        try:
            if updates.isEmpty():
                return
            current = self.table.current()
            if current is None:
                merged = updates
            else:
                kept = current.join(updates.select(*self.keys), self.keys, "left_anti")
                merged = kept.unionByName(updates)
            self.table.commit(merged)
        finally:
            updates.unpersist()


class WriteBatch:
    """``foreachBatch`` sink writing each batch once, below ``<path>/batch-<id>``.

    Every attempt has a folder of its own, and only finished ones count.  A batch replayed after
    a failure is written again unless one attempt had finished.
    """

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        target = f"{self.path}/batch-{batch_id}"
        if not complete_tables(batch.sparkSession, f"{target}/attempt-*"):
            batch.write.parquet(f"{target}/attempt-{uuid.uuid4().hex}")


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Everything a :class:`WriteBatch` sink wrote (empty with ``schema`` when nothing was)."""
    written = complete_tables(spark, f"{path}/batch-*/attempt-*")
    return spark.read.parquet(*written) if written else spark.createDataFrame([], schema)
