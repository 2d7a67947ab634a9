"""A small table kept as complete versions, each in a folder of its own.

A version counts once Spark has finished writing it.  Readers take the latest such version,
so they never see half of an update, and an update that was cut short is simply made again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from marquee.workspace import complete_tables


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _latest(self) -> str | None:
        """Folder of the latest finished version."""
        return max(complete_tables(self.spark, f"{self.path}/version-*"), default=None)

    def current(self, empty_schema: str | None = None) -> DataFrame | None:
        """The latest version; with no version yet, None or an empty frame of ``empty_schema``."""
        latest = self._latest()
        if latest is None:
            return None if empty_schema is None else self.spark.createDataFrame([], empty_schema)
        return self.spark.read.parquet(latest)

    def commit(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version and return it as read back."""
        latest = self._latest()
        number = int(latest.rsplit("version-", 1)[1].split("-")[0]) + 1 if latest else 1
        path = f"{self.path}/version-{number:010d}-{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)
