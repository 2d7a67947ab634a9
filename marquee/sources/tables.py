"""Schemas of the input tables and a reader for a folder holding them.

Every table is read with its declared schema rather than an inferred one, so a
column that changes type upstream fails loudly instead of silently changing
results.  Reads are lazy: selecting two columns of ``ratings`` only scans those
two Parquet columns, and filters reach the scan as pushed predicates.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marquee.workspace import is_folder

MOVIES_SCHEMA = T.StructType(
    [
        T.StructField("movie_id", T.LongType(), False),
        T.StructField("title", T.StringType(), True),
        T.StructField("genres", T.StringType(), True),
    ]
)

# Rating facts as they arrive: ``timestamp`` is UTC epoch seconds.
RAW_RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType(), False),
        T.StructField("movie_id", T.LongType(), False),
        T.StructField("rating", T.DoubleType(), True),
        T.StructField("timestamp", T.LongType(), True),
    ]
)

# Rating facts after validation: the table every analytic and model job reads.
RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType(), False),
        T.StructField("movie_id", T.LongType(), False),
        T.StructField("rating", T.DoubleType(), True),
        T.StructField("rated_at", T.TimestampType(), True),
    ]
)

ARCHIVES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modified_at", T.TimestampType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("content", T.BinaryType(), False),
    ]
)

TITLE_SEARCHES_SCHEMA = T.StructType(
    [
        T.StructField("search_id", T.LongType(), False),
        T.StructField("query", T.StringType(), True),
        T.StructField("exact_match", T.BooleanType(), False),
        T.StructField("searched_at", T.TimestampType(), False),
    ]
)

USER_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("user_id", T.LongType(), False),
        T.StructField("requested_at", T.TimestampType(), False),
    ]
)

SCHEMAS = {
    "movies": MOVIES_SCHEMA,
    "ratings": RAW_RATINGS_SCHEMA,
    "archives": ARCHIVES_SCHEMA,
    "title_searches": TITLE_SEARCHES_SCHEMA,
    "user_requests": USER_REQUESTS_SCHEMA,
}


@dataclass(frozen=True)
class Tables:
    """The input tables of one data folder, each stored as ``<folder>/<name>.parquet``.

    ``folder`` may be any Hadoop-compatible URI.  Each table may be a single
    Parquet file or a folder of part files.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def movies(self) -> DataFrame:
        return self.read("movies")

    def raw_ratings(self) -> DataFrame:
        return self.read("ratings")

    def ratings(self) -> DataFrame:
        """Valid rating facts (see :func:`marquee.sources.ratings.clean_ratings`)."""
        from marquee.sources.ratings import clean_ratings

        return clean_ratings(self.raw_ratings())

    def archives(self) -> DataFrame:
        return self.read("archives")

    def title_searches(self) -> DataFrame:
        return self.read("title_searches")

    def user_requests(self) -> DataFrame:
        return self.read("user_requests")

    def stream_source(self, name: str) -> tuple[str, str]:
        """Folder and file-name filter for reading table ``name`` as a file stream."""
        path = self.path(name)
        if is_folder(self.spark, path):
            return path, "*.parquet"
        return self.folder, os.path.basename(path)
