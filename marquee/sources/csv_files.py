"""CSV scans of the catalog and rating files as released.

Files are UTF-8 with one header row and double-quote quoting with doubled
quotes inside quoted fields (which may hold commas and line breaks).  Spark's
default CSV escape character is a backslash, which splits titles that contain
both doubled quotes and commas, so the escape is set to the quote itself.
Schemas are declared, and malformed rows fail the read instead of silently
turning into nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MOVIES_CSV_SCHEMA = T.StructType(
    [
        T.StructField("movieId", T.LongType(), True),
        T.StructField("title", T.StringType(), True),
        T.StructField("genres", T.StringType(), True),
    ]
)

RATINGS_CSV_SCHEMA = T.StructType(
    [
        T.StructField("userId", T.LongType(), True),
        T.StructField("movieId", T.LongType(), True),
        T.StructField("rating", T.DoubleType(), True),
        T.StructField("timestamp", T.LongType(), True),
    ]
)

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# Spark trims fields on write unless told not to; titles keep their spaces.
WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_movies_csv(spark: SparkSession, path: str) -> DataFrame:
    """``movies(movie_id, title, genres)`` from released ``movies.csv`` files."""
    raw = spark.read.options(**CSV_OPTIONS).schema(MOVIES_CSV_SCHEMA).csv(path)
    return raw.select(F.col("movieId").alias("movie_id"), "title", "genres")


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw ``ratings(user_id, movie_id, rating, timestamp)`` from released ``ratings.csv`` files."""
    # Numbers hold no line breaks, so a large file can be split over many tasks.
    raw = spark.read.options(**CSV_OPTIONS | {"multiLine": "false"}).schema(RATINGS_CSV_SCHEMA).csv(path)
    return raw.select(
        F.col("userId").alias("user_id"), F.col("movieId").alias("movie_id"), "rating", "timestamp"
    )


def write_movies_csv(movies: DataFrame, path: str) -> None:
    """Write the catalog in the released layout (``movieId,title,genres``) to a new folder."""
    (
        movies.select(F.col("movie_id").alias("movieId"), "title", "genres")
        .write
        .options(**WRITE_OPTIONS)
        .csv(path)
    )


def write_ratings_csv(raw_ratings: DataFrame, path: str) -> None:
    """Write raw ratings in the released layout (``userId,movieId,rating,timestamp``) to a new folder."""
    (
        raw_ratings.select(
            F.col("user_id").alias("userId"), F.col("movie_id").alias("movieId"), "rating", "timestamp"
        )
        .write
        .options(**WRITE_OPTIONS)
        .csv(path)
    )
