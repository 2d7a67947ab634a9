"""Ingest of zipped CSV releases.

Each archive row (``path, modified_at, content``) is a zip holding
``<folder>/movies.csv`` and usually ``<folder>/ratings.csv``.  Archives are
spread over tasks and parsed in parallel; within a task Python only unzips and
splits the CSV text into records (UTF-8, optional byte-order mark, LF or CRLF,
double-quote quoting with doubled quotes, quoted fields holding commas and
line breaks).  Typing and validation of the fields are Spark expressions.

An archive that cannot be read completely is reported as unreadable and
contributes no records at all, so a truncated upload never half-loads.  Each
member is therefore unpacked twice, piece by piece: once to check that it is
whole, then to parse it.  A task never holds more than a batch of its records.
"""

from __future__ import annotations

import codecs
import csv
import io
import sys
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions import VALID_STARS
from marquee.workspace import shuffle_partitions

# Ship this module's functions to executors by value, so Python workers need
# not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MEMBERS = ("movies.csv", "ratings.csv")
BATCH_RECORDS = 50_000

RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modified_at", T.TimestampType(), True),
        T.StructField("member", T.StringType(), True),
        T.StructField("record_number", T.LongType(), True),
        T.StructField("fields", T.ArrayType(T.StringType(), True), True),
        T.StructField("unreadable", T.BooleanType(), False),
    ]
)

# An integer, optionally signed, with surrounding spaces.
INTEGER_PATTERN = r"^\s*([+-]?[0-9]+)\s*$"
# A decimal number, optionally signed and with an exponent, with surrounding spaces.
NUMBER_PATTERN = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"


# Columns of Spark's binaryFile source.
BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modificationTime", T.TimestampType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("content", T.BinaryType(), True),
    ]
)


def read_archive_folder(spark, folder: str, pattern: str = "*.zip") -> DataFrame:
    """Archive rows (``path, modified_at, length, content``) from a landing folder of zip files.

    Uses Spark's ``binaryFile`` source, so listing and reading are distributed;
    each archive must be under 2 GB (one binary value).
    """
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(folder)
        .select("path", F.col("modificationTime").alias("modified_at"), "length", "content")
    )


def archive_folder_stream(spark, folder: str, pattern: str = "*.zip", max_files_per_trigger: int = 1) -> DataFrame:
    """Zip files landing in ``folder`` as a stream of archive rows, for the streaming archive ingest."""
    return (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", pattern)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(folder)
        .select("path", F.col("modificationTime").alias("modified_at"), "length", "content")
    )


PIECE_BYTES = 1 << 20


def _check_members(archive: zipfile.ZipFile) -> list[zipfile.ZipInfo]:
    """The CSV members; raises if one of them does not unpack, fails its checksum or is not UTF-8."""
    members = [info for info in archive.infolist() if not info.is_dir() and _base_name(info) in MEMBERS]
    for info in members:
        decoder = codecs.getincrementaldecoder("utf-8-sig")()
        with archive.open(info) as file:
            while piece := file.read(PIECE_BYTES):
                decoder.decode(piece)
        decoder.decode(b"", final=True)
    return members


def _base_name(info: zipfile.ZipInfo) -> str:
    return info.filename.rsplit("/", 1)[-1]


def _records(file) -> Iterator[tuple[int, list]]:
    """Data records with their number (the header is record 1); unquoted empty fields are None."""
    reader = csv.reader(io.TextIOWrapper(file, encoding="utf-8-sig", newline=""), quoting=csv.QUOTE_NOTNULL)
    for number, record in enumerate(reader, start=1):
        if number > 1:
            yield number, record


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    csv.field_size_limit(2**31 - 1)
    columns = ["path", "modified_at", "member", "record_number", "fields", "unreadable"]
    for pdf in batches:
        for path, modified_at, content in zip(pdf["path"], pdf["modified_at"], pdf["content"]):
            try:
                archive = zipfile.ZipFile(io.BytesIO(content))
                members = _check_members(archive)
            except Exception:
                yield pd.DataFrame([(path, modified_at, None, None, None, True)], columns=columns)
                continue
            rows = []
            for info in members:
                with archive.open(info) as file:
                    for number, record in _records(file):
                        rows.append((path, modified_at, _base_name(info), number, record, False))
                        if len(rows) >= BATCH_RECORDS:
                            yield pd.DataFrame(rows, columns=columns)
                            rows = []
            if rows:
                yield pd.DataFrame(rows, columns=columns)


def archive_records(archives: DataFrame) -> DataFrame:
    """Every CSV record of every archive, plus one ``unreadable`` row per unreadable archive.

    Works on batch and streaming DataFrames alike.
    """
    source = archives.select("path", "modified_at", "content")
    if not archives.isStreaming:
        source = source.repartition(shuffle_partitions(archives.sparkSession), "path")
    return source.mapInPandas(_parse, RECORDS_SCHEMA)


def _integer(field: Column) -> Column:
    return F.regexp_extract(field, INTEGER_PATTERN, 1).try_cast("bigint")


def _number(field: Column) -> Column:
    return F.regexp_extract(field, NUMBER_PATTERN, 1).try_cast("double")


def _movie_fields(records: DataFrame) -> DataFrame:
    f = F.col("fields")
    return records.where((F.col("member") == "movies.csv") & ~F.col("unreadable")).select(
        "path",
        "modified_at",
        "record_number",
        (F.size(f) == 3).alias("_arity_ok"),
        F.when(F.size(f) == 3, _integer(f[0])).alias("movie_id"),
        F.when(F.size(f) == 3, f[1]).alias("title"),
        F.when(F.size(f) == 3, f[2]).alias("genres"),
    )


def _rating_fields(records: DataFrame) -> DataFrame:
    f = F.col("fields")
    four = F.size(f) == 4
    rating = F.when(four, _number(f[2]))
    return records.where((F.col("member") == "ratings.csv") & ~F.col("unreadable")).select(
        "path",
        "record_number",
        F.when(four, _integer(f[0])).alias("user_id"),
        F.when(four, _integer(f[1])).alias("movie_id"),
        rating.alias("rating"),
        F.when(four, _integer(f[3])).alias("timestamp"),
        # Null-safe: an unparsable rating is malformed, never unknown.
        F.coalesce(four & rating.isin(VALID_STARS), F.lit(False)).alias("_rating_ok"),
    )


def _movie_ok() -> Column:
    return F.coalesce(F.col("_arity_ok") & F.col("movie_id").isNotNull(), F.lit(False))


def _rating_ok() -> Column:
    return F.coalesce(
        F.col("_rating_ok")
        & F.col("user_id").isNotNull()
        & F.col("movie_id").isNotNull()
        & F.col("timestamp").isNotNull(),
        F.lit(False),
    )


def archive_movies(records: DataFrame, with_source: bool = False) -> DataFrame:
    """Well-formed catalog records: ``path, movie_id, title, genres`` (titles and genres as written)."""
    rows = _movie_fields(records).where(_movie_ok())
    cols = ["path", "movie_id", "title", "genres"]
    if with_source:
        cols += ["modified_at", "record_number"]
    return rows.select(*cols)


def archive_ratings(records: DataFrame) -> DataFrame:
    """Valid rating records: ``path, user_id, movie_id, rating, rated_at``; repeats kept."""
    return (
        _rating_fields(records)
        .where(_rating_ok())
        .select("path", "user_id", "movie_id", "rating", F.timestamp_seconds("timestamp").alias("rated_at"))
    )


def archive_quarantine(records: DataFrame) -> DataFrame:
    """Unreadable archives and malformed records: ``path, member, record_number, reason``."""
    unreadable = records.where(F.col("unreadable")).select(
        "path",
        F.lit(None).cast("string").alias("member"),
        F.lit(None).cast("bigint").alias("record_number"),
        F.lit("unreadable").alias("reason"),
    )
    bad_movies = _movie_fields(records).where(~_movie_ok()).select(
        "path", F.lit("movies.csv").alias("member"), "record_number", F.lit("malformed").alias("reason")
    )
    bad_ratings = _rating_fields(records).where(~_rating_ok()).select(
        "path", F.lit("ratings.csv").alias("member"), "record_number", F.lit("malformed").alias("reason")
    )
    return unreadable.unionByName(bad_movies).unionByName(bad_ratings)


# --- the current catalog ---------------------------------------------------------

CATALOG_COLUMNS = ["movie_id", "title", "genres", "source_path", "source_modified_at", "source_record"]


def latest_records(candidates: DataFrame) -> DataFrame:
    """One row per movie: the record from the newest archive (greater path on ties, then later record)."""
    key = F.struct("source_modified_at", "source_path", "source_record")
    winner = F.max_by(F.struct(*CATALOG_COLUMNS[1:]), key)
    return candidates.groupBy("movie_id").agg(winner.alias("_w")).select("movie_id", "_w.*")


def catalog_history(records: DataFrame) -> DataFrame:
    """Every version of each movie's title and genres: ``movie_id, title, genres, valid_from, valid_to`` (null: still valid).

    A version starts with the first release that lists the movie, or lists it otherwise than the
    release before.  Of releases with the same time the greatest path counts.
    """
    rows = archive_movies(records, with_source=True)
    latest = F.max_by(F.struct("title", "genres"), F.struct("path", "record_number")).alias("now")
    releases = rows.groupBy("movie_id", "modified_at").agg(latest)
    in_time = Window.partitionBy("movie_id").orderBy("modified_at")  # a row per movie and release
    opened = releases.withColumn("before", F.lag("now").over(in_time)).where(F.col("before").isNull() | ~F.col("now").eqNullSafe(F.col("before")))
    return opened.select("movie_id", "now.title", "now.genres", F.col("modified_at").alias("valid_from"), F.lead("modified_at").over(in_time).alias("valid_to"))


def merge_catalog(current: DataFrame | None, records: DataFrame) -> DataFrame:
    """Upsert well-formed catalog records into the current catalog; the latest release wins.

    Merging is associative, commutative and idempotent: any order of archives,
    or an archive merged twice, gives the same catalog.
    """
    incoming = archive_movies(records, with_source=True).select(
        "movie_id",
        "title",
        "genres",
        F.col("path").alias("source_path"),
        F.col("modified_at").alias("source_modified_at"),
        F.col("record_number").alias("source_record"),
    )
    if current is not None:
        incoming = current.select(*CATALOG_COLUMNS).unionByName(incoming)
    return latest_records(incoming)
