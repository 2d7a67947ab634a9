"""Streaming jobs over arriving rating facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.functions import genre_list
from marquee.sources import RAW_RATINGS_SCHEMA, clean_ratings, ratings_rejects
from marquee.sources.versioned import VersionedTable
from marquee.streaming.common import FileSource, UpsertByKey, WriteBatch, read_batches, run_available


def _utc_day(ts: str) -> F.Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def start_ingest_ratings(
    spark: SparkSession, source: FileSource, clean_path: str, rejects_path: str, checkpoint: str
) -> list[StreamingQuery]:
    """Validate arriving ratings; append valid rows to ``clean_path`` and the rest to ``rejects_path``.

    Both are file sinks, whose commit logs make every append exactly-once.
    """
    raw = source.read(spark, RAW_RATINGS_SCHEMA)
    clean = (
        clean_ratings(raw)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/clean")
        .trigger(availableNow=True)
        .start(clean_path)
    )
    rejects = (
        ratings_rejects(raw)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/rejects")
        .trigger(availableNow=True)
        .start(rejects_path)
    )
    return [clean, rejects]


def _valid_stream(spark: SparkSession, source: FileSource) -> DataFrame:
    return clean_ratings(source.read(spark, RAW_RATINGS_SCHEMA))


def start_movie_stats(spark: SparkSession, source: FileSource, table_path: str, checkpoint: str) -> list[StreamingQuery]:
    """Per-movie count, mean, minimum and maximum, upserted into a published table per batch."""
    stats = _valid_stream(spark, source).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("rating_count"),
        F.avg("rating").alias("avg_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )
    sink = UpsertByKey(VersionedTable(spark, table_path), ["movie_id"])
    q = (
        stats.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return [q]


def start_user_activity(spark: SparkSession, source: FileSource, table_path: str, checkpoint: str) -> list[StreamingQuery]:
    """Per-user count, mean, first and last rating time, upserted per batch."""
    stats = _valid_stream(spark, source).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg("rating").alias("avg_rating"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )
    sink = UpsertByKey(VersionedTable(spark, table_path), ["user_id"])
    q = (
        stats.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return [q]


def start_daily_rating_counts(spark: SparkSession, source: FileSource, table_path: str, checkpoint: str) -> list[StreamingQuery]:
    """Per UTC day: ratings and their sum in one query, the users who rated in another.

    The totals are running state, one row per day.  Pairs of day and user are nearly as many as
    ratings, too many to keep as state: each batch writes its own, and
    :func:`daily_rating_counts_table` counts the distinct ones.  Rows without a time are left
    out; late rows go to their own day.
    """
    valid = _valid_stream(spark, source).where(F.col("rated_at").isNotNull()).select(
        _utc_day("rated_at").alias("day"), "user_id", "rating"
    )
    totals = valid.groupBy("day").agg(F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("rating_sum"))
    day_users = WriteBatch(f"{table_path}/day_users")
    q1 = (
        totals.writeStream.outputMode("update")
        .foreachBatch(UpsertByKey(VersionedTable(spark, f"{table_path}/totals"), ["day"]))
        .option("checkpointLocation", f"{checkpoint}/totals")
        .trigger(availableNow=True)
        .start()
    )
    q2 = (
        valid.select("day", "user_id")
        .writeStream.foreachBatch(lambda batch, batch_id: day_users(batch.distinct(), batch_id))
        .option("checkpointLocation", f"{checkpoint}/day_users")
        .trigger(availableNow=True)
        .start()
    )
    return [q1, q2]


def daily_rating_counts_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The published per-day table: ``day, n_ratings, n_users, avg_rating``."""
    totals = VersionedTable(spark, f"{table_path}/totals").current()
    if totals is None:
        return spark.createDataFrame([], "day date, n_ratings bigint, n_users bigint, avg_rating double")
    day_users = read_batches(spark, f"{table_path}/day_users", "day date, user_id bigint").distinct()
    users = day_users.groupBy("day").agg(F.count(F.lit(1)).alias("n_users"))
    return totals.join(users, "day").select(
        "day", "n_ratings", "n_users", (F.col("rating_sum") / F.col("n_ratings")).alias("avg_rating")
    )


def start_genre_stats(spark: SparkSession, source: FileSource, table_path: str, checkpoint: str) -> list[StreamingQuery]:
    """Rating totals per movie, upserted per batch; :func:`genre_stats_table` adds them up by genre.

    Arriving ratings are added up by movie in each task before they are shuffled, and never meet
    the catalog, so a correction of a movie's genres also counts for its earlier ratings.
    """
    totals = _valid_stream(spark, source).groupBy("movie_id").agg(F.count(F.lit(1)).alias("rating_count"), F.sum("rating").alias("rating_sum"))
    q = (
        totals.writeStream.outputMode("update")
        .foreachBatch(UpsertByKey(VersionedTable(spark, table_path), ["movie_id"]))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return [q]


def genre_stats_table(spark: SparkSession, table_path: str, movies: DataFrame) -> DataFrame:
    """``genre, total_ratings, avg_rating`` from the published totals and the current catalog."""
    totals = VersionedTable(spark, table_path).current("movie_id bigint, rating_count bigint, rating_sum double")
    genres = movies.select("movie_id", F.explode(F.array_distinct(genre_list("genres"))).alias("genre"))
    return totals.join(genres, "movie_id").groupBy("genre").agg(
        F.sum("rating_count").alias("total_ratings"), (F.sum("rating_sum") / F.sum("rating_count")).alias("avg_rating")
    )


def run(queries: list[StreamingQuery]) -> None:
    run_available(queries)
