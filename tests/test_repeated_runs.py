"""Jobs that keep their results take in only what has arrived since the last run; input rows are copied from the test data."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from marquee import jobs
from marquee.plans import analytics
from marquee.sources import ARCHIVES_SCHEMA, Tables


@pytest.fixture()
def folder(spark, small_dir, scratch):
    """Input tables as folders of part files, with half of the ratings and archives."""
    tables = Tables(spark, small_dir)
    for name in ("movies", "title_searches", "user_requests"):
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), os.path.join(scratch, f"{name}.parquet"))
    halves = {name: tables.read(name).withColumn("half", F.pmod(F.xxhash64(key), F.lit(2))) for name, key in (("ratings", "user_id"), ("archives", "path"))}
    add = lambda half: [rows.where(F.col("half") == half).drop("half").write.mode("append").parquet(os.path.join(scratch, f"{name}.parquet")) for name, rows in halves.items()]
    add(0)
    return scratch, add


def test_streams_go_on_where_they_stopped(spark, folder):
    path, add = folder
    for half in (0, 1):
        if half:
            add(1)
        ratings = Tables(spark, path).ratings()
        assert jobs.stream_ingest_ratings_job(spark, path).count() == ratings.count()
        stats = {r.movie_id: r.rating_count for r in jobs.stream_movie_stats_job(spark, path).collect()}
        assert stats == {r.movie_id: r["count"] for r in ratings.groupBy("movie_id").count().collect()}
        genres = {r.genre: (r.total_ratings, round(r.avg_rating, 6)) for r in jobs.stream_genre_stats_job(spark, path).collect()}
        expected = analytics.genre_stats(Tables(spark, path).movies(), ratings).collect()
        assert genres == {r.genre: (r.total_ratings, round(r.avg_rating, 6)) for r in expected}


def test_archives_are_taken_in_once(spark, folder):
    path, add = folder
    first = jobs.ingest_archive_ratings_job(spark, path)
    rows = first.count()
    assert jobs.ingest_archive_ratings_job(spark, path).count() == rows
    add(1)
    after = jobs.ingest_archive_ratings_job(spark, path)
    fresh = spark.read.schema(ARCHIVES_SCHEMA).parquet(os.path.join(path, "archives.parquet"))
    from marquee.sources.archives import archive_ratings, archive_records

    assert sorted(map(repr, after.collect())) == sorted(map(repr, archive_ratings(archive_records(fresh)).collect()))
