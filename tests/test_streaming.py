"""Streaming jobs resume after a stop without loss or double counting.

Input files are written to a fresh landing folder in two waves; the job runs
after each wave on the same checkpoint, and the final table must equal the
batch result over all files.  The second wave holds late rows (older rating
times than the first).
"""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marquee.plans import analytics
from marquee.sources import RAW_RATINGS_SCHEMA, Tables, clean_ratings, ratings_rejects
from marquee.sources.versioned import VersionedTable
from marquee.streaming import ratings as rs
from marquee.streaming.common import FileSource, run_available


def rows(df, digits=9):
    return sorted(
        (tuple(round(x, digits) if isinstance(x, float) else x for x in r) for r in df.collect()), key=repr
    )


@pytest.fixture(scope="module")
def raw_table(small_dir):
    table = pq.read_table(os.path.join(small_dir, "ratings.parquet"))
    return table.sort_by([("timestamp", "ascending")])


def land(folder, table, parts, start):
    for k in range(parts):
        chunk = table.take(list(range(k, table.num_rows, parts)))
        pq.write_table(chunk, os.path.join(folder, f"part-{start + k:04d}.parquet"))


@pytest.fixture()
def landing(scratch, raw_table):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    n = raw_table.num_rows
    older, newer = raw_table.slice(0, n // 3), raw_table.slice(n // 3)
    # The newer rows arrive first, so the second wave holds late rows.
    return folder, newer, older


def run_twice(landing, start_fn):
    folder, first, second = landing
    land(folder, first, 2, 0)
    run_available(start_fn(FileSource(folder, "*.parquet", max_files_per_trigger=1)))
    land(folder, second, 2, 10)
    run_available(start_fn(FileSource(folder, "*.parquet", max_files_per_trigger=1)))


def all_raw(spark, landing):
    return spark.read.schema(RAW_RATINGS_SCHEMA).parquet(landing[0])


def test_ingest_exactly_once(spark, scratch, landing):
    out = os.path.join(scratch, "out")
    run_twice(landing, lambda src: rs.start_ingest_ratings(spark, src, f"{out}/clean", f"{out}/rejects", f"{out}/ck"))
    raw = all_raw(spark, landing)
    assert rows(spark.read.parquet(f"{out}/clean")) == rows(clean_ratings(raw))
    assert rows(spark.read.parquet(f"{out}/rejects")) == rows(ratings_rejects(raw))


def test_movie_stats(spark, scratch, landing):
    out = os.path.join(scratch, "out")
    run_twice(landing, lambda src: rs.start_movie_stats(spark, src, f"{out}/t", f"{out}/ck"))
    got = VersionedTable(spark, f"{out}/t").current()
    want = analytics.movie_stats(clean_ratings(all_raw(spark, landing))).select(
        "movie_id", "rating_count", "avg_rating", "min_rating", "max_rating"
    )
    assert rows(got.select(*want.columns)) == rows(want)


def test_daily_counts_and_user_activity(spark, scratch, landing):
    out = os.path.join(scratch, "out")

    def start(src):
        return rs.start_daily_rating_counts(spark, src, f"{out}/d", f"{out}/ck_d") + rs.start_user_activity(
            spark, src, f"{out}/u", f"{out}/ck_u"
        )

    run_twice(landing, start)
    valid = clean_ratings(all_raw(spark, landing))
    daily = (
        valid.where(F.col("rated_at").isNotNull())
        .groupBy(F.to_date("rated_at").alias("day"))
        .agg(F.count("*").alias("n_ratings"), F.count_distinct("user_id").alias("n_users"), F.avg("rating").alias("avg_rating"))
    )
    assert rows(rs.daily_rating_counts_table(spark, f"{out}/d")) == rows(daily.select("day", "n_ratings", "n_users", "avg_rating"))
    users = valid.groupBy("user_id").agg(
        F.count("*").alias("n_ratings"), F.avg("rating").alias("avg_rating"),
        F.min("rated_at").alias("first_rated_at"), F.max("rated_at").alias("last_rated_at"),
    )
    got = VersionedTable(spark, f"{out}/u").current().select(*users.columns)
    assert rows(got) == rows(users)


def test_genre_stats(spark, scratch, landing, small_dir):
    out = os.path.join(scratch, "out")
    movies = Tables(spark, small_dir).movies()
    run_twice(landing, lambda src: rs.start_genre_stats(spark, src, f"{out}/g", f"{out}/ck"))
    want = analytics.genre_stats(movies, clean_ratings(all_raw(spark, landing)))
    assert rows(rs.genre_stats_table(spark, f"{out}/g", movies), 6) == rows(want, 6)


def test_request_serving_answers_each_request_once(spark, scratch, small_dir):
    from marquee.plans import model, recommend
    from marquee.sources import USER_REQUESTS_SCHEMA
    from marquee.streaming import serving
    from marquee.streaming.common import read_batches

    t = Tables(spark, small_dir)
    fitted = model.fit(t.ratings(), os.path.join(scratch, "model"))
    requests = pq.read_table(os.path.join(small_dir, "user_requests.parquet"))
    folder = os.path.join(scratch, "requests")
    os.makedirs(folder)
    out = os.path.join(scratch, "answers")
    half = requests.num_rows // 2
    for k, chunk in enumerate([requests.slice(0, half), requests.slice(half)]):
        pq.write_table(chunk, os.path.join(folder, f"part-{k}.parquet"))
        source = FileSource(folder, "*.parquet", max_files_per_trigger=1)
        run_available(
            serving.start_request_recommendations(spark, source, fitted, t.movies(), out, os.path.join(scratch, "ck"))
        )
    schema = "request_id bigint, user_id bigint, rank int, movie_id bigint, title string, year int, predicted_score double"
    got = read_batches(spark, out, schema).select(*[c.split()[0] for c in schema.split(", ")])
    want = recommend.recommend_for_requests(fitted, t.movies(), spark.read.schema(USER_REQUESTS_SCHEMA).parquet(folder))
    assert rows(got) == rows(want.select(*got.columns))


def test_archive_stream_matches_batch_ingest(spark, scratch, small_dir):
    from marquee.sources import ARCHIVES_SCHEMA
    from marquee.sources.archives import archive_quarantine, archive_ratings, archive_records
    from marquee.streaming import serving
    from marquee.streaming.common import read_batches

    table = pq.read_table(os.path.join(small_dir, "archives.parquet"))
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    out = os.path.join(scratch, "out")
    for k in range(table.num_rows):
        pq.write_table(table.slice(k, 1), os.path.join(folder, f"part-{k}.parquet"))
        stream = serving.archive_stream(spark, FileSource(folder, "*.parquet", max_files_per_trigger=1))
        run_available(serving.start_archive_ingest(spark, stream, f"{out}/r", f"{out}/q", f"{out}/ck"))
    records = archive_records(spark.read.schema(ARCHIVES_SCHEMA).parquet(folder))
    got_r = read_batches(spark, f"{out}/r", "path string, user_id bigint, movie_id bigint, rating double, rated_at timestamp")
    got_q = read_batches(spark, f"{out}/q", "path string, member string, record_number bigint, reason string")
    assert rows(got_r.select("path", "user_id", "movie_id", "rating", "rated_at")) == rows(archive_ratings(records))
    assert rows(got_q.select("path", "member", "record_number", "reason")) == rows(archive_quarantine(records))


def test_daily_counts_keep_one_row_of_state_a_day(spark, scratch, landing):
    folder, first, _ = landing
    land(folder, first, 1, 0)
    queries = rs.start_daily_rating_counts(spark, FileSource(folder), os.path.join(scratch, "d"), os.path.join(scratch, "ck"))
    run_available(queries)
    kept = sum(state.numRowsTotal for query in queries for state in query.lastProgress.stateOperators)
    assert kept == rs.daily_rating_counts_table(spark, os.path.join(scratch, "d")).count()
