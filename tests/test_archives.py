"""Archive ingest on zips built by the test; the releases and their defects are made up."""

from __future__ import annotations

import datetime
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from marquee.sources import ARCHIVES_SCHEMA
from marquee.sources.archives import archive_movies, archive_quarantine, archive_ratings, archive_records, catalog_history, merge_catalog

MOVIES_A = (
    "﻿movieId,title,genres\r\n"
    '1,"Harbor, The (1987)",Drama\r\n'
    '2,"Say ""Olé"", Sam (2001)",Comedy\r\n'
    '3,"Two\nLines (1999)",\r\n'
    "x4,Bad Id (2000),Drama\r\n"
    "5,Too,Many,Fields\r\n"
    ' 6 ,Spaced Id (2002),""\r\n'
)
RATINGS_A = (
    "userId,movieId,rating,timestamp\n"
    "10,1,4.0,1000000000\n"
    "10,1,4.0,1000000000\n"
    "11,2, 3.5 ,1000000001\n"
    "12,2,four,1000000002\n"
    "13,2,NaN,1000000003\n"
    "14,2,1e3,1000000004\n"
    "15,,3.0,1000000005\n"
    "16,3,3.0\n"
    "17,3,4.25,1000000007\n"
    "18,3,5.0,1000000008\n"
)
MOVIES_B = "movieId,title,genres\n1,\"Harbor, The (1988)\",Drama|Film-Noir\n7,New (2010),Action\n"


def zipped(members: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in members.items():
            z.writestr(name, text.encode("utf-8"))
    return buf.getvalue()


@pytest.fixture(scope="module")
def archives(spark):
    a = zipped({"release-0001/README.txt": "hello", "release-0001/movies.csv": MOVIES_A, "release-0001/ratings.csv": RATINGS_A})
    b = zipped({"release-0002/movies.csv": MOVIES_B})
    t0 = datetime.datetime(2020, 1, 1)
    rows = [
        ("/landing/a.zip", t0, len(a), a),
        ("/landing/b.zip", t0 + datetime.timedelta(days=1), len(b), b),
        ("/landing/c.zip", t0 + datetime.timedelta(days=2), 10, a[:40]),
    ]
    return spark.createDataFrame(rows, ARCHIVES_SCHEMA)


def test_movies(archives):
    got = sorted(tuple(r) for r in archive_movies(archive_records(archives)).collect())
    assert got == sorted(
        [
            ("/landing/a.zip", 1, "Harbor, The (1987)", "Drama"),
            ("/landing/a.zip", 2, 'Say "Olé", Sam (2001)', "Comedy"),
            ("/landing/a.zip", 3, "Two\nLines (1999)", None),
            ("/landing/a.zip", 6, "Spaced Id (2002)", ""),
            ("/landing/b.zip", 1, "Harbor, The (1988)", "Drama|Film-Noir"),
            ("/landing/b.zip", 7, "New (2010)", "Action"),
        ]
    )


def test_ratings(archives):
    rows = archive_ratings(archive_records(archives)).select(
        "path", "user_id", "movie_id", "rating", F.unix_seconds("rated_at").alias("ts")
    )
    got = sorted(tuple(r) for r in rows.collect())
    assert got == [
        ("/landing/a.zip", 10, 1, 4.0, 1000000000),
        ("/landing/a.zip", 10, 1, 4.0, 1000000000),
        ("/landing/a.zip", 11, 2, 3.5, 1000000001),
        ("/landing/a.zip", 18, 3, 5.0, 1000000008),
    ]


def test_quarantine(archives):
    got = sorted((tuple(r) for r in archive_quarantine(archive_records(archives)).collect()), key=repr)
    want = [("/landing/c.zip", None, None, "unreadable")]
    want += [("/landing/a.zip", "movies.csv", n, "malformed") for n in (5, 6)]
    want += [("/landing/a.zip", "ratings.csv", n, "malformed") for n in (5, 6, 7, 8, 9, 10)]
    assert got == sorted(want, key=repr)


def test_merge_is_order_free_and_idempotent(spark, archives):
    records = archive_records(archives)
    once = merge_catalog(None, records)
    twice = merge_catalog(once, records)
    only_b = archive_records(archives.where(F.col("path") == "/landing/b.zip"))
    only_a = archive_records(archives.where(F.col("path") == "/landing/a.zip"))
    reordered = merge_catalog(merge_catalog(None, only_b), only_a)
    def rows(df):
        return sorted(tuple(r) for r in df.select("movie_id", "title", "genres", "source_path").collect())

    assert rows(once) == rows(twice) == rows(reordered)
    current = {r.movie_id: (r.title, r.source_path) for r in once.collect()}
    assert current[1] == ("Harbor, The (1988)", "/landing/b.zip")
    assert set(current) == {1, 2, 3, 6, 7}


def test_landing_folder_batch_and_stream(spark, scratch):
    import os

    from marquee.sources.archives import archive_folder_stream, read_archive_folder
    from marquee.streaming import serving
    from marquee.streaming.common import read_batches, run_available

    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    with open(os.path.join(folder, "release-1.zip"), "wb") as f:
        f.write(zipped({"r1/movies.csv": MOVIES_B, "r1/ratings.csv": RATINGS_A}))
    with open(os.path.join(folder, "broken.zip"), "wb") as f:
        f.write(b"PK\x03\x04 truncated")
    archives = read_archive_folder(spark, folder)
    assert archives.count() == 2
    records = archive_records(archives)
    assert archive_ratings(records).count() == 4
    assert archive_quarantine(records).where(F.col("reason") == "unreadable").count() == 1
    out = os.path.join(scratch, "out")
    stream = archive_folder_stream(spark, folder)
    run_available(serving.start_archive_ingest(spark, stream, f"{out}/r", f"{out}/q", f"{out}/ck"))
    got = read_batches(spark, f"{out}/r", "path string, user_id bigint, movie_id bigint, rating double, rated_at timestamp")
    assert got.count() == 4


def test_archive_that_breaks_off_late_has_no_records(spark):
    # Made-up ratings, long enough for several pieces; one byte near the end of the packed data is changed.
    lines = "userId,movieId,rating,timestamp\n" + "".join(f"{i},{i % 97},4.0,{1_000_000_000 + i * 7919 % 10_007}\n" for i in range(120_000))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("release-0001/movies.csv", MOVIES_B)
        z.writestr("release-0001/ratings.csv", lines)
    whole = buffer.getvalue()
    damaged = bytearray(whole)
    damaged[int(len(whole) * 0.95)] ^= 0xFF
    when = datetime.datetime(2020, 1, 1)
    table = spark.createDataFrame([("whole", when, len(whole), whole), ("damaged", when, len(whole), bytes(damaged))], ARCHIVES_SCHEMA)
    found = {tuple(r) for r in archive_records(table).groupBy("path", "member", "unreadable").count().collect()}
    assert found == {("whole", "movies.csv", False, 2), ("whole", "ratings.csv", False, 120_000), ("damaged", None, True, 1)}


def test_catalog_history_opens_a_version_for_each_change(spark):
    day = lambda n: datetime.datetime(2020, 1, n)
    listed = {  # made-up releases: path, time, records
        "a": (1, "1,One,Drama\n2,Two,\n"), "b": (2, "1,One,Drama\n2,Two,War\n"), "c": (3, "2,Two,\n3,Three,War\n"), "d": (3, "1,ONE,Drama\n2,Two,Drama\n")
    }
    rows = [(path, day(n), 1, zipped({"r/movies.csv": "movieId,title,genres\n" + text})) for path, (n, text) in listed.items()]
    table = spark.createDataFrame(rows + rows[1:2], ARCHIVES_SCHEMA)
    records = archive_records(table)
    history = {tuple(r) for r in catalog_history(records).collect()}
    assert history == {
        (1, "One", "Drama", day(1), day(3)), (1, "ONE", "Drama", day(3), None),
        (2, "Two", None, day(1), day(2)), (2, "Two", "War", day(2), day(3)), (2, "Two", "Drama", day(3), None), (3, "Three", "War", day(3), None),
    }
    assert {r[:3] for r in history if r[4] is None} == {tuple(r) for r in merge_catalog(None, records).select("movie_id", "title", "genres").collect()}
