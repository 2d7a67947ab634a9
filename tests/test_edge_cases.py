"""Every job on tiny made-up tables with awkward rows, including an empty rating table."""

from __future__ import annotations

import datetime
import io
import os
import zipfile

import pytest

from marquee import jobs
from marquee.sources import (
    ARCHIVES_SCHEMA,
    MOVIES_SCHEMA,
    RAW_RATINGS_SCHEMA,
    TITLE_SEARCHES_SCHEMA,
    USER_REQUESTS_SCHEMA,
)

# Made-up catalog rows covering title and genre oddities.
MOVIES = [
    (1, "Plain (1999)", "Drama|Comedy"),
    (2, "Range (2006-2007)", "Drama"),
    (3, "Newline (2001)\n", "Comedy|Drama|Comedy"),
    (4, None, "Horror"),
    (5, "No Genres (1980)", None),
    (6, "Sentinel (1975)", "(no genres listed)"),
    (7, "Plain (1999)", "Drama"),
    (8, "Zero (0000)", "Sci-Fi"),
]

JOB_NAMES = sorted(n for n in dir(jobs) if n.endswith("_job"))


def _zip() -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("r/movies.csv", "movieId,title,genres\n1,A (2000),Drama\n")
        z.writestr("r/ratings.csv", "userId,movieId,rating,timestamp\n1,1,4.0,100\n")
    return buf.getvalue()


def _write(spark, folder, ratings):
    now = datetime.datetime(2024, 1, 1)
    content = _zip()
    tables = {
        "movies": (MOVIES, MOVIES_SCHEMA),
        "ratings": (ratings, RAW_RATINGS_SCHEMA),
        "archives": ([("/a.zip", now, len(content), content)], ARCHIVES_SCHEMA),
        "title_searches": (
            [(1, "Plain (1999)", True, now), (2, "", False, now), (3, None, True, now), (3, None, True, now)],
            TITLE_SEARCHES_SCHEMA,
        ),
        "user_requests": ([(1, 1, now), (2, 99, now), (3, 1, now)], USER_REQUESTS_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))


def _ratings():
    rows = []
    # Movie 1 has exactly 20 valid rows, movie 7 has 19, movie 99 is not in the catalog.
    for u in range(20):
        rows.append((u, 1, float(1 + u % 9) / 2 + 0.5, 1_000_000 + u))
    for u in range(19):
        rows.append((u, 7, 3.0, 2_000_000 + u))
    for u in range(25):
        rows.append((u, 99, 4.5, None))
        rows.append((u, 2, 2.0, 0))
    rows += [(1, 3, None, 5), (1, 3, 0.0, 5), (1, 3, 7.5, 5)]
    return rows


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    _write(spark, folder, [])
    return folder


@pytest.fixture(scope="module")
def edge_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("edge"))
    _write(spark, folder, _ratings())
    return folder


@pytest.mark.parametrize("name", JOB_NAMES)
def test_job_runs_on_empty_ratings(spark, empty_folder, name):
    df = getattr(jobs, name)(spark, empty_folder)
    df.count()


@pytest.mark.parametrize("name", JOB_NAMES)
def test_job_runs_on_edge_rows(spark, edge_folder, name):
    df = getattr(jobs, name)(spark, edge_folder)
    df.count()


def test_edge_values(spark, edge_folder):
    years = {r.movie_id: r.year for r in jobs.catalog_features_job(spark, edge_folder).collect()}
    assert years == {1: 1999, 2: None, 3: None, 4: None, 5: 1980, 6: 1975, 7: 1999, 8: 0}
    items = {r.movie_id for r in jobs.popular_movies_job(spark, edge_folder).collect()}
    assert items == {1, 2, 99}
    summary = jobs.rating_summary_job(spark, edge_folder).first()
    assert summary.mode_rating == 2.0
    genres = {r.genre: r.total_ratings for r in jobs.genre_stats_job(spark, edge_folder).collect()}
    assert genres["Drama"] == 20 + 25 + 19 and "Horror" not in genres
    recs = jobs.recommend_all_users_job(spark, edge_folder).collect()
    assert all(r.movie_id != 99 for r in recs)


def test_empty_ratios_are_null(spark, empty_folder):
    assert jobs.positive_rating_share_job(spark, empty_folder).first().positive_share is None
    row = jobs.user_concentration_job(spark, empty_folder).first()
    assert (row.top_users, row.top_share) == (0, None)
    stats = jobs.model_stats_job(spark, empty_folder).first()
    assert (stats.n_users, stats.n_movies, stats.sparsity) == (0, 0, None)
    summary = jobs.rating_summary_job(spark, empty_folder).first()
    assert (summary.mean_rating, summary.median_rating, summary.mode_rating) == (None, None, None)
