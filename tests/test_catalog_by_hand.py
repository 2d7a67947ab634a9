"""Catalog jobs on a few made-up movies, with results worked out by hand."""

from __future__ import annotations

import os

from marquee import jobs
from marquee.plans import catalog
from marquee.sources import MOVIES_SCHEMA, RAW_RATINGS_SCHEMA


def test_genre_flags_are_true_where_the_genre_is_listed(spark):
    rows = [(1, "A (1990)", "Drama|Sci-Fi"), (2, "B", "(no genres listed)"), (3, "C (1991)", None), (4, None, "Sci-Fi")]
    flagged = catalog.catalog_with_genre_flags(spark.createDataFrame(rows, MOVIES_SCHEMA))
    assert [name for name in flagged.columns if name.startswith("genre_")] == ["genre_drama", "genre_sci-fi"]
    assert {r.movie_id: (r["genre_drama"], r["genre_sci-fi"]) for r in flagged.collect()} == {
        1: (True, True), 2: (False, False), 3: (False, False), 4: (False, True)
    }


def test_model_catalog_starts_at_twenty_ratings(spark, scratch):
    movies = [(1, "Nineteen (1990)", "Drama"), (2, "Twenty (1991) ", "Drama|War"), (3, "Unrated (1992)", "War"), (4, "Many (1993)", None)]
    counts = {1: 19, 2: 20, 4: 25, 99: 30}  # the last is not in the catalog
    ratings = [(user, movie, 4.0, 1_000_000_000) for movie, n in counts.items() for user in range(n)]
    ratings += [(50, 1, 9.0, 1_000_000_000)]  # not a valid rating, so movie 1 stays at nineteen
    spark.createDataFrame(movies, MOVIES_SCHEMA).write.parquet(os.path.join(scratch, "movies.parquet"))
    spark.createDataFrame(ratings, RAW_RATINGS_SCHEMA).write.parquet(os.path.join(scratch, "ratings.parquet"))
    found = {tuple(r[:4]) + (tuple(r.genres_list or ()),) for r in jobs.prepare_model_catalog_job(spark, scratch).collect()}
    assert found == {(2, "Twenty (1991) ", "Drama|War", None, ("Drama", "War")), (4, "Many (1993)", None, 1993, ())}
