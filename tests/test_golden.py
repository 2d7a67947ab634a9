"""Hand-checked values on the tiny made-up fixture."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from marquee.operators import block_scoring
from marquee.operators.title_match import resolve_titles
from marquee.plans import analytics, catalog, model, recommend
from marquee.sources import clean_ratings
from tests import fixtures


@pytest.fixture(scope="module")
def movies(spark):
    return fixtures.movies(spark)


@pytest.fixture(scope="module")
def ratings(spark):
    return clean_ratings(fixtures.raw_ratings(spark))


@pytest.fixture(scope="module")
def fitted(ratings):
    return model.fit_in_memory(ratings, min_ratings=2, max_items=1000)


def close(a, b, tol=1e-4):
    return a is not None and b is not None and abs(a - b) <= tol


def test_years_and_coverage(movies):
    years = [r.year for r in catalog.catalog_features(movies).orderBy("movie_id").collect()]
    assert years == [1995, 1999, 1987, 2001, None, None, 1987, 1995]
    row = catalog.year_coverage(movies).first()
    assert row.movies_with_year == 6 and row.year_percent == pytest.approx(75.0)


def test_genre_vocabulary(movies):
    rows = catalog.genre_vocabulary(movies).orderBy("position").collect()
    assert [r.genre for r in rows] == ["Adventure", "Animation", "Children's", "Comedy", "Drama", "Film-Noir", "Sci-Fi"]


def test_title_lookups(spark, movies):
    searches = spark.createDataFrame(
        [(1, "Harbor, The (1987)", True), (2, "Kite (1995)", True), (3, "Kite (1995)", False), (4, "kite", False)],
        "search_id long, query string, exact_match boolean",
    )
    got = {r.search_id: r.movie_id for r in resolve_titles(movies, searches).collect()}
    assert got == {1: 3, 2: 8, 3: 1, 4: None}


def test_movie_stats(ratings):
    rows = {r.movie_id: r for r in analytics.movie_stats(ratings).collect()}
    expected = {
        1: (4, 3.5, 1.2910, 2, 5, 3, 4, 4),
        2: (2, 4.5, 0.7071, 4, 5, 4, 5, 5),
        3: (3, 3.3333, 2.0817, 1, 5, 4, 4, 5),
        4: (3, 2.8333, 1.7559, 1, 4.5, 3, 3, 4.5),
        5: (2, 1.75, 0.3536, 1.5, 2, 1.5, 2, 2),
        6: (2, 3.5, 0.7071, 3, 4, 3, 4, 4),
        7: (1, 3.5, None, 3.5, 3.5, 3.5, 3.5, 3.5),
        99: (1, 0.5, None, 0.5, 0.5, 0.5, 0.5, 0.5),
    }
    assert set(rows) == set(expected)
    for mid, (n, avg, std, lo, hi, q25, med, q75) in expected.items():
        r = rows[mid]
        assert r.rating_count == n and close(r.avg_rating, avg)
        assert (r.std_rating is None) if std is None else close(r.std_rating, std)
        assert (r.min_rating, r.max_rating, r.q25_rating, r.median_rating, r.q75_rating) == (lo, hi, q25, med, q75)


def test_user_stats(ratings):
    rows = {r.user_id: r for r in analytics.user_stats(ratings).collect()}
    assert rows[2].user_rating_count == 4 and close(rows[2].user_avg_rating, 3.25) and close(rows[2].user_std_rating, 1.7078)
    assert rows[7].user_rating_count == 1 and rows[7].user_std_rating is None


def test_distribution_and_summary(ratings):
    dist = {r.rating: r.n for r in analytics.rating_distribution(ratings).collect()}
    assert dist == {0.5: 1, 1.0: 2, 1.5: 1, 2.0: 2, 3.0: 3, 3.5: 1, 4.0: 4, 4.5: 1, 5.0: 3}
    s = analytics.rating_summary(ratings).first()
    assert close(s.mean_rating, 3.1111) and s.median_rating == 3.25 and s.mode_rating == 4.0
    assert analytics.positive_rating_share(ratings).first().positive_share == pytest.approx(0.5)


def test_genre_stats(movies, ratings):
    got = {r.genre: (r.total_ratings, round(r.avg_rating, 4)) for r in analytics.genre_stats(movies, ratings).collect()}
    assert got == {
        "Adventure": (6, 3.8333),
        "Animation": (6, 3.8333),
        "Children's": (4, 3.5),
        "Drama": (4, 3.375),
        "Comedy": (3, 2.8333),
        "Film-Noir": (3, 3.3333),
        "(no genres listed)": (2, 3.5),
        "Sci-Fi": (2, 1.75),
    }


def test_cells_and_model_stats(movies, fitted):
    cells = {(r.user_id, r.movie_id): r.rating for r in fitted.cells.collect()}
    assert len(cells) == 15 and cells[(2, 4)] == 2.0
    s = model.model_stats(fitted, movies).first()
    assert (s.n_users, s.n_movies) == (6, 6) and close(s.sparsity, 0.5833) and close(s.coverage, 75.0)


SIMS = {
    (1, 2): 0.8501, (1, 3): 0.5669, (1, 4): 0.5941,
    (2, 3): 0.0964, (2, 4): 0.3171, (3, 4): 0.5640, (5, 6): 1.0,
}


def test_similarities(fitted):
    got = {(r.movie_id, r.other_id): r.similarity for r in fitted.sims.collect()}
    expected = {}
    for (a, b), v in SIMS.items():
        expected[(a, b)] = expected[(b, a)] = v
    for i in range(1, 7):
        expected[(i, i)] = 1.0
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert close(got[k], v), k


def test_similar_movies_padding(spark, fitted):
    seeds = spark.createDataFrame([(1,), (6,), (7,)], "movie_id long")
    rows = recommend.similar_movies(fitted, n=3, seeds=seeds).collect()
    by_seed = {}
    for r in sorted(rows, key=lambda r: (r.movie_id, r.rank)):
        by_seed.setdefault(r.movie_id, []).append((r.other_id, round(r.similarity, 4)))
    assert [o for o, _ in by_seed[1]] == [2, 4, 3]
    assert by_seed[6] == [(5, 1.0), (1, 0.0), (2, 0.0)]
    assert 7 not in by_seed


PREDICTED = {
    1: {1: 3.7100, 2: 4.2882, 3: 2.5372, 4: 3.2558},
    2: {1: 3.8616, 2: 4.1687, 3: 3.1595, 4: 3.1195},
    3: {1: 3.6747, 2: 3.4527, 3: 3.8663, 4: 3.9564},
    4: {1: 3.0854, 2: 2.3055, 3: 3.9146, 4: 3.4610},
    5: {5: 3.0, 6: 3.0},
    6: {5: 2.25, 6: 2.25},
}


@pytest.mark.parametrize("block_bytes", [1 << 20, 64])
def test_predicted_scores(fitted, block_bytes, monkeypatch):
    monkeypatch.setattr(block_scoring, "BLOCK_BYTES", block_bytes)
    scores = recommend.predict_scores(replace(fitted, max_items=6))
    got = {(r.user_id, r.movie_id): r.predicted_score for r in scores.collect()}
    expected = {(u, m): v for u, d in PREDICTED.items() for m, v in d.items()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert close(got[k], v), k


def test_recommend_unseen(movies, fitted):
    recs = recommend.recommend_for_users(fitted, movies).collect()
    got = {(r.user_id, r.rank): r.movie_id for r in recs}
    assert got == {(1, 1): 4, (2, 1): 3, (3, 1): 2, (4, 1): 4, (4, 2): 2}


def test_invalid_ratings_are_quarantined(spark):
    # Made-up invalid rows: null, zero, negative, above 5 and off the half-star grid.
    extra = [(9, 1, None, 1), (9, 1, 0.0, 2), (9, 1, -1.0, 3), (9, 1, 5.5, 4), (9, 1, 3.2, 5), (9, 1, 4.0, None)]
    from marquee.sources import ratings_rejects

    raw = fixtures.raw_ratings(spark, extra)
    clean = clean_ratings(raw)
    rejects = ratings_rejects(raw)
    assert clean.count() + rejects.count() == raw.count()
    reasons = sorted(r.reason for r in rejects.collect())
    assert reasons == ["invalid", "invalid", "invalid", "invalid", "missing"]
    assert clean.where(F.col("rated_at").isNull()).count() == 1
