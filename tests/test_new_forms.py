"""Rankings with seen items, explanations, title lists and the comparison with popularity, against their laws."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marquee import jobs
from marquee.plans import recommend


@pytest.fixture(scope="module")
def unseen(spark, small_dir):
    return {(r.user_id, r.movie_id): r for r in jobs.recommend_all_users_job(spark, small_dir).collect()}


def test_rankings_with_seen_items(spark, small_dir, unseen):
    model = jobs.default_model(spark, small_dir)
    scores = defaultdict(list)
    for r in jobs.recommend.predict_scores(model).collect():
        scores[r.user_id].append((-round(r.predicted_score, 9), r.movie_id, r.seen))
    catalog = {r.movie_id for r in jobs.Tables(spark, small_dir).movies().collect()}
    want = {
        (user, rank, movie, seen)
        for user, rows in scores.items()
        for rank, (_, movie, seen) in enumerate(sorted(rows)[:10], start=1)
        if movie in catalog
    }
    got = jobs.recommend_with_seen_job(spark, small_dir).collect()
    assert {(r.user_id, r.rank, r.movie_id, r.seen) for r in got} == want
    for r in got:
        assert r.seen or abs(unseen[r.user_id, r.movie_id].predicted_score - r.predicted_score) < 1e-9


def test_explanations_name_the_largest_share(spark, small_dir):
    model = jobs.default_model(spark, small_dir)
    sims = {(r.movie_id, r.other_id): r.similarity for r in model.sims.collect()}
    cells = defaultdict(dict)
    for r in model.cells.collect():
        cells[r.user_id][r.movie_id] = r.rating
    got = jobs.explain_recommendations_job(spark, small_dir).collect()
    answers = jobs.recommend_for_requests_job(spark, small_dir).collect()
    assert sorted((r.request_id, r.rank, r.movie_id) for r in got) == sorted((r.request_id, r.rank, r.movie_id) for r in answers)
    for r in got[:300]:
        parts = {s: sims.get((r.movie_id, s), 0.0) * stars for s, stars in cells[r.user_id].items()}
        total = sum(parts.values())
        best = min(parts, key=lambda s: (-round(parts[s] / total, 9), s))
        assert r.because_movie_id == best and r.because_rating == cells[r.user_id][best]
        assert abs(r.share - parts[best] / total) < 1e-9


def test_title_lists_hold_the_search_answers(spark, small_dir):
    want = defaultdict(list)
    for r in jobs.recommend_from_searches_job(spark, small_dir).collect():
        want[r.search_id].append((r.rank, r.movie_id, r.title, r.year, round(r.similarity_score, 9)))
    got = {r.search_id: [(*e[:4], round(e[4], 9)) for e in r.recommendations] for r in jobs.title_recommendation_lists_job(spark, small_dir).collect()}
    assert {k: v for k, v in got.items() if v} == {k: sorted(v) for k, v in want.items()}


def test_comparison_with_popularity(spark, small_dir):
    rows = {r.method: r for r in jobs.compare_recommenders_job(spark, small_dir).collect()}
    hits = jobs.holdout_hit_rate_job(spark, small_dir).first()
    assert tuple(rows["similarity"])[1:4] == tuple(hits)

    held, model = jobs._holdout(spark, small_dir)
    items = [r.movie_id for r in model.items.orderBy("item_rank").collect()]
    catalog = {r.movie_id for r in jobs.Tables(spark, small_dir).movies().collect()}
    seen = defaultdict(set)
    for r in model.cells.collect():
        seen[r.user_id].add(r.movie_id)
    listed, n_hits = set(), 0
    for r in held.where(F.col("movie_id").isin(items)).collect():
        top = {m for m in [m for m in items if m not in seen[r.user_id]][:10] if m in catalog}
        listed |= top
        n_hits += r.movie_id in top
    assert (rows["popularity"].n_hits, rows["popularity"].n_movies) == (n_hits, len(listed))


def test_release_recommendations_are_written_once(spark, small_dir):
    first, again = (jobs.release_recommendations_job(spark, small_dir) for _ in range(2))
    assert first.inputFiles() == again.inputFiles()
    assert first.count() == first.select("user_id", "rank").distinct().count()
    ratings = jobs.ingest_archive_ratings_job(spark, small_dir)
    assert first.join(ratings, ["user_id", "movie_id"]).isEmpty()


def test_bands_of_popularity_add_up(spark, small_dir):
    fitted = jobs.default_model(spark, small_dir)
    lists = [r.movie_id for r in recommend.top_unseen(fitted).collect()]
    items = fitted.items.collect()
    found = {r.popularity_band: r for r in jobs.niche_discovery_job(spark, small_dir).collect()}
    for band, row in found.items():
        own = {r.movie_id: r.rating_count for r in items if -(-10 * r.item_rank // len(items)) == band}
        assert (row.n_movies, row.n_recommended) == (len(own), len(own.keys() & set(lists)))
        assert row.rating_share == pytest.approx(sum(own.values()) / sum(r.rating_count for r in items))
        assert row.recommendation_share == pytest.approx(sum(i in own for i in lists) / len(lists))
    assert sum(r.n_movies for r in found.values()) == len(items)
