"""The sparse Spark model against a dense NumPy evaluation of the same formulas, on random data."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marquee.operators import block_scoring
from marquee.operators.pairs import pair_products
from marquee.plans import model, recommend
from marquee.sources import RAW_RATINGS_SCHEMA, clean_ratings


def random_ratings(seed: int, users: int = 40, movies: int = 25, rows: int = 400):
    rng = np.random.default_rng(seed)
    # A heavy user and a hot movie, as in real data.
    u = np.concatenate([rng.integers(0, users, rows), np.zeros(rows // 4, dtype=int)])
    m = np.concatenate([rng.integers(0, movies, rows), rng.integers(0, movies, rows // 4)])
    m[: rows // 5] = 0
    r = rng.integers(1, 11, len(u)) / 2
    return [(int(a), int(b), float(c), 1_000_000 + i) for i, (a, b, c) in enumerate(zip(u, m, r))]


def dense_model(rows, min_ratings: int):
    counts: dict[int, int] = {}
    for _, m, _, _ in rows:
        counts[m] = counts.get(m, 0) + 1
    items = sorted(m for m, c in counts.items() if c >= min_ratings)
    users = sorted({u for u, m, _, _ in rows if m in items})
    ui = {u: i for i, u in enumerate(users)}
    mi = {m: i for i, m in enumerate(items)}
    total = np.zeros((len(users), len(items)))
    n = np.zeros((len(users), len(items)))
    for u, m, r, _ in rows:
        if m in mi:
            total[ui[u], mi[m]] += r
            n[ui[u], mi[m]] += 1
    cells = np.divide(total, n, out=np.zeros_like(total), where=n > 0)
    norms = np.sqrt((cells**2).sum(axis=0))
    sims = (cells.T @ cells) / np.outer(norms, norms)
    np.fill_diagonal(sims, 1.0)
    seen = cells > 0
    num = cells @ sims
    den = seen.astype(float) @ sims
    return items, users, cells, sims, num, den, seen


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_sparse_model_matches_dense(spark, seed):
    rows = random_ratings(seed)
    ratings = clean_ratings(spark.createDataFrame(rows, RAW_RATINGS_SCHEMA))
    fitted = model.fit_in_memory(ratings, min_ratings=5, max_items=1000, block_size=4)
    items, users, cells, sims, num, den, seen = dense_model(rows, 5)
    got = {(r.movie_id, r.other_id): r.similarity for r in fitted.sims.collect()}
    for i, a in enumerate(items):
        for j, b in enumerate(items):
            if sims[i, j] > 0:
                assert got[(a, b)] == pytest.approx(sims[i, j], abs=1e-12)
            else:
                assert (a, b) not in got
    for scores in (recommend.predict_scores(fitted), recommend.predict_scores(replace(fitted, max_items=None))):
        got_s = {(r.user_id, r.movie_id): (r.predicted_score, r.seen) for r in scores.collect()}
        expected = {
            (u, items[j]): (num[i, j] / den[i, j], bool(seen[i, j]))
            for i, u in enumerate(users)
            for j in range(len(items))
            if den[i, j] > 0
        }
        assert set(got_s) == set(expected)
        for k, (v, s) in expected.items():
            assert got_s[k][0] == pytest.approx(v, abs=1e-9) and got_s[k][1] == s


@pytest.mark.parametrize("items", [30, 2500])
def test_rankings_of_large_models_equal_dense_products(spark, monkeypatch, items):
    # 2,500 items need several column blocks of the size set here.
    monkeypatch.setattr(block_scoring, "BLOCK_BYTES", 12_000_000 if items > 100 else 2_000)
    assert block_scoring.column_blocks(items) > 2
    rng = np.random.default_rng(items)
    users = 40
    cells = np.where(rng.random((users, items)) < 5 / items, rng.integers(1, 11, (users, items)) / 2, 0)
    cells[0, 5:200] = rng.integers(1, 11, cells[0, 5:200].shape) / 2  # a very active user
    norms = np.sqrt((cells**2).sum(axis=0))
    norms[norms == 0] = 1
    sims = cells.T @ cells / np.outer(norms, norms)
    np.fill_diagonal(sims, 1.0)
    table = lambda array, names: spark.createDataFrame(pd.DataFrame(dict(zip(names, (*np.nonzero(array), array[np.nonzero(array)])))))
    fitted = model.ItemModel(
        spark.range(items).withColumnRenamed("id", "movie_id"), table(cells, ["user_id", "movie_id", "rating"]), table(sims, ["movie_id", "other_id", "similarity"]), None
    )
    seen = cells > 0
    den = seen @ sims
    score = np.where((den > 0) & ~seen, cells @ sims / np.where(den > 0, den, 1), -np.inf)
    expected = set()
    for user in range(users):
        order = np.lexsort((np.arange(items), -np.round(score[user], 9)))[:10]
        expected |= {(user, rank, int(i)) for rank, i in enumerate(order, 1) if score[user, i] > -np.inf}
    assert {(r.user_id, r.rank, r.movie_id) for r in recommend.top_unseen(fitted).collect()} == expected


def test_scores_of_given_pairs(spark):
    ratings = clean_ratings(spark.createDataFrame(random_ratings(7, users=60, movies=30, rows=900), RAW_RATINGS_SCHEMA))
    fitted = model.fit_in_memory(ratings, min_ratings=5, max_items=1000)
    every = {(r.user_id, r.movie_id): r.predicted_score for r in recommend.predict_scores(fitted).collect()}
    pairs = [(u, m) for u in range(0, 60, 7) for m in (0, 3, 29, 99)]
    found = recommend.score_pairs(fitted, spark.createDataFrame(pairs + pairs[:3], "user_id long, movie_id long")).collect()
    assert {(r.user_id, r.movie_id): r.predicted_score for r in found} == {pair: pytest.approx(every[pair]) for pair in pairs if pair in every}
    assert len(found) == sum(pair in every for pair in pairs)


@pytest.mark.parametrize("block_size", [2, 1000])
def test_similarities_of_seeds_equal_the_full_model(spark, block_size):
    ratings = clean_ratings(spark.createDataFrame(random_ratings(5), RAW_RATINGS_SCHEMA))
    fitted = model.fit_in_memory(ratings, min_ratings=5)
    seeds = spark.createDataFrame([(0,), (4,), (4,), (999,)], "movie_id long")
    got = {(r.movie_id, r.other_id): r.similarity for r in model.seed_similarities(fitted.cells, seeds, block_size).collect()}
    expected = {(r.movie_id, r.other_id): r.similarity for r in fitted.sims.collect() if r.movie_id in (0, 4) and r.movie_id != r.other_id}
    assert got == {pair: pytest.approx(value) for pair, value in expected.items()}


@pytest.mark.parametrize("block_size", [1, 2, 3, 1000])
def test_pair_products_do_not_depend_on_blocking(spark, block_size):
    rows = [(u, m, float((u * 7 + m) % 9 + 1) / 2) for u in range(6) for m in range(9) if (u + m) % 3]
    rows += [(99, m, 1.0) for m in range(9)]
    cells = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    got = {(r.item_a, r.item_b): r.dot for r in pair_products(cells, block_size).collect()}
    expected: dict = {}
    by_user: dict = {}
    for u, m, r in rows:
        by_user.setdefault(u, []).append((m, r))
    for items in by_user.values():
        for a, ra in items:
            for b, rb in items:
                if a < b:
                    expected[(a, b)] = expected.get((a, b), 0.0) + ra * rb
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == pytest.approx(v)


def test_similarity_laws(spark, small_dir):
    from marquee.sources import Tables

    fitted = model.fit_in_memory(Tables(spark, small_dir).ratings())
    sims = fitted.sims
    assert sims.where((F.col("similarity") <= 0) | (F.col("similarity") > 1 + 1e-12)).count() == 0
    mirrored = sims.select(F.col("other_id").alias("movie_id"), F.col("movie_id").alias("other_id"), F.col("similarity").alias("s2"))
    joined = sims.join(mirrored, ["movie_id", "other_id"], "full")
    assert joined.where(F.col("similarity").isNull() | F.col("s2").isNull()).count() == 0
    assert joined.where(F.abs(F.col("similarity") - F.col("s2")) > 1e-12).count() == 0


def test_top_scores_rank_by_rounded_score_then_id():
    from marquee.operators.block_scoring import Block, _top_scores

    # Made-up similarities: movies 2 to 5 score 4 give or take less than the rounding, movie 6 less, movie 7 nothing.
    ids = np.arange(1, 8)
    matrix = np.eye(7)
    matrix[0, 1:5], matrix[1, 1:5] = 0.5, [0, 1e-11, 2e-11, 0]
    matrix[2, 5] = 1.0
    cells = pd.DataFrame({"user_id": [1, 1], "movie_id": [1, 3], "rating": [4.0, 1.0]})
    found = _top_scores(cells, Block(ids, ids, matrix), 3, False)
    assert found["movie_id"].to_list() == [2, 4, 5] and found["rank"].to_list() == [1, 2, 3]
    everything = _top_scores(cells, Block(ids, ids, matrix), 20, False)
    assert everything["movie_id"].to_list() == [2, 4, 5, 6]


def test_equal_scores_are_settled_by_the_first_columns(monkeypatch):
    rng = np.random.default_rng(3)
    ids = np.arange(0, 1200, 4)
    matrix = rng.random((300, 300)) * (rng.random((300, 300)) < 0.5)
    matrix[7] = 0
    matrix[7, 290:] = 0.5  # few links, none of them in the first columns
    rated = {1: [(0, 3.0), (40, 3.0)], 2: [(28, 4.5)], 3: [(8, 2.0), (12, 5.0), (400, 3.5)], 4: [(5, 1.0)]}
    cells = pd.DataFrame([(u, m, r) for u, row in rated.items() for m, r in row], columns=["user_id", "movie_id", "rating"])
    ranked, widths = block_scoring._ranked, {}

    def watched(chunk, block, *rest):
        widths.update({user: len(block.columns) for user in chunk["user_id"]})
        return ranked(chunk, block, *rest)

    block = block_scoring.Block(ids, ids, matrix)
    monkeypatch.setattr(block_scoring, "_ranked", watched)
    found = block_scoring._top_scores(cells, block, 5, False).sort_values(["user_id", "rank"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(found, ranked(cells, block, 5, False))
    assert widths == {1: block_scoring.LEADING, 2: 300, 3: 300, 4: 300}
