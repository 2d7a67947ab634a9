"""Recommendations from a fitted :class:`~marquee.plans.model.ItemModel`.

Requests are DataFrames, so answering one user and answering every user is
the same job.

Scores come from block matrix products at every model size (see
:mod:`marquee.operators.block_scoring`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import percent_text, release_year, score_key, year_text
from marquee.operators.block_scoring import block_neighbours, block_scores, block_top, broadcast_similarity
from marquee.operators.cosine_join import nearest_by_cosine
from marquee.operators.ranking import top_n_per_group
from marquee.operators.title_match import RESOLVED_CTE, resolve_titles
from marquee.plans.model import SIMILARITY_CTE, UNCAPPED_SIMILARITY_CTE, ItemModel, items_for_join
from marquee.workspace import written_table
from marquee.plans.sql_common import MODEL_ITEMS_CTE, VALID_RATINGS_CTE, YEAR_EXPR

DEFAULT_N = 10


def _catalog(model: ItemModel, movies: DataFrame) -> DataFrame:
    """Catalog rows of the model's items, broadcast when the item cap bounds their number.

    Popular picks fill most recommendation lists, so a join by shuffle would pile them up in few tasks.
    """
    rows = movies.join(items_for_join(model.items, model.max_items), "movie_id", "left_semi")
    rows = rows.select("movie_id", "title", release_year("title").alias("year"))
    return F.broadcast(rows) if model.sims_broadcastable else rows


# --- similar items ------------------------------------------------------------------


def similar_movies(model: ItemModel, n: int = DEFAULT_N, seeds: DataFrame | None = None) -> DataFrame:
    """The ``n`` most similar other items of every item (or of each ``seeds.movie_id``).

    Order: similarity rounded to nine decimals descending, then lower id.  When
    fewer than ``n`` items have a positive similarity, the list is padded with
    the lowest-id items at similarity 0, as a dense similarity column would be.
    The seed itself is excluded by id.  Output: ``movie_id, rank, other_id, similarity``.
    A capped model reads the lists off its broadcast dense matrix.
    """
    if model.sims_broadcastable:
        seed_ids = model.items.select("movie_id") if seeds is None else seeds.select("movie_id")
        return block_neighbours(seed_ids, _dense(model), n)
    return join_similar_movies(model, n, seeds)


def join_similar_movies(model: ItemModel, n: int = DEFAULT_N, seeds: DataFrame | None = None) -> DataFrame:
    """:func:`similar_movies` with windows over the similarity table (any model size)."""
    sims = model.sims.where(F.col("movie_id") != F.col("other_id"))
    seed_ids = model.items.select("movie_id")
    if seeds is not None:
        seed_ids = seeds.select("movie_id").distinct().join(seed_ids, "movie_id", "left_semi")
        sims = sims.join(seed_ids, "movie_id", "left_semi")
    return ranked_neighbours(sims, seed_ids, model.items, n)


def ranked_neighbours(sims: DataFrame, seed_ids: DataFrame, items: DataFrame, n: int) -> DataFrame:
    """Ranks 1..n of each seed's other items, given their positive similarities, padded as in :func:`similar_movies`."""
    order = [F.desc(score_key("similarity")), F.asc("other_id")]
    positive = top_n_per_group(sims, ["movie_id"], order, n).drop("rank")
    # The n + 1 lowest item ids are enough padding for any seed (one may be the seed).
    pad_ids = items.select("movie_id").orderBy("movie_id").limit(n + 1).agg(F.sort_array(F.collect_list("movie_id")))
    pads = seed_ids.select(
        "movie_id", F.explode(pad_ids.scalar()).alias("other_id"), F.lit(0.0).alias("similarity")
    ).where(F.col("movie_id") != F.col("other_id"))
    both = positive.unionByName(pads).groupBy("movie_id", "other_id").agg(F.max("similarity").alias("similarity"))
    ranked = top_n_per_group(both, ["movie_id"], order, n)
    return ranked.select("movie_id", F.col("rank").cast("int"), "other_id", "similarity")


# --- per-user scores ------------------------------------------------------------------


def user_cells(model: ItemModel, users: DataFrame | None = None) -> DataFrame:
    """The cells of the requested users (all users when ``users`` is None)."""
    cells = model.cells
    if users is not None:
        cells = cells.join(users.select("user_id").distinct(), "user_id", "left_semi")
    return cells


def seen_movies(model: ItemModel, users: DataFrame) -> DataFrame:
    """For each requested user, the items they have a cell for, with the cell value."""
    return user_cells(model, users).select("user_id", "movie_id", "rating")


def _dense(model: ItemModel):
    """Broadcast dense similarity matrix of a capped model, built once per written model."""
    return broadcast_similarity(model.sims.sparkSession, model.sims, model.max_items, model.path)


def predict_scores(model: ItemModel, users: DataFrame | None = None, cells: DataFrame | None = None) -> DataFrame:
    """Predicted rating of every scorable item for each user, seen items included.

    ``score(u, c) = sum_s sim(c, s) r(u, s) / sum_s sim(c, s)`` over the user's
    cells ``s``, kept when the denominator is positive; ``sim(c, c) = 1``.
    Output: ``user_id, movie_id, predicted_score, seen``.
    """
    if cells is None:
        cells = user_cells(model, users)
    return block_scores(cells, model.sims, model.n_items(), model.path)


def score_pairs(model: ItemModel, pairs: DataFrame) -> DataFrame:
    """:func:`predict_scores` of the given ``(user_id, movie_id)`` only: one row for each that has a score."""
    rated = model.cells.select("user_id", F.col("movie_id").alias("other_id"), "rating")
    linked = pairs.select("user_id", "movie_id").distinct().join(rated, "user_id").join(model.sims_for_join(), ["movie_id", "other_id"])
    sums = linked.groupBy("user_id", "movie_id").agg(F.sum(F.col("similarity") * F.col("rating")).alias("_num"), F.sum("similarity").alias("_den"))
    return sums.where("_den > 0").select("user_id", "movie_id", (F.col("_num") / F.col("_den")).alias("predicted_score"))


def top_unseen(model: ItemModel, users: DataFrame | None = None, n: int = DEFAULT_N, cells: DataFrame | None = None) -> DataFrame:
    """Ranks 1..n of each user's unseen items by predicted score (no catalog join yet)."""
    if cells is None:
        cells = user_cells(model, users)
    return block_top(cells, model.sims, model.n_items(), n, with_seen=False, key=model.path).drop("seen")


def recommend_for_users(model: ItemModel, movies: DataFrame, users: DataFrame | None = None, n: int = DEFAULT_N) -> DataFrame:
    """Top ``n`` unseen items per user with title and year.

    Ranks are given before the catalog join, so ids missing from the catalog
    leave gaps.  Users without cells, or with no scorable candidate, get no rows.
    """
    ranked = top_unseen(model, users, n)
    return ranked.join(_catalog(model, movies), "movie_id").select(
        "user_id", "rank", "movie_id", "title", "year", "predicted_score"
    )


def recommend_with_seen(model: ItemModel, movies: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """Top ``n`` items per user, those already rated included; ``seen`` marks them.

    As in :func:`recommend_for_users`, ids missing from the catalog leave gaps in the ranks.
    """
    ranked = block_top(model.cells, model.sims, model.n_items(), n, key=model.path)
    return ranked.join(_catalog(model, movies), "movie_id").select(
        "user_id", F.col("rank").cast("int"), "movie_id", "title", "year", "predicted_score", "seen"
    )


def explain_recommendations(model: ItemModel, movies: DataFrame, requests: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """For each answer of :func:`recommend_for_requests`, the rated item with the largest share in its score.

    Shares are compared after rounding to nine decimals; ties go to the lower id.
    """
    recs = recommend_for_users(model, movies, requests, n).select("user_id", "rank", "movie_id", "title")
    rated = user_cells(model, requests).select("user_id", F.col("movie_id").alias("other_id"), "rating")
    linked = recs.join(rated, "user_id").join(model.sims_for_join(), ["movie_id", "other_id"])
    part = F.col("similarity") * F.col("rating")
    total = F.sum(part).over(Window.partitionBy("user_id", "movie_id"))
    best = F.max_by(F.struct("other_id", "rating", "share"), F.struct(score_key("share"), -F.col("other_id")))
    reasons = linked.withColumn("share", part / total).groupBy("user_id", "rank", "movie_id", "title").agg(best.alias("because"))
    titles = _catalog(model, movies).select(F.col("movie_id").alias("because_movie_id"), F.col("title").alias("because_title"))
    explained = reasons.select(
        "user_id", "rank", "movie_id", "title",
        F.col("because.other_id").alias("because_movie_id"), F.col("because.rating").alias("because_rating"), "because.share",
    ).join(titles, "because_movie_id", "left")
    return requests.select("request_id", "user_id").join(explained, "user_id").select(
        "request_id", "rank", "user_id", "movie_id", "title", "because_movie_id", "because_title", "because_rating", "share"
    )


def recommend_for_requests(model: ItemModel, movies: DataFrame, requests: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """Answer each request with its user's top ``n`` unseen items; repeated users share one list."""
    recs = recommend_for_users(model, movies, requests, n)
    return requests.select("request_id", "user_id").join(recs, "user_id").select(
        "request_id", "user_id", "rank", "movie_id", "title", "year", "predicted_score"
    )


def recommendation_lists(answers: DataFrame) -> DataFrame:
    """One row per request with its answers as an array of structs sorted by rank.

    A list holds at most ``n`` entries, so the collect per request is bounded.
    """
    return answers.groupBy("request_id", "user_id").agg(
        F.sort_array(
            F.collect_list(F.struct("rank", "movie_id", "title", "year", "predicted_score"))
        ).alias("recommendations")
    )


# --- by title ----------------------------------------------------------------------------


def recommend_from_searches(model: ItemModel, movies: DataFrame, searches: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """Resolve each search to a movie and list its ``n`` most similar items with title and year.

    A search that resolves to nothing, or to a movie outside the model, has no rows.
    """
    return similar_to_resolved(model, movies, resolve_titles(movies, searches), n)


def similar_to_resolved(model: ItemModel, movies: DataFrame, resolved: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """:func:`recommend_from_searches` for searches that :func:`resolve_titles` has already resolved."""
    seeds = resolved.where(F.col("movie_id").isNotNull()).select(
        "search_id", F.col("movie_id").alias("input_movie_id"), F.col("title").alias("input_movie")
    )
    neighbours = similar_movies(model, n, seeds.select(F.col("input_movie_id").alias("movie_id")))
    answered = seeds.join(neighbours.withColumnRenamed("movie_id", "input_movie_id"), "input_movie_id")
    return answered.join(_catalog(model, movies).withColumnRenamed("movie_id", "other_id"), "other_id").select(
        "search_id",
        "input_movie_id",
        "input_movie",
        "rank",
        F.col("other_id").alias("movie_id"),
        "title",
        "year",
        F.col("similarity").alias("similarity_score"),
    )


SIMILAR_LIST = "array<struct<rank:int,movie_id:bigint,title:string,year:int,similarity_score:double>>"


def title_recommendation_lists(model: ItemModel, movies: DataFrame, resolved: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """One row per search resolved to an item of the model, with its ordered list of similar items.

    The list is empty when none of the similar items is in the catalog.
    """
    entry = F.struct("rank", "movie_id", "title", "year", "similarity_score")
    lists = similar_to_resolved(model, movies, resolved, n).groupBy("search_id").agg(F.sort_array(F.collect_list(entry)).alias("found"))
    inside = resolved.join(items_for_join(model.items, model.max_items), "movie_id", "left_semi")
    return inside.join(lists, "search_id", "left").select(
        "search_id",
        F.col("movie_id").alias("input_movie_id"),
        F.col("title").alias("input_movie"),
        F.coalesce("found", F.array().cast(SIMILAR_LIST)).alias("recommendations"),
    )


def dashboard_recommendations(items: DataFrame, cells: DataFrame, movies: DataFrame, searches: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """The dashboard's report for exact-title picks: rank, title, year text and similarity percent.

    A pick resolves to the lowest item id whose title equals the query exactly
    (``items`` only); otherwise it has no rows.  Only the picks are compared with
    other items, so no fitted model is needed.
    """
    picks = searches.select("search_id", "query").dropDuplicates(["search_id"]).where(F.col("query").isNotNull())
    item_titles = (
        movies.join(items.select("movie_id"), "movie_id", "left_semi")
        .where(F.col("title").isNotNull())
        .groupBy("title")
        .agg(F.min("movie_id").alias("seed_id"))
    )
    seeds = picks.join(item_titles, picks["query"] == item_titles["title"]).select("search_id", "seed_id")
    seed_ids = written_table(seeds.select(F.col("seed_id").alias("movie_id")).distinct(), "dashboard_picks")
    neighbours = ranked_neighbours(nearest_by_cosine(cells, n, seeds=seed_ids).drop("rank"), seed_ids, items, n)
    answered = seeds.join(neighbours.withColumnRenamed("movie_id", "seed_id"), "seed_id")
    catalog = movies.select(F.col("movie_id").alias("other_id"), "title", release_year("title").alias("year"))
    return answered.join(catalog, "other_id").select(
        "search_id",
        "rank",
        "title",
        year_text("year").alias("year_text"),
        percent_text("similarity").alias("similarity_text"),
    )


# --- SQL forms of the results ---------------------------------------------------------------------

# Dense form of the neighbour lists: every other item is a candidate, at 0 when unlinked.
NEIGHBOURS_BODY = """
cand AS (
    SELECT a.movie_id, b.movie_id AS other_id, coalesce(s.similarity, 0.0) AS similarity
    FROM items a JOIN items b ON a.movie_id <> b.movie_id
    LEFT JOIN sims s ON s.movie_id = a.movie_id AND s.other_id = b.movie_id
),
neighbours AS (
    SELECT * FROM (
        SELECT movie_id, CAST(row_number() OVER (PARTITION BY movie_id
                   ORDER BY round(similarity, 9) DESC, other_id) AS INTEGER) AS rank, other_id, similarity
        FROM cand) WHERE rank <= 10
)"""

NEIGHBOURS_CTE = f"""{SIMILARITY_CTE},{NEIGHBOURS_BODY}"""

SIMILAR_MOVIES_ALL_SQL = f"""
WITH {NEIGHBOURS_CTE}
SELECT movie_id, rank, other_id, similarity FROM neighbours
"""

SCORES_CTE = f"""{SIMILARITY_CTE},
req AS (SELECT DISTINCT user_id FROM user_requests),
scores AS (
    SELECT c.user_id, s.movie_id, sum(s.similarity * c.rating) / sum(s.similarity) AS predicted_score,
           bool_or(s.movie_id = c.movie_id) AS seen
    FROM cells c JOIN sims s ON s.other_id = c.movie_id
    GROUP BY c.user_id, s.movie_id HAVING sum(s.similarity) > 0
)"""

SEEN_MOVIES_SQL = f"""
WITH {SCORES_CTE}
SELECT user_id, movie_id, rating FROM cells WHERE user_id IN (SELECT user_id FROM req)
"""

PREDICT_RATINGS_SQL = f"""
WITH {SCORES_CTE}
SELECT user_id, movie_id, predicted_score, seen FROM scores WHERE user_id IN (SELECT user_id FROM req)
"""

RANKED_CTE = f"""{SCORES_CTE},
ranked AS (
    SELECT * FROM (
        SELECT user_id, movie_id, predicted_score,
               CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(predicted_score, 9) DESC, movie_id)
                    AS INTEGER) AS rank
        FROM scores WHERE NOT seen) WHERE rank <= 10
),
recs AS (
    SELECT r.user_id, r.rank, r.movie_id, m.title, {YEAR_EXPR.replace('title', 'm.title')} AS year, r.predicted_score
    FROM ranked r JOIN movies m USING (movie_id)
)"""

RECOMMEND_ALL_USERS_SQL = f"""
WITH {RANKED_CTE}
SELECT user_id, rank, movie_id, title, year, predicted_score FROM recs
"""

RECOMMEND_FOR_REQUESTS_SQL = f"""
WITH {RANKED_CTE}
SELECT q.request_id, q.user_id, r.rank, r.movie_id, r.title, r.year, r.predicted_score
FROM user_requests q JOIN recs r USING (user_id)
"""

RECOMMENDATION_LISTS_SQL = f"""
WITH {RANKED_CTE}
SELECT q.request_id, q.user_id,
       list({{'rank': r.rank, 'movie_id': r.movie_id, 'title': r.title, 'year': r.year,
              'predicted_score': r.predicted_score}} ORDER BY r.rank) AS recommendations
FROM user_requests q JOIN recs r USING (user_id)
GROUP BY q.request_id, q.user_id
"""

SEARCH_ANSWERS_CTE = f"""{NEIGHBOURS_CTE}, {RESOLVED_CTE},
answers AS (
    SELECT r.search_id, r.movie_id AS input_movie_id, r.title AS input_movie, n.rank,
           n.other_id AS movie_id, m.title, {YEAR_EXPR.replace('title', 'm.title')} AS year,
           n.similarity AS similarity_score
    FROM resolved r JOIN neighbours n ON n.movie_id = r.movie_id
    JOIN movies m ON m.movie_id = n.other_id
)"""

RECOMMEND_FROM_SEARCHES_SQL = f"""
WITH {SEARCH_ANSWERS_CTE}
SELECT search_id, input_movie_id, input_movie, rank, movie_id, title, year, similarity_score FROM answers
"""

DASHBOARD_RECOMMENDATIONS_SQL = f"""
WITH {UNCAPPED_SIMILARITY_CTE},{NEIGHBOURS_BODY},
picks AS (SELECT DISTINCT search_id, query FROM title_searches WHERE query IS NOT NULL),
seeds AS (
    SELECT p.search_id, min(m.movie_id) AS seed_id
    FROM picks p JOIN movies m ON m.title = p.query
    WHERE m.movie_id IN (SELECT movie_id FROM items) GROUP BY p.search_id
),
y AS (SELECT movie_id, title, {YEAR_EXPR} AS year FROM movies)
SELECT s.search_id, n.rank, y.title,
       CASE WHEN y.year IS NULL OR y.year = 0 THEN 'N/A' ELSE CAST(y.year AS VARCHAR) END AS year_text,
       printf('%.2f%%', n.similarity * 100) AS similarity_text
FROM seeds s JOIN neighbours n ON n.movie_id = s.seed_id JOIN y ON y.movie_id = n.other_id
"""

RECOMMENDABLE_TITLES_SQL = f"""
WITH {VALID_RATINGS_CTE}, {MODEL_ITEMS_CTE}
SELECT movie_id, title,
       CAST(row_number() OVER (ORDER BY title ASC NULLS LAST, movie_id) AS INTEGER) AS position
FROM movies WHERE movie_id IN (SELECT movie_id FROM items)
"""
