"""Runnable jobs: each takes a Spark session and the folder holding the input
tables (``<folder>/<table>.parquet``) and returns its result as a DataFrame.

Jobs that publish tables write them under the shared ``spark.checkpoint.dir``
folder (see :mod:`marquee.workspace`) and return what they wrote, read back.
Model jobs fit the item model once per input folder and parameters and reuse
the written tables afterwards.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.components import component_sizes, connected_components
from marquee.operators.title_match import exact_title_ids, resolve_titles, substring_title_ids
from marquee.plans import analytics, approx, catalog, evaluation, latent, model, recommend
from marquee.sources import Tables, archives, clean_ratings, ratings_rejects
from marquee.sources.versioned import VersionedTable
from marquee.streaming import ratings as rs
from marquee.streaming import serving
from marquee.streaming.common import FileSource, read_batches, run_available
from marquee.workspace import complete_tables, job_folder, table_state, write_parquet


def _written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder and return it as read back (cuts the lineage)."""
    write_parquet(df, path)
    return df.sparkSession.read.parquet(path)


def _written_once(df: DataFrame, path: str) -> DataFrame:
    """What an earlier run wrote completely below ``path``; else ``df``, written there."""
    for done in complete_tables(df.sparkSession, f"{path}/*"):
        return df.sparkSession.read.parquet(done)
    return _written(df, f"{path}/{uuid.uuid4().hex}")


def _model_key(tables: Tables, min_ratings: int, max_items: int | None, what: str = "model") -> str:
    """Cache key of a fitted model: its parameters and the rating files, with their times and sizes."""
    return f"{what}|{min_ratings}|{max_items}|{table_state(tables.spark, tables.path('ratings'))}"


def default_model(spark: SparkSession, folder: str) -> model.ItemModel:
    """The default model (20 ratings, 1000 items), fitted once per input and reused."""
    tables = Tables(spark, folder)
    key = _model_key(tables, model.DEFAULT_MIN_RATINGS, model.DEFAULT_MAX_ITEMS)
    return model.fit_or_load(tables.ratings(), job_folder(spark, "item_model", key))


def uncapped_model(spark: SparkSession, folder: str) -> model.ItemModel:
    """The dashboard's model: every movie with at least 20 ratings, no item cap."""
    tables = Tables(spark, folder)
    key = _model_key(tables, model.DEFAULT_MIN_RATINGS, None)
    return model.fit_or_load(tables.ratings(), job_folder(spark, "item_model", key), max_items=None)


# --- validation ---------------------------------------------------------------


def clean_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Validate raw ratings; write the clean table and the quarantine; return the clean table."""
    t = Tables(spark, folder)
    out = job_folder(spark, "clean_ratings")
    _written(ratings_rejects(t.raw_ratings()), f"{out}/rejects")
    return _written(clean_ratings(t.raw_ratings()), f"{out}/clean")


def ratings_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rating rows that fail validation, unchanged, with reason "missing" or "invalid"."""
    return ratings_rejects(Tables(spark, folder).raw_ratings())


# --- catalog --------------------------------------------------------------------


def catalog_preview_job(spark: SparkSession, folder: str) -> DataFrame:
    """Title, release year and genre list of the five lowest movie ids."""
    return catalog.catalog_preview(Tables(spark, folder).movies())


def genre_vocabulary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted distinct genre names of the catalog, without the no-genre sentinel."""
    return catalog.genre_vocabulary(Tables(spark, folder).movies())


def year_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Number and percentage of catalog titles with a parsable release year."""
    return catalog.year_coverage(Tables(spark, folder).movies())


def duplicate_titles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Titles held by more than one movie, with their ascending ids (ambiguous lookups)."""
    return catalog.duplicate_titles(Tables(spark, folder).movies())


def catalog_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """One-row report: missing titles, missing years, missing or sentinel genres, repeated titles."""
    return catalog.catalog_quality(Tables(spark, folder).movies())


def title_by_id_job(spark: SparkSession, folder: str) -> DataFrame:
    """Title of every movie id found in the ratings, or "Unknown" when the catalog lacks it."""
    t = Tables(spark, folder)
    return catalog.title_by_id(t.movies(), t.raw_ratings())


def unrated_movies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog movies without any valid rating."""
    t = Tables(spark, folder)
    return catalog.unrated_movies(t.movies(), t.ratings())


def orphan_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Movie ids rated but missing from the catalog, with their rating and user counts."""
    t = Tables(spark, folder)
    return catalog.orphan_ratings(t.movies(), t.ratings())


def resolve_title_searches_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each title search resolved to one movie: exact match first when asked, else substring."""
    t = Tables(spark, folder)
    return resolve_titles(t.movies(), t.title_searches())


# --- analytics -------------------------------------------------------------------


def movie_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-movie statistics, written as a table."""
    return _written(analytics.movie_stats(Tables(spark, folder).ratings()), job_folder(spark, "movie_stats"))


def user_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user statistics, written as a table."""
    return _written(analytics.user_stats(Tables(spark, folder).ratings()), job_folder(spark, "user_stats"))


def popular_movies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Movies with at least twenty valid ratings, with their counts."""
    return analytics.popular_movies(Tables(spark, folder).ratings())


def movie_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """One profile row per catalog movie: features plus count, mean, deviation and median rating."""
    t = Tables(spark, folder)
    return analytics.movie_profile(t.movies(), t.ratings())


def rating_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    """Number of valid ratings at each rating value."""
    return analytics.rating_distribution(Tables(spark, folder).ratings())


def rating_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Global mean, median and mode of the valid ratings."""
    return analytics.rating_summary(Tables(spark, folder).ratings())


def positive_rating_share_job(spark: SparkSession, folder: str) -> DataFrame:
    """Share of valid ratings at or above 3.5 stars."""
    return analytics.positive_rating_share(Tables(spark, folder).ratings())


def user_concentration_job(spark: SparkSession, folder: str) -> DataFrame:
    """Share of valid ratings made by the most active fifth of users."""
    return analytics.user_concentration(Tables(spark, folder).ratings())


def rating_activity_by_year_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings, active users and mean rating per UTC calendar year of rating time."""
    return analytics.rating_activity_by_year(Tables(spark, folder).ratings())


def user_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    """Of the users who first rated in a month, how many still rate one, two or more months later."""
    return analytics.user_retention(Tables(spark, folder).ratings())


def ratings_with_movies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Valid ratings joined to their catalog rows (orphans and unrated movies drop out)."""
    t = Tables(spark, folder)
    return analytics.ratings_with_movies(t.movies(), t.ratings())


def genre_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per genre: valid ratings of its movies and their mean."""
    t = Tables(spark, folder)
    return analytics.genre_stats(t.movies(), t.ratings())


def user_genre_affinity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and genre: ratings, mean, and share of the user's catalog ratings."""
    t = Tables(spark, folder)
    return analytics.user_genre_affinity(t.movies(), t.ratings())


def ratings_by_release_decade_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rated movies, ratings and mean rating per release decade."""
    t = Tables(spark, folder)
    return analytics.ratings_by_release_decade(t.movies(), t.ratings())


def top_rated_movies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ten best-rated catalog movies among those with at least fifty ratings."""
    t = Tables(spark, folder)
    return analytics.top_rated_movies(t.movies(), t.ratings())


def top_rated_sql_job(spark: SparkSession, folder: str) -> DataFrame:
    """The leaderboard written in SQL over the ``movies`` and ``ratings`` temp views."""
    t = Tables(spark, folder)
    analytics.register_views(spark, t.movies(), t.ratings())
    return analytics.top_rated_sql(spark)


def most_rated_movies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ten catalog movies with the most valid ratings."""
    t = Tables(spark, folder)
    return analytics.most_rated_movies(t.movies(), t.ratings())


def most_active_users_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ten users with the most valid ratings."""
    return analytics.most_active_users(Tables(spark, folder).ratings())


def genre_top_movies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Five best-rated movies of each genre among movies with at least twenty ratings."""
    t = Tables(spark, folder)
    return analytics.genre_top_movies(t.movies(), t.ratings())


def dataset_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Headline counts: movies, valid ratings, distinct users and the default model's share."""
    t = Tables(spark, folder)
    ratings, movies = t.ratings(), t.movies()
    items = model.select_model_items(ratings)
    totals = ratings.agg(F.count(F.lit(1)).alias("n_ratings"), F.count_distinct("user_id").alias("n_users"))
    return totals.select(
        movies.agg(F.count(F.lit(1))).scalar().alias("n_movies"),
        "n_ratings",
        "n_users",
        items.agg(F.count(F.lit(1))).scalar().alias("n_model_movies"),
        items.agg(F.coalesce(F.sum("rating_count"), F.lit(0)).cast("bigint")).scalar().alias("n_model_ratings"),
        movies.join(F.broadcast(items.select("movie_id")), "movie_id", "left_semi")
        .agg(F.count(F.lit(1)))
        .scalar()
        .alias("n_model_catalog"),
    )


def prepare_model_catalog_job(spark: SparkSession, folder: str) -> DataFrame:
    """Processor run: write catalog features, movie and user statistics, and the restricted catalog."""
    t = Tables(spark, folder)
    out = job_folder(spark, "prepare_model_catalog")
    ratings = t.ratings()
    features = _written(catalog.catalog_features(t.movies()), f"{out}/catalog_features")
    _written(analytics.movie_stats(ratings), f"{out}/movie_stats")
    _written(analytics.user_stats(ratings), f"{out}/user_stats")
    popular = analytics.popular_movies(ratings).select("movie_id")
    restricted = features.join(popular, "movie_id", "left_semi")
    return _written(restricted, f"{out}/model_catalog").select("movie_id", "title", "genres", "year", "genres_list")


# --- model ---------------------------------------------------------------------------


def select_model_items_job(spark: SparkSession, folder: str) -> DataFrame:
    """The default model's items: at least twenty ratings, the thousand most rated."""
    return default_model(spark, folder).items.select("movie_id", "rating_count", "item_rank")


def rating_cells_job(spark: SparkSession, folder: str) -> DataFrame:
    """The default model's sparse user x item matrix (mean rating per user and item)."""
    return default_model(spark, folder).cells.select("user_id", "movie_id", "rating")


def model_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Valid ratings of the default model's items."""
    m = default_model(spark, folder)
    return model.model_ratings(Tables(spark, folder).ratings(), m.items)


def fit_item_similarity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the default model (items, cells, similarities written for reuse); return the similarities."""
    return default_model(spark, folder).sims.select("movie_id", "other_id", "similarity")


def dashboard_similarity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the uncapped model and return its written similarity table."""
    return uncapped_model(spark, folder).sims.select("movie_id", "other_id", "similarity")


def model_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Users, items, sparsity and catalog coverage of the default model."""
    return model.model_stats(default_model(spark, folder), Tables(spark, folder).movies())


def model_size_by_threshold_job(spark: SparkSession, folder: str) -> DataFrame:
    """Size, sparsity and coverage of the uncapped model for several rating thresholds."""
    t = Tables(spark, folder)
    return model.model_size_by_threshold(t.movies(), t.ratings())


def recommendable_titles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows of model items numbered in binary title order (null titles last), then id."""
    t = Tables(spark, folder)
    items = default_model(spark, folder).items.select("movie_id")
    rows = t.movies().join(F.broadcast(items), "movie_id", "left_semi")
    # At most 1000 rows (the item cap), so one ordering window is cheap.
    w = Window.orderBy(F.col("title").asc_nulls_last(), F.col("movie_id"))
    return rows.select("movie_id", "title", F.row_number().over(w).alias("position"))


def user_movie_pivot_job(spark: SparkSession, folder: str) -> DataFrame:
    """Wide zero-filled user x movie export of the 1000 most rated movies."""
    return model.user_movie_pivot(Tables(spark, folder).ratings())


# --- recommendations -------------------------------------------------------------------


def similar_movies_all_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest items of every item of the default model, written as a table."""
    m = default_model(spark, folder)
    return _written(recommend.similar_movies(m), job_folder(spark, "similar_movies"))


def seen_movies_job(spark: SparkSession, folder: str) -> DataFrame:
    """For each requesting user, the model items they already rated."""
    t = Tables(spark, folder)
    return recommend.seen_movies(default_model(spark, folder), t.user_requests())


def predict_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted rating of every scorable item for each requesting user, seen ones included."""
    t = Tables(spark, folder)
    return recommend.predict_scores(default_model(spark, folder), t.user_requests())


def recommend_for_requests_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each user request answered with its user's ten best unseen items."""
    t = Tables(spark, folder)
    return recommend.recommend_for_requests(default_model(spark, folder), t.movies(), t.user_requests())


def recommendation_lists_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per request with its ordered recommendation list."""
    return recommend.recommendation_lists(recommend_for_requests_job(spark, folder))


def recommend_all_users_job(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten unseen items for every user of the default model, written as a table."""
    t = Tables(spark, folder)
    recs = recommend.recommend_for_users(default_model(spark, folder), t.movies())
    return _written(recs, job_folder(spark, "recommend_all_users"))


def recommend_with_seen_job(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten items for every user, already rated ones kept in the running, written as a table."""
    recs = recommend.recommend_with_seen(default_model(spark, folder), Tables(spark, folder).movies())
    return _written(recs, job_folder(spark, "recommend_with_seen"))


def explain_recommendations_job(spark: SparkSession, folder: str) -> DataFrame:
    """For each answer to a user request, the rated movie that speaks most for it."""
    t = Tables(spark, folder)
    return recommend.explain_recommendations(default_model(spark, folder), t.movies(), t.user_requests())


def title_recommendation_lists_job(spark: SparkSession, folder: str) -> DataFrame:
    """One record per title search: the movie it was taken for and its most similar movies."""
    t = Tables(spark, folder)
    return recommend.title_recommendation_lists(default_model(spark, folder), t.movies(), _resolved_searches(t))


def _resolved_searches(t: Tables) -> DataFrame:
    """The title searches resolved once, for jobs that use the result several times."""
    return _written(resolve_titles(t.movies(), t.title_searches()), job_folder(t.spark, "resolved_searches"))


def recommend_from_searches_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each title search resolved to a movie and answered with its ten most similar items."""
    t = Tables(spark, folder)
    return recommend.recommend_from_searches(default_model(spark, folder), t.movies(), t.title_searches())


def dashboard_recommendations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact-title picks answered from the uncapped model, formatted for display."""
    t = Tables(spark, folder)
    path = job_folder(spark, "item_model", _model_key(t, model.DEFAULT_MIN_RATINGS, None))
    items, cells = model.cells_or_load(t.ratings(), path, max_items=None)
    return recommend.dashboard_recommendations(items, cells, t.movies(), t.title_searches())


# --- evaluation -------------------------------------------------------------------------


def sample_eval_users_job(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty active users drawn by a seeded hash order."""
    return evaluation.sample_eval_users(Tables(spark, folder).ratings())


def evaluate_recommendations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Reach of the recommender: sampled active users that get any recommendation."""
    t = Tables(spark, folder)
    users = evaluation.sample_eval_users(t.ratings())
    return evaluation.evaluate_recommendations(default_model(spark, folder), t.movies(), users)


def _holdout(spark: SparkSession, folder: str):
    """Held-out latest ratings and the model refitted without them, written once per input."""
    t = Tables(spark, folder)
    key = _model_key(t, model.DEFAULT_MIN_RATINGS, model.DEFAULT_MAX_ITEMS, "holdout")
    path = job_folder(spark, "holdout", key)
    for sims in complete_tables(spark, f"{path}/*/model/sims"):
        done = sims.removesuffix("/model/sims")
        return spark.read.parquet(f"{done}/held_out"), model.load(spark, f"{done}/model", model.DEFAULT_MAX_ITEMS)
    return evaluation.holdout_model(t.ratings(), f"{path}/{uuid.uuid4().hex}")


def holdout_hit_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Leave-last-out hit rate of the top ten recommendations."""
    held, m = _holdout(spark, folder)
    return evaluation.holdout_hit_rate(held, m, Tables(spark, folder).movies())


def compare_recommenders_job(spark: SparkSession, folder: str) -> DataFrame:
    """Similarity and plain popularity compared on held-out ratings."""
    held, m = _holdout(spark, folder)
    return evaluation.compare_recommenders(held, m, Tables(spark, folder).movies())


def niche_discovery_job(spark: SparkSession, folder: str) -> DataFrame:
    """From the most to the least rated tenth of the model: shares of ratings and of recommendations."""
    return evaluation.niche_discovery(default_model(spark, folder))


def holdout_rating_error_job(spark: SparkSession, folder: str) -> DataFrame:
    """Leave-last-out RMSE and MAE of the predicted rating."""
    held, m = _holdout(spark, folder)
    return evaluation.holdout_rating_error(held, m)


def search_outcomes_job(spark: SparkSession, folder: str) -> DataFrame:
    """How title searches fare: resolved, inside the model, answered."""
    t = Tables(spark, folder)
    m = default_model(spark, folder)
    resolved = _resolved_searches(t)
    answers = recommend.similar_to_resolved(m, t.movies(), resolved)
    return evaluation.search_outcomes(resolved, m, answers)


# --- release archives -------------------------------------------------------------------


def _archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every CSV record of every release archive (and unreadable archives), parsed once and written."""
    return _written(archives.archive_records(Tables(spark, folder).archives()), job_folder(spark, "archive_records"))


def release_recommendations_job(spark: SparkSession, folder: str) -> DataFrame:
    """From landed archives to ten unseen movies for every user of their ratings.

    Every table is written once for the same archive files, and reused by later runs.
    """
    out = job_folder(spark, "release_recommendations", table_state(spark, Tables(spark, folder).path("archives")))
    for done in complete_tables(spark, f"{out}/recommendations/*"):
        return spark.read.parquet(done)
    records = _archive_records(spark, folder)
    _written_once(archives.archive_quarantine(records), f"{out}/quarantine")
    movies = _written_once(archives.merge_catalog(None, records), f"{out}/catalog")
    ratings = _written_once(archives.archive_ratings(records), f"{out}/ratings")
    fitted = model.fit_or_load(ratings, f"{out}/model")
    return _written_once(recommend.recommend_for_users(fitted, movies), f"{out}/recommendations")


def ingest_archive_movies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every archive's movies.csv; write well-formed records and the quarantine; return the records."""
    records = _archive_records(spark, folder)
    out = job_folder(spark, "ingest_archive_movies")
    _written(archives.archive_quarantine(records).where(F.col("member").isNull() | (F.col("member") == "movies.csv")), f"{out}/quarantine")
    return _written(archives.archive_movies(records), f"{out}/movies")


def ingest_archive_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each archive's ratings.csv once; append valid records to a lasting rating table; quarantine the rest."""
    t = Tables(spark, folder)
    out = job_folder(spark, "ingest_archive_ratings", key=folder)
    taken = complete_tables(spark, f"{out}/archives/*")
    arrived = t.archives().select("path")
    if taken:
        arrived = arrived.join(spark.read.parquet(*taken), "path", "left_anti")
    arrived = _written(arrived, job_folder(spark, "arrived_archives"))
    if not arrived.isEmpty():
        records = _written(archives.archive_records(t.archives().join(arrived, "path", "left_semi")), job_folder(spark, "archive_records"))
        run = uuid.uuid4().hex
        rejected = archives.archive_quarantine(records).where(F.col("member").isNull() | (F.col("member") == "ratings.csv"))
        _written(rejected, f"{out}/quarantine/{run}")
        _written(archives.archive_ratings(records), f"{out}/ratings/{run}")
        _written(arrived, f"{out}/archives/{run}")  # last: only now do the run's ratings count
    runs = [path.rsplit("/archives/", 1)[0] + "/ratings/" + path.rsplit("/", 1)[1] for path in complete_tables(spark, f"{out}/archives/*")]
    return spark.read.parquet(*runs)


def archive_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    """Unreadable archives and malformed records, written to a quarantine table."""
    out = job_folder(spark, "archive_quarantine")
    return _written(archives.archive_quarantine(_archive_records(spark, folder)), out)


def merge_archive_catalog_job(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert every archive's catalog records into the current catalog table kept for this input."""
    table = VersionedTable(spark, job_folder(spark, "archive_catalog", key=folder))
    merged = archives.merge_catalog(table.current(), _archive_records(spark, folder))
    return table.commit(merged).select("movie_id", "title", "genres", "source_path")


def catalog_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each movie's title and genres over the release archives, written as a table; rejects are quarantined."""
    records = _archive_records(spark, folder)
    out = job_folder(spark, "catalog_history")
    _written(archives.archive_quarantine(records).where(F.col("member").isNull() | (F.col("member") == "movies.csv")), f"{out}/quarantine")
    return _written(archives.catalog_history(records), f"{out}/history")


# --- streaming ---------------------------------------------------------------------------
#
# Each streaming job reads its input table as a stream of arriving files, runs
# until everything available is processed, and returns its published table.
# Outputs and checkpoints lie in a folder kept for the input, so a later run
# takes in only the files that have arrived since.


def _rating_source(spark: SparkSession, folder: str):
    """The ratings table of ``folder`` as a file stream source."""
    src, name = Tables(spark, folder).stream_source("ratings")
    return FileSource(src, name)


def stream_ingest_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Validate arriving ratings into a clean table and a quarantine, exactly once."""
    out = job_folder(spark, "stream_ingest_ratings", key=folder)
    rs.run(rs.start_ingest_ratings(spark, _rating_source(spark, folder), f"{out}/clean", f"{out}/rejects", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/clean")


def stream_movie_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-movie count, mean, minimum and maximum kept current as ratings arrive."""
    out = job_folder(spark, "stream_movie_stats", key=folder)
    rs.run(rs.start_movie_stats(spark, _rating_source(spark, folder), f"{out}/table", f"{out}/checkpoint"))
    schema = "movie_id bigint, rating_count bigint, avg_rating double, min_rating double, max_rating double"
    current = VersionedTable(spark, f"{out}/table").current(schema)
    return current.select("movie_id", "rating_count", "avg_rating", "min_rating", "max_rating")


def stream_user_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user count, mean, first and last rating time kept current as ratings arrive."""
    out = job_folder(spark, "stream_user_activity", key=folder)
    rs.run(rs.start_user_activity(spark, _rating_source(spark, folder), f"{out}/table", f"{out}/checkpoint"))
    schema = "user_id bigint, n_ratings bigint, avg_rating double, first_rated_at timestamp, last_rated_at timestamp"
    current = VersionedTable(spark, f"{out}/table").current(schema)
    return current.select("user_id", "n_ratings", "avg_rating", "first_rated_at", "last_rated_at")


def stream_daily_rating_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings, distinct users and mean per UTC day, late rows included."""
    out = job_folder(spark, "stream_daily_rating_counts", key=folder)
    rs.run(rs.start_daily_rating_counts(spark, _rating_source(spark, folder), f"{out}/table", f"{out}/checkpoint"))
    return rs.daily_rating_counts_table(spark, f"{out}/table")


def stream_genre_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Genre totals kept current as ratings arrive, joined to the static catalog."""
    out = job_folder(spark, "stream_genre_stats", key=folder)
    rs.run(rs.start_genre_stats(spark, _rating_source(spark, folder), f"{out}/table", f"{out}/checkpoint"))
    return rs.genre_stats_table(spark, f"{out}/table", Tables(spark, folder).movies())


def stream_request_recommendations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Serve the request stream against the default model fitted once from the whole ratings table."""
    t = Tables(spark, folder)
    src, name = t.stream_source("user_requests")
    out = job_folder(spark, "stream_request_recommendations", key=folder)
    m = default_model(spark, folder)
    run_available(
        serving.start_request_recommendations(spark, FileSource(src, name), m, t.movies(), f"{out}/answers", f"{out}/checkpoint")
    )
    schema = "request_id bigint, user_id bigint, rank int, movie_id bigint, title string, year int, predicted_score double"
    return read_batches(spark, f"{out}/answers", schema).select(
        "request_id", "user_id", "rank", "movie_id", "title", "year", "predicted_score"
    )


def stream_archive_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest archives as they land: rating records appended once, bad archives and lines quarantined."""
    t = Tables(spark, folder)
    src, name = t.stream_source("archives")
    out = job_folder(spark, "stream_archive_ingest", key=folder)
    stream = serving.archive_stream(spark, FileSource(src, name, max_files_per_trigger=1))
    run_available(serving.start_archive_ingest(spark, stream, f"{out}/ratings", f"{out}/quarantine", f"{out}/checkpoint"))
    schema = "path string, user_id bigint, movie_id bigint, rating double, rated_at timestamp"
    return read_batches(spark, f"{out}/ratings", schema).select("path", "user_id", "movie_id", "rating", "rated_at")


# --- approximate and model-structure jobs ----------------------------------------------------


def approx_dataset_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact rating count with approximate distinct users and movies."""
    return approx.approx_dataset_summary(Tables(spark, folder).ratings())


def approx_movie_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-movie quartiles read from mergeable quantile sketches."""
    return approx.approx_movie_quantiles(Tables(spark, folder).ratings())


def similarity_components_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of default-model items linked by similarity of at least 0.5."""
    m = default_model(spark, folder)
    edges = m.sims.where((F.col("similarity") >= 0.5) & (F.col("movie_id") < F.col("other_id"))).select(
        F.col("movie_id").alias("src"), F.col("other_id").alias("dst")
    )
    labels = connected_components(m.items.select(F.col("movie_id").alias("id")), edges)
    return component_sizes(labels).select(F.col("id").alias("movie_id"), "component", "component_size")


def als_rating_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train ALS on all but each active user's latest rating and predict the held-out ratings."""
    predictions, _ = latent.als_holdout(Tables(spark, folder).ratings())
    return predictions


# --- catalog features ------------------------------------------------------------------------


def catalog_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows with release year and genre list."""
    return catalog.catalog_features(Tables(spark, folder).movies())


def genre_flags_job(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog features plus one Boolean column per genre of the vocabulary."""
    return catalog.catalog_with_genre_flags(Tables(spark, folder).movies())


def approx_similar_movies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest items of every item of the uncapped model, found without comparing all co-rated pairs."""
    return approx.pruned_similar_movies(Tables(spark, folder).ratings())


def title_lookup_exact_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct search text: the lowest movie id whose title equals it exactly (null if none)."""
    t = Tables(spark, folder)
    queries = t.title_searches().where(F.col("query").isNotNull()).select("query").distinct()
    found = exact_title_ids(t.movies(), queries)
    return queries.join(found, "query", "left").select("query", "movie_id")


def title_lookup_contains_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct search text: the lowest movie id whose title contains it literally (null if none)."""
    t = Tables(spark, folder)
    queries = t.title_searches().where(F.col("query").isNotNull()).select("query").distinct()
    found = substring_title_ids(t.movies(), queries)
    return queries.join(found, "query", "left").select("query", "movie_id")
