"""Catalog features and catalog checks.

Features are narrow projections of the catalog (no shuffle).  The only step
that needs the driver is naming the genre flag columns, which collects the
sorted genre vocabulary: a few dozen strings, bounded by the genre domain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import NO_GENRES, genre_list, release_year
from marquee.plans.sql_common import VALID_RATINGS_CTE, YEAR_EXPR

# --- features -------------------------------------------------------------


def catalog_features(movies: DataFrame) -> DataFrame:
    """Catalog rows with ``year`` and ``genres_list`` added."""
    return movies.select(
        "movie_id",
        "title",
        "genres",
        release_year("title").alias("year"),
        genre_list("genres").alias("genres_list"),
    )


def genre_vocabulary(movies: DataFrame) -> DataFrame:
    """Distinct genre names used in the catalog, without the sentinel, numbered in code-point order."""
    genres = (
        movies.select(F.explode(genre_list("genres")).alias("genre"))
        .where(F.col("genre") != NO_GENRES)
        .distinct()
    )
    # The vocabulary is bounded by the genre domain, so a global window is cheap.
    return genres.select("genre", F.row_number().over(Window.orderBy("genre")).alias("position"))


def genre_flag_column(genre: str) -> str:
    return f"genre_{genre.lower()}"


def with_genre_flags(features: DataFrame, vocabulary: list[str]) -> DataFrame:
    """One Boolean ``genre_<name>`` column per vocabulary entry, added in a single projection.

    Null genre lists give False.  Names that collide once lower-cased are rejected.
    """
    names = [genre_flag_column(g) for g in vocabulary]
    if len(set(names)) != len(names):
        raise ValueError(f"genre names collide when lower-cased: {sorted(vocabulary)}")
    flags = {
        name: F.coalesce(F.array_contains("genres_list", g), F.lit(False))
        for name, g in zip(names, vocabulary)
    }
    return features.withColumns(flags)


def catalog_with_genre_flags(movies: DataFrame) -> DataFrame:
    """Catalog features plus genre flags; collects only the (small) genre vocabulary."""
    vocabulary = [r.genre for r in genre_vocabulary(movies).orderBy("position").collect()]
    return with_genre_flags(catalog_features(movies), vocabulary)


def catalog_preview(movies: DataFrame, n: int = 5) -> DataFrame:
    """Title, year and genre list of the ``n`` lowest movie ids."""
    return (
        catalog_features(movies)
        .orderBy("movie_id")
        .limit(n)
        .select("movie_id", "title", "year", "genres_list")
    )


# --- checks ---------------------------------------------------------------


def year_coverage(movies: DataFrame) -> DataFrame:
    """Movies with a parsed year, as a count and a percentage of all catalog rows."""
    year = release_year("title")
    return movies.agg(
        F.count(year).alias("movies_with_year"),
        (F.lit(100.0) * F.try_divide(F.count(year), F.count(F.lit(1)))).alias("year_percent"),
    )


def duplicate_titles(movies: DataFrame) -> DataFrame:
    """Titles held by two or more movies, with the ascending ids holding them."""
    return (
        movies.where(F.col("title").isNotNull())
        .groupBy("title")
        .agg(F.count(F.lit(1)).alias("n_movies"), F.sort_array(F.collect_list("movie_id")).alias("movie_ids"))
        .where(F.col("n_movies") >= 2)
    )


def catalog_quality(movies: DataFrame) -> DataFrame:
    """One-row quality report: missing titles, missing years, missing genres, repeated titles."""
    title_counts = (
        movies.where(F.col("title").isNotNull()).groupBy("title").agg(F.count(F.lit(1)).alias("n"))
    )
    repeated = title_counts.where(F.col("n") >= 2).agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint"))
    base = movies.agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.count_if(F.col("title").isNull()).alias("null_titles"),
        F.count_if(release_year("title").isNull()).alias("no_year"),
        F.count_if(F.col("genres") == NO_GENRES).alias("no_genres_listed"),
        F.count_if(F.col("genres").isNull()).alias("null_genres"),
    )
    return base.withColumn("repeated_title_movies", repeated.scalar())


def title_by_id(movies: DataFrame, raw_ratings: DataFrame) -> DataFrame:
    """Title of every movie id found in the ratings (valid or not); 'Unknown' when not catalogued."""
    ids = raw_ratings.select("movie_id").distinct()
    found = ids.join(movies.select("movie_id", "title", F.lit(True).alias("_found")), "movie_id", "left")
    return found.select(
        "movie_id",
        F.when(F.col("_found").isNull(), F.lit("Unknown")).otherwise(F.col("title")).alias("title"),
    )


def unrated_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Catalog movies without any valid rating.

    Rated ids are reduced to one row per movie before the anti join, so a
    heavily rated movie is not one large join task.
    """
    rated = ratings.select("movie_id").distinct()
    return movies.join(rated, "movie_id", "left_anti").select("movie_id", "title")


def orphan_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Valid ratings of movie ids missing from the catalog, per movie id.

    The missing ids are found first, from one row per movie; users are counted for these alone.
    """
    missing = ratings.select("movie_id").distinct().join(movies.select("movie_id"), "movie_id", "left_anti")
    orphans = ratings.select("movie_id", "user_id").join(missing, "movie_id", "left_semi").repartition("movie_id", "user_id")
    return orphans.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"), F.count_distinct("user_id").alias("n_users"))


# --- SQL forms of the results ----------------------------------------------------


CATALOG_PREVIEW_SQL = f"""
SELECT movie_id, title, {YEAR_EXPR} AS year,
       CASE WHEN genres IS NULL THEN NULL ELSE string_split(genres, '|') END AS genres_list
FROM movies ORDER BY movie_id LIMIT 5
"""

GENRE_VOCABULARY_SQL = """
SELECT genre, CAST(row_number() OVER (ORDER BY genre) AS INTEGER) AS position
FROM (SELECT DISTINCT unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL)
WHERE genre <> '(no genres listed)'
"""

YEAR_COVERAGE_SQL = f"""
SELECT count({YEAR_EXPR}) AS movies_with_year,
       CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count({YEAR_EXPR}) / count(*) END AS year_percent
FROM movies
"""

DUPLICATE_TITLES_SQL = """
SELECT title, count(*) AS n_movies, list_sort(list(movie_id)) AS movie_ids
FROM movies WHERE title IS NOT NULL GROUP BY title HAVING count(*) >= 2
"""

CATALOG_QUALITY_SQL = f"""
SELECT count(*) AS n_movies,
       count(*) FILTER (WHERE title IS NULL) AS null_titles,
       count(*) FILTER (WHERE {YEAR_EXPR} IS NULL) AS no_year,
       count(*) FILTER (WHERE genres = '(no genres listed)') AS no_genres_listed,
       count(*) FILTER (WHERE genres IS NULL) AS null_genres,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM movies WHERE title IS NOT NULL
            GROUP BY title HAVING count(*) >= 2)) AS repeated_title_movies
FROM movies
"""

TITLE_BY_ID_SQL = """
SELECT r.movie_id, CASE WHEN m.movie_id IS NULL THEN 'Unknown' ELSE m.title END AS title
FROM (SELECT DISTINCT movie_id FROM ratings) r LEFT JOIN movies m USING (movie_id)
"""

UNRATED_MOVIES_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT movie_id, title FROM movies WHERE movie_id NOT IN (SELECT movie_id FROM valid)
"""

ORPHAN_RATINGS_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users
FROM valid WHERE movie_id NOT IN (SELECT movie_id FROM movies) GROUP BY movie_id
"""
