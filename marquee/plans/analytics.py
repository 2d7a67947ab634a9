"""Rating analytics: statistics per movie, user, genre and period, and leaderboards.

Patterns used throughout:

* Ratings are aggregated per movie *before* any join to the catalog, so the
  big table is shuffled once with map-side partial aggregation and the join
  sees one row per movie.  A movie holding a large share of all ratings then
  costs nothing extra.
* Valid ratings take ten values, so medians, modes and quartiles are read off
  counts per value instead of sorting (see :mod:`marquee.operators.quantiles`).
* Leaderboards rank on the mean rounded to nine decimals, then the lower id.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions import genre_list, release_year, score_key
from marquee.operators.quantiles import drop_star_counts, quantile_columns, star_count_columns
from marquee.operators.ranking import top_n, top_n_per_group
from marquee.plans.sql_common import MODEL_ITEMS_CTE, VALID_RATINGS_CTE, YEAR_EXPR



def _utc_date(ts_col: str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts_col)) / 86400).cast("int"))


def movie_totals(ratings: DataFrame) -> DataFrame:
    """Per movie: ``rating_count`` and ``rating_sum`` (exact: ratings are half-integers)."""
    return ratings.groupBy("movie_id").agg(
        F.count("*").alias("rating_count"), F.sum("rating").alias("rating_sum")
    )


def movie_genres(movies: DataFrame) -> DataFrame:
    """One row per (movie, distinct genre); null genres give none."""
    return movies.select("movie_id", F.explode(F.array_distinct(genre_list("genres"))).alias("genre"))


# --- per movie and per user ---------------------------------------------------


def movie_stats(ratings: DataFrame) -> DataFrame:
    """Per rated movie: count, mean, sample deviation, min, max and nearest-rank quartiles.

    One aggregation with partial aggregation; quartiles come from per-value counts.
    """
    agg = ratings.groupBy("movie_id").agg(
        F.count("*").alias("rating_count"),
        F.avg("rating").alias("avg_rating"),
        F.stddev_samp("rating").alias("std_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        *star_count_columns(),
    )
    out = agg.select(
        "*",
        *quantile_columns([(0.25, "q25_rating"), (0.5, "median_rating"), (0.75, "q75_rating")], "rating_count"),
    )
    return drop_star_counts(out)


def user_stats(ratings: DataFrame) -> DataFrame:
    """Per user: number of valid ratings, mean and sample deviation."""
    return ratings.groupBy("user_id").agg(
        F.count("*").alias("user_rating_count"),
        F.avg("rating").alias("user_avg_rating"),
        F.stddev_samp("rating").alias("user_std_rating"),
    )


def popular_movies(ratings: DataFrame, min_ratings: int = 20) -> DataFrame:
    """Movies with at least ``min_ratings`` valid rows (catalog not consulted)."""
    return (
        ratings.groupBy("movie_id")
        .agg(F.count("*").alias("rating_count"))
        .where(F.col("rating_count") >= min_ratings)
    )


def movie_profile(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per catalog movie: features plus count, mean, deviation and median of its ratings."""
    stats = movie_stats(ratings).select("movie_id", "rating_count", "avg_rating", "std_rating", "median_rating")
    return movies.join(stats, "movie_id", "left").select(
        "movie_id",
        "title",
        release_year("title").alias("year"),
        genre_list("genres").alias("genres_list"),
        F.coalesce("rating_count", F.lit(0)).alias("rating_count"),
        "avg_rating",
        "std_rating",
        "median_rating",
    )


# --- distributions --------------------------------------------------------------


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Number of valid ratings at each rating value that occurs."""
    return ratings.groupBy("rating").agg(F.count("*").alias("n"))


def rating_summary(ratings: DataFrame) -> DataFrame:
    """Global mean, median (mean of the two middle values when even) and lowest mode.

    Computed from the rating distribution (at most ten rows), so no global sort.
    """
    dist = rating_distribution(ratings)
    running = Window.orderBy("rating").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    cum = dist.select(
        "rating",
        "n",
        F.sum("n").over(running).alias("cum"),
        F.sum("n").over(everything).alias("total"),
    )

    def value_at(pos: Column) -> Column:
        # The smallest value whose running count passes the zero-based position.
        return F.min(F.when(F.col("cum") > pos, F.col("rating")))

    return cum.agg(
        (F.sum(F.col("rating") * F.col("n")) / F.sum("n")).alias("mean_rating"),
        (
            (value_at(F.floor((F.col("total") - 1) / 2)) + value_at(F.floor(F.col("total") / 2))) / 2
        ).alias("median_rating"),
        F.max_by("rating", F.struct(F.col("n"), -F.col("rating"))).alias("mode_rating"),
    )


def positive_rating_share(ratings: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Number of valid ratings and the fraction at or above ``threshold``."""
    return ratings.agg(
        F.count("*").alias("n_ratings"),
        F.try_divide(F.count_if(F.col("rating") >= threshold), F.count("*")).alias("positive_share"),
    )


def user_concentration(ratings: DataFrame, top_fraction: str = "0.2") -> DataFrame:
    """Share of valid ratings made by the ``ceil(top_fraction * users)`` most active users.

    Works on the histogram of per-user counts: there are at most about
    ``sqrt(2 * ratings)`` distinct counts, so the running sum over it is small.
    The fraction is a decimal string so that the ceiling is exact.
    """
    counts = ratings.groupBy("user_id").agg(F.count("*").alias("c"))
    hist = counts.groupBy("c").agg(F.count("*").alias("users"))
    running = Window.orderBy(F.desc("c")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    cum = hist.select(
        "c",
        "users",
        (F.sum("users").over(running) - F.col("users")).alias("users_before"),
        (F.sum(F.col("users") * F.col("c")).over(running) - F.col("users") * F.col("c")).alias("ratings_before"),
        F.sum("users").over(everything).alias("n_users"),
        F.sum(F.col("users") * F.col("c")).over(everything).alias("n_ratings"),
    )
    top = F.ceil(F.col("n_users") * F.lit(Decimal(top_fraction))).cast("bigint")
    in_boundary = (F.col("users_before") < top) & (F.col("users_before") + F.col("users") >= top)
    taken = F.col("ratings_before") + (top - F.col("users_before")) * F.col("c")
    row = cum.agg(
        F.max(top).alias("top_users"),
        F.sum(F.when(in_boundary, taken)).alias("top_ratings"),
        F.max("n_ratings").alias("n_ratings"),
    )
    return row.select(
        F.coalesce("top_users", F.lit(0).cast("bigint")).alias("top_users"),
        F.try_divide(F.col("top_ratings").cast("double"), F.col("n_ratings")).alias("top_share"),
    )


def rating_activity_by_year(ratings: DataFrame) -> DataFrame:
    """Per UTC calendar year of rating time: volume, distinct users, mean; null times form one row."""
    return (
        ratings.select(F.year(_utc_date("rated_at")).alias("year"), "user_id", "rating")
        .groupBy("year")
        .agg(F.count("*").alias("n_ratings"), F.count_distinct("user_id").alias("n_users"), F.avg("rating").alias("avg_rating"))
    )


def user_retention(ratings: DataFrame) -> DataFrame:
    """Per month of first rating and months since: users of that cohort who rated in that later month, and their share.

    Months are calendar months in UTC.  Ratings without a known time (null, or the epoch's first second) are left out.
    """
    known = ratings.where(F.unix_seconds("rated_at") != 0)
    months = known.select("user_id", F.trunc(_utc_date("rated_at"), "month").alias("month")).distinct()
    cohort = F.min("month").over(Window.partitionBy("user_id"))  # a row per user and month
    later = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    active = months.withColumn("cohort_month", cohort).groupBy("cohort_month", later.cast("int").alias("months_later")).agg(F.count(F.lit(1)).alias("active_users"))
    users = F.max(F.when(F.col("months_later") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_users", users).select(
        "cohort_month", "months_later", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention")
    )


# --- catalog joins ----------------------------------------------------------------


#: The most ratings of one movie that meet the catalog in one place, about (250 MB).
MOVIE_SLICE = 10_000_000


def ratings_with_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Valid ratings joined to their catalog rows (inner: orphans and unrated movies drop out).

    Every rating row is kept, so the join cannot be pre-aggregated.  Ratings of a movie with more than
    ``MOVIE_SLICE`` of them are dealt into slices, and its catalog row is sent to each.  Smaller skew
    is left to adaptive execution.
    """
    counts = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > MOVIE_SLICE)
    large = {row.movie_id: -(-row.n // MOVIE_SLICE) for row in counts.collect()}  # one for every MOVIE_SLICE ratings at most
    keys, rows = ["movie_id"], movies.select("movie_id", "title", "genres")
    if large:
        n_slices = F.coalesce(F.try_element_at(F.create_map(*(F.lit(x) for pair in large.items() for x in pair)), F.col("movie_id")), F.lit(1))
        ratings = ratings.withColumn("slice", F.pmod(F.xxhash64("user_id", "rated_at", "rating"), n_slices).cast("int"))
        rows = rows.withColumn("slice", F.explode(F.sequence(F.lit(0), n_slices.cast("int") - 1)))
        keys.append("slice")
    return ratings.join(rows, keys).select("user_id", "movie_id", "rating", "rated_at", "title", "genres")


def genre_stats(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre: valid ratings of its movies (each counted once per genre) and their mean."""
    per_movie = movie_totals(ratings)
    return (
        per_movie.join(movie_genres(movies), "movie_id")
        .groupBy("genre")
        .agg(F.sum("rating_count").alias("total_ratings"), (F.sum("rating_sum") / F.sum("rating_count")).alias("avg_rating"))
    )


def user_genre_affinity(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per (user, genre): count and mean of the user's ratings of that genre, and its share.

    ``share`` divides by the user's valid ratings of catalog movies.  Ratings are dealt by
    user before they are repeated for each genre, and everything after that stays in place.
    """
    rated = ratings.select("user_id", "movie_id", "rating").join(movies.select("movie_id", "genres"), "movie_id")
    by_user = rated.select("user_id", "rating", "genres").repartition("user_id")
    genres = F.coalesce(F.array_distinct(genre_list("genres")), F.array().cast("array<string>"))
    # A null genre marks the user's total over all catalog movies.
    rows = by_user.select("user_id", "rating", F.explode(F.concat(genres, F.array(F.lit(None).cast("string")))).alias("genre"))
    per_genre = rows.groupBy("user_id", "genre").agg(F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("s"))
    user_total = F.max(F.when(F.col("genre").isNull(), F.col("n_ratings"))).over(Window.partitionBy("user_id"))
    return (
        per_genre.withColumn("_total", user_total)
        .where(F.col("genre").isNotNull())
        .select(
            "user_id",
            "genre",
            "n_ratings",
            (F.col("s") / F.col("n_ratings")).alias("avg_rating"),
            (F.col("n_ratings") / F.col("_total")).alias("share"),
        )
    )


def ratings_by_release_decade(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per release decade of catalog movies: rated movies, ratings and mean; null year is one row."""
    per_movie = movie_totals(ratings).join(movies.select("movie_id", release_year("title").alias("year")), "movie_id")
    return (
        per_movie.select((F.col("year") - F.col("year") % 10).alias("decade"), "rating_count", "rating_sum")
        .groupBy("decade")
        .agg(
            F.count("*").alias("n_movies"),
            F.sum("rating_count").alias("n_ratings"),
            (F.sum("rating_sum") / F.sum("rating_count")).alias("avg_rating"),
        )
    )


# --- leaderboards -------------------------------------------------------------------


def top_rated_movies(movies: DataFrame, ratings: DataFrame, n: int = 10, min_ratings: int = 50) -> DataFrame:
    """Best mean among catalog movies with at least ``min_ratings`` ratings (joined before the cut)."""
    stats = (
        movie_totals(ratings)
        .where(F.col("rating_count") >= min_ratings)
        .select("movie_id", "rating_count", (F.col("rating_sum") / F.col("rating_count")).alias("avg_rating"))
        .join(movies.select("movie_id", "title", "genres"), "movie_id")
    )
    ranked = top_n(stats, [F.desc(score_key("avg_rating")), F.asc("movie_id")], n)
    return ranked.select("rank", "movie_id", "rating_count", "avg_rating", "title", "genres")


TOP_RATED_SPARK_SQL = """
SELECT CAST(row_number() OVER (ORDER BY round(avg_rating, 9) DESC, movie_id) AS INT) AS rank,
       title, avg_rating, n_ratings
FROM (
    SELECT m.movie_id, m.title, r.avg_rating, r.n_ratings
    FROM movies m
    JOIN (
        SELECT movie_id, AVG(rating) AS avg_rating, COUNT(*) AS n_ratings
        FROM ratings GROUP BY movie_id HAVING COUNT(*) >= {min_ratings}
    ) r ON r.movie_id = m.movie_id
    ORDER BY round(avg_rating, 9) DESC, m.movie_id
    LIMIT {n}
)
"""


def top_rated_sql(spark: SparkSession, n: int = 10, min_ratings: int = 50) -> DataFrame:
    """The leaderboard as SQL over the ``movies`` and ``ratings`` views (see :func:`register_views`)."""
    return spark.sql(TOP_RATED_SPARK_SQL.format(n=int(n), min_ratings=int(min_ratings)))


def register_views(spark: SparkSession, movies: DataFrame, ratings: DataFrame) -> None:
    """Expose the catalog and the valid ratings to SQL as ``movies`` and ``ratings``."""
    movies.createOrReplaceTempView("movies")
    ratings.createOrReplaceTempView("ratings")


def most_rated_movies(movies: DataFrame, ratings: DataFrame, n: int = 10) -> DataFrame:
    """The catalog movies with the most valid ratings, with mean, title and genres."""
    stats = (
        movie_totals(ratings)
        .select("movie_id", "rating_count", (F.col("rating_sum") / F.col("rating_count")).alias("avg_rating"))
        .join(movies.select("movie_id", "title", "genres"), "movie_id")
    )
    ranked = top_n(stats, [F.desc("rating_count"), F.asc("movie_id")], n)
    return ranked.select("rank", "movie_id", "rating_count", "avg_rating", "title", "genres")


def most_active_users(ratings: DataFrame, n: int = 10) -> DataFrame:
    """The users with the most valid ratings, with their mean."""
    stats = ratings.groupBy("user_id").agg(
        F.count("*").alias("user_rating_count"), F.avg("rating").alias("user_avg_rating")
    )
    ranked = top_n(stats, [F.desc("user_rating_count"), F.asc("user_id")], n)
    return ranked.select("rank", "user_id", "user_rating_count", "user_avg_rating")


def genre_top_movies(movies: DataFrame, ratings: DataFrame, n: int = 5, min_ratings: int = 20) -> DataFrame:
    """Per genre, the ``n`` best-rated catalog movies with at least ``min_ratings`` ratings."""
    stats = (
        movie_totals(ratings)
        .where(F.col("rating_count") >= min_ratings)
        .select("movie_id", "rating_count", (F.col("rating_sum") / F.col("rating_count")).alias("avg_rating"))
        .join(movies.select("movie_id", "title", F.array_distinct(genre_list("genres")).alias("g")), "movie_id")
        .select("movie_id", "title", "rating_count", "avg_rating", F.explode("g").alias("genre"))
    )
    ranked = top_n_per_group(stats, ["genre"], [F.desc(score_key("avg_rating")), F.asc("movie_id")], n)
    return ranked.select("genre", "rank", "movie_id", "title", "rating_count", "avg_rating")


# --- SQL forms of the results ------------------------------------------------------------------

MOVIE_STATS_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT movie_id, count(*) AS rating_count, avg(rating) AS avg_rating, stddev_samp(rating) AS std_rating,
       min(rating) AS min_rating, max(rating) AS max_rating,
       list_sort(list(rating))[CAST(floor((count(*) - 1) * 0.25 + 0.5) AS BIGINT) + 1] AS q25_rating,
       list_sort(list(rating))[CAST(floor((count(*) - 1) * 0.5 + 0.5) AS BIGINT) + 1] AS median_rating,
       list_sort(list(rating))[CAST(floor((count(*) - 1) * 0.75 + 0.5) AS BIGINT) + 1] AS q75_rating
FROM valid GROUP BY movie_id
"""

USER_STATS_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT user_id, count(*) AS user_rating_count, avg(rating) AS user_avg_rating,
       stddev_samp(rating) AS user_std_rating
FROM valid GROUP BY user_id
"""

POPULAR_MOVIES_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT movie_id, count(*) AS rating_count FROM valid GROUP BY movie_id HAVING count(*) >= 20
"""

MOVIE_PROFILE_SQL = f"""
WITH {VALID_RATINGS_CTE},
s AS (
    SELECT movie_id, count(*) AS rating_count, avg(rating) AS avg_rating, stddev_samp(rating) AS std_rating,
           list_sort(list(rating))[CAST(floor((count(*) - 1) * 0.5 + 0.5) AS BIGINT) + 1] AS median_rating
    FROM valid GROUP BY movie_id
)
SELECT m.movie_id, m.title, {YEAR_EXPR.replace('title', 'm.title')} AS year,
       CASE WHEN m.genres IS NULL THEN NULL ELSE string_split(m.genres, '|') END AS genres_list,
       coalesce(s.rating_count, 0) AS rating_count, s.avg_rating, s.std_rating, s.median_rating
FROM movies m LEFT JOIN s USING (movie_id)
"""

RATING_DISTRIBUTION_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT rating, count(*) AS n FROM valid GROUP BY rating
"""

RATING_SUMMARY_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT avg(rating) AS mean_rating, median(rating) AS median_rating,
       (SELECT rating FROM valid GROUP BY rating ORDER BY count(*) DESC, rating LIMIT 1) AS mode_rating
FROM valid
"""

POSITIVE_RATING_SHARE_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT count(*) AS n_ratings,
       CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE rating >= 3.5) / count(*) END AS positive_share
FROM valid
"""

USER_CONCENTRATION_SQL = f"""
WITH {VALID_RATINGS_CTE},
c AS (SELECT user_id, count(*) AS n FROM valid GROUP BY user_id),
k AS (SELECT CAST(ceil(0.2 * count(*)) AS BIGINT) AS top_users FROM c),
r AS (SELECT n, row_number() OVER (ORDER BY n DESC, user_id) AS pos FROM c)
SELECT k.top_users,
       (SELECT sum(n) FROM r WHERE pos <= k.top_users) / (SELECT sum(n) FROM c) AS top_share
FROM k
"""

RATING_ACTIVITY_BY_YEAR_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT CAST(year(rated_at AT TIME ZONE 'UTC') AS INTEGER) AS year, count(*) AS n_ratings,
       count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating
FROM valid GROUP BY 1
"""

RATINGS_WITH_MOVIES_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT v.user_id, v.movie_id, v.rating, v.rated_at, m.title, m.genres
FROM valid v JOIN movies m USING (movie_id)
"""

MOVIE_GENRES_CTE = """
mg AS (
    SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre
    FROM movies WHERE genres IS NOT NULL
)"""

GENRE_STATS_SQL = f"""
WITH {VALID_RATINGS_CTE}, {MOVIE_GENRES_CTE}
SELECT genre, count(*) AS total_ratings, avg(rating) AS avg_rating
FROM valid JOIN mg USING (movie_id) GROUP BY genre
"""

USER_GENRE_AFFINITY_SQL = f"""
WITH {VALID_RATINGS_CTE}, {MOVIE_GENRES_CTE},
tot AS (SELECT user_id, count(*) AS n FROM valid JOIN movies USING (movie_id) GROUP BY user_id)
SELECT v.user_id, mg.genre, count(*) AS n_ratings, avg(v.rating) AS avg_rating,
       count(*) / any_value(tot.n) AS share
FROM valid v JOIN mg USING (movie_id) JOIN tot USING (user_id)
GROUP BY v.user_id, mg.genre
"""

RATINGS_BY_RELEASE_DECADE_SQL = f"""
WITH {VALID_RATINGS_CTE},
j AS (SELECT v.movie_id, v.rating, {YEAR_EXPR.replace('title', 'm.title')} AS year FROM valid v JOIN movies m USING (movie_id))
SELECT CAST(year - year % 10 AS INTEGER) AS decade, count(DISTINCT movie_id) AS n_movies,
       count(*) AS n_ratings, avg(rating) AS avg_rating
FROM j GROUP BY 1
"""

TOP_RATED_MOVIES_SQL = f"""
WITH {VALID_RATINGS_CTE},
s AS (SELECT movie_id, count(*) AS rating_count, avg(rating) AS avg_rating FROM valid GROUP BY movie_id HAVING count(*) >= 50)
SELECT CAST(row_number() OVER (ORDER BY round(s.avg_rating, 9) DESC, s.movie_id) AS INTEGER) AS rank,
       s.movie_id, s.rating_count, s.avg_rating, m.title, m.genres
FROM s JOIN movies m USING (movie_id)
ORDER BY rank LIMIT 10
"""

TOP_RATED_SQL_SQL = f"""
WITH {VALID_RATINGS_CTE},
g AS (
    SELECT m.movie_id, m.title, avg(v.rating) AS avg_rating, count(*) AS n_ratings
    FROM valid v JOIN movies m USING (movie_id) GROUP BY m.movie_id, m.title HAVING count(*) >= 50
)
SELECT CAST(row_number() OVER (ORDER BY round(avg_rating, 9) DESC, movie_id) AS INTEGER) AS rank,
       title, avg_rating, n_ratings
FROM g ORDER BY rank LIMIT 10
"""

MOST_RATED_MOVIES_SQL = f"""
WITH {VALID_RATINGS_CTE},
s AS (SELECT movie_id, count(*) AS rating_count, avg(rating) AS avg_rating FROM valid GROUP BY movie_id)
SELECT CAST(row_number() OVER (ORDER BY s.rating_count DESC, s.movie_id) AS INTEGER) AS rank,
       s.movie_id, s.rating_count, s.avg_rating, m.title, m.genres
FROM s JOIN movies m USING (movie_id)
ORDER BY rank LIMIT 10
"""

MOST_ACTIVE_USERS_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) AS INTEGER) AS rank,
       user_id, count(*) AS user_rating_count, avg(rating) AS user_avg_rating
FROM valid GROUP BY user_id ORDER BY rank LIMIT 10
"""

GENRE_TOP_MOVIES_SQL = f"""
WITH {VALID_RATINGS_CTE}, {MOVIE_GENRES_CTE},
s AS (SELECT movie_id, count(*) AS rating_count, avg(rating) AS avg_rating FROM valid GROUP BY movie_id HAVING count(*) >= 20),
r AS (
    SELECT mg.genre, s.movie_id, m.title, s.rating_count, s.avg_rating,
           row_number() OVER (PARTITION BY mg.genre ORDER BY round(s.avg_rating, 9) DESC, s.movie_id) AS rank
    FROM s JOIN movies m USING (movie_id) JOIN mg USING (movie_id)
)
SELECT genre, CAST(rank AS INTEGER) AS rank, movie_id, title, rating_count, avg_rating FROM r WHERE rank <= 5
"""

DATASET_SUMMARY_SQL = f"""
WITH {VALID_RATINGS_CTE}, {MODEL_ITEMS_CTE}
SELECT (SELECT count(*) FROM movies) AS n_movies,
       (SELECT count(*) FROM valid) AS n_ratings,
       (SELECT count(DISTINCT user_id) FROM valid) AS n_users,
       (SELECT count(*) FROM items) AS n_model_movies,
       (SELECT count(*) FROM valid WHERE movie_id IN (SELECT movie_id FROM items)) AS n_model_ratings,
       (SELECT count(*) FROM movies WHERE movie_id IN (SELECT movie_id FROM items)) AS n_model_catalog
"""

USER_RETENTION_SQL = f"""
WITH {VALID_RATINGS_CTE},
m AS (
    SELECT DISTINCT user_id, CAST(date_trunc('month', rated_at AT TIME ZONE 'UTC') AS DATE) AS month
    FROM valid WHERE rated_at IS NOT NULL AND epoch(rated_at) <> 0
),
c AS (SELECT user_id, min(month) AS cohort_month FROM m GROUP BY user_id),
n AS (SELECT cohort_month, count(*) AS cohort_users FROM c GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later,
       any_value(cohort_users) AS cohort_users, count(*) AS active_users, count(*) / any_value(cohort_users) AS retention
FROM m JOIN c USING (user_id) JOIN n USING (cohort_month) GROUP BY 1, 2
"""
