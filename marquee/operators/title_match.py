"""Batched title lookup: exact match, then literal substring, lowest id wins.

Matching is literal and case-sensitive over code points: no trimming, no
Unicode normalisation, and ``%``, ``_``, ``(`` or ``.`` are ordinary
characters.

Exact matches are a join on the title.  Substrings are looked for with automata
over all searches that need it, in one pass over the titles
(:mod:`marquee.operators.text_search`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.text_search import lowest_ids_containing


def exact_title_ids(movies: DataFrame, queries: DataFrame) -> DataFrame:
    """``(query, movie_id)``: the lowest id whose title equals each distinct query."""
    lowest = movies.where(F.col("title").isNotNull()).groupBy("title").agg(F.min("movie_id").alias("movie_id"))
    return queries.join(lowest, queries["query"] == lowest["title"]).select("query", "movie_id")


def substring_title_ids(movies: DataFrame, queries: DataFrame) -> DataFrame:
    """``(query, movie_id)``: the lowest id whose title contains each distinct non-null query."""
    titles = movies.where(F.col("title").isNotNull()).select(F.col("movie_id").alias("id"), F.col("title").alias("text"))
    found = lowest_ids_containing(titles, queries)
    # Every title contains the empty query.
    empty = queries.where(F.col("query") == "").select("query").distinct().join(titles.agg(F.min("id").alias("id")).where("id is not null"))
    return found.union(empty).withColumnRenamed("id", "movie_id")


def resolve_titles(movies: DataFrame, searches: DataFrame) -> DataFrame:
    """Resolve ``(search_id, query, exact_match)`` rows to ``(search_id, query, movie_id, title)``.

    With ``exact_match`` the lowest id whose title equals the query wins, else
    (or when there is none) the lowest id whose title contains it.  ``movie_id``
    and ``title`` are null when nothing matches or the query is null.
    Repeated rows of one search are answered once.
    """
    s = searches.select("search_id", "query", "exact_match").dropDuplicates(["search_id"])
    exact_queries = s.where(F.col("exact_match") & F.col("query").isNotNull()).select("query").distinct()
    exact = exact_title_ids(movies, exact_queries).withColumnRenamed("movie_id", "_exact_id")
    tried = s.join(exact, "query", "left").withColumn("_exact_id", F.when(F.col("exact_match"), F.col("_exact_id")))
    missed = tried.where(F.col("_exact_id").isNull() & F.col("query").isNotNull()).select("query").distinct()
    contains = substring_title_ids(movies, missed).withColumnRenamed("movie_id", "_sub_id")
    resolved = tried.join(contains, "query", "left").select("search_id", "query", F.coalesce("_exact_id", "_sub_id").alias("movie_id"))
    return resolved.join(movies.select("movie_id", "title"), "movie_id", "left").select(
        "search_id", "query", "movie_id", "title"
    )


# --- SQL form of the result ------------------------------------------------------------------------

RESOLVED_CTE = """
s AS (SELECT DISTINCT search_id, query, exact_match FROM title_searches),
ex AS (
    SELECT s.search_id, min(m.movie_id) AS mid FROM s JOIN movies m ON m.title = s.query
    WHERE s.exact_match GROUP BY s.search_id
),
sub AS (
    SELECT s.search_id, min(m.movie_id) AS mid FROM s JOIN movies m ON contains(m.title, s.query)
    GROUP BY s.search_id
),
resolved AS (
    SELECT s.search_id, s.query, m.movie_id, m.title
    FROM s LEFT JOIN ex USING (search_id) LEFT JOIN sub USING (search_id)
    LEFT JOIN movies m ON m.movie_id = CASE WHEN s.exact_match THEN coalesce(ex.mid, sub.mid) ELSE sub.mid END
)"""

RESOLVE_TITLE_SEARCHES_SQL = f"""
WITH {RESOLVED_CTE}
SELECT search_id, query, movie_id, title FROM resolved
"""
