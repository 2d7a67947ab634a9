"""SQL fragments shared by the SQL forms of the jobs' results.

The SQL forms run on DuckDB over the raw tables registered as views
under their own names (``movies``, ``ratings``, ``title_searches``,
``user_requests``).  They state what each job returns in plain SQL, and the
tests compare every job with its query.
"""

# Valid rating facts: the half-star grid only; rated_at from epoch seconds.
VALID_RATINGS_CTE = """
valid AS (
    SELECT user_id, movie_id, rating, to_timestamp(timestamp) AS rated_at
    FROM ratings
    WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
)"""

# Release year: four digits in parentheses at the very end of the title.
YEAR_EXPR = "TRY_CAST(NULLIF(regexp_extract(title, '\\(([0-9]{4})\\)$', 1), '') AS INTEGER)"

# Default model items: at least 20 valid rows, the 1000 most rated.
MODEL_ITEMS_CTE = """
items AS (
    SELECT movie_id, count(*) AS rating_count
    FROM valid GROUP BY movie_id HAVING count(*) >= 20
    ORDER BY rating_count DESC, movie_id LIMIT 1000
)"""
