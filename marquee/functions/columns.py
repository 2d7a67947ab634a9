"""Scalar column expressions.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The rating grid: half stars from 0.5 to 5.0.  Anything else is invalid.
VALID_STARS: list[float] = [k / 2 for k in range(1, 11)]

# Sentinel the catalog uses for a movie without genres.
NO_GENRES = "(no genres listed)"

# Genres are separated by a literal pipe; Spark's split takes a regex.
GENRE_SEPARATOR_PATTERN = r"\|"

# Four digits in parentheses at the very end of the title.  ``\z`` (not ``$``)
# so that a title ending in a line break after the year has no year.
YEAR_PATTERN = r"\(([0-9]{4})\)\z"

# Scores are ordered after rounding to this many decimals, so that float noise
# from different summation orders cannot reorder equal scores.
SCORE_DECIMALS = 9


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_rating(rating: str | Column = "rating") -> Column:
    """True when the rating is one of the half-star values 0.5 .. 5.0."""
    r = _col(rating)
    return r.isNotNull() & r.isin(VALID_STARS)


def release_year(title: str | Column = "title") -> Column:
    """Release year from a trailing ``(YYYY)``; null when absent or the title is null."""
    return F.regexp_extract(_col(title), YEAR_PATTERN, 1).try_cast("int")


def genre_list(genres: str | Column = "genres") -> Column:
    """Genres split at the literal pipe, order and sentinel kept; null stays null."""
    return F.split(_col(genres), GENRE_SEPARATOR_PATTERN)


def score_key(score: str | Column) -> Column:
    """Ordering key of a score: the score rounded to nine decimals."""
    return F.round(_col(score), SCORE_DECIMALS)


def year_text(year: str | Column = "year") -> Column:
    """Year as digits, or ``N/A`` when it is null or zero."""
    y = _col(year)
    return F.when(y.isNull() | (y == 0), F.lit("N/A")).otherwise(y.cast("string"))


def percent_text(fraction: str | Column) -> Column:
    """A fraction as a percentage with two decimals and a percent sign, e.g. ``85.01%``."""
    return F.format_string("%.2f%%", _col(fraction) * 100)


def eval_order_key(user_id: str | Column = "user_id", seed: int = 42) -> Column:
    """Seeded hash order for drawing evaluation users: md5 of ``'<seed>:<user_id>'``."""
    return F.md5(F.concat(F.lit(f"{seed}:"), _col(user_id).cast("string")))
