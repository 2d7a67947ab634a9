"""Column expressions shared by the jobs."""

from marquee.functions.columns import (
    GENRE_SEPARATOR_PATTERN,
    NO_GENRES,
    VALID_STARS,
    eval_order_key,
    genre_list,
    is_valid_rating,
    percent_text,
    release_year,
    score_key,
    year_text,
)

__all__ = [
    "GENRE_SEPARATOR_PATTERN",
    "NO_GENRES",
    "VALID_STARS",
    "eval_order_key",
    "genre_list",
    "is_valid_rating",
    "percent_text",
    "release_year",
    "score_key",
    "year_text",
]
