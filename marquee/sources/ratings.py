"""Validation of raw rating facts.

A rating is valid when it is one of the half-star values 0.5 .. 5.0.  Valid
rows become the typed rating table; all other rows go to a quarantine with a
reason.  Both are narrow projections of the scan (no shuffle), and together
they give back the input row for row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import is_valid_rating


def clean_ratings(raw: DataFrame) -> DataFrame:
    """Valid rating facts: ``user_id, movie_id, rating, rated_at``.

    Repeated rows and repeated (user, movie) pairs are kept: a repeat is another
    rating.  ``rated_at`` is the epoch-second ``timestamp`` as a timestamp; null
    stays null.
    """
    return raw.where(is_valid_rating("rating")).select(
        "user_id",
        "movie_id",
        "rating",
        F.timestamp_seconds("timestamp").alias("rated_at"),
    )


def ratings_rejects(raw: DataFrame) -> DataFrame:
    """Rows that fail validation, unchanged, with ``reason`` 'missing' or 'invalid'."""
    return raw.where(~is_valid_rating("rating")).select(
        "user_id",
        "movie_id",
        "rating",
        "timestamp",
        F.when(F.col("rating").isNull(), F.lit("missing")).otherwise(F.lit("invalid")).alias("reason"),
    )


def write_validated_ratings(raw: DataFrame, clean_path: str, rejects_path: str, mode: str = "errorifexists") -> None:
    """Write the clean rating table and its quarantine (to new folders unless ``mode`` says otherwise)."""
    clean_ratings(raw).write.mode(mode).parquet(clean_path)
    ratings_rejects(raw).write.mode(mode).parquet(rejects_path)
