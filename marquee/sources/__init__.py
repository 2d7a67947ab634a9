"""Declared schemas, table readers and validation of the raw inputs."""

from marquee.sources.ratings import clean_ratings, ratings_rejects, write_validated_ratings
from marquee.sources.tables import (
    ARCHIVES_SCHEMA,
    MOVIES_SCHEMA,
    RAW_RATINGS_SCHEMA,
    TITLE_SEARCHES_SCHEMA,
    USER_REQUESTS_SCHEMA,
    Tables,
)

__all__ = [
    "ARCHIVES_SCHEMA",
    "MOVIES_SCHEMA",
    "RAW_RATINGS_SCHEMA",
    "TITLE_SEARCHES_SCHEMA",
    "USER_REQUESTS_SCHEMA",
    "Tables",
    "clean_ratings",
    "ratings_rejects",
    "write_validated_ratings",
]
