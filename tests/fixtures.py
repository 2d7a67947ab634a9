"""A tiny hand-checked catalog and rating set, made up for the tests.

Movies 5 and 6 are twins with no link to the rest; movie 7 is below a
threshold of 2 ratings; movie 8 is unrated; movie 99 is missing from the
catalog; user 2 rates movie 4 twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.sources import MOVIES_SCHEMA, RAW_RATINGS_SCHEMA

MOVIES = [
    (1, "Paper Kite (1995)", "Adventure|Animation|Children's"),
    (2, "Paper Kite 2 (1999)", "Adventure|Animation"),
    (3, "Harbor, The (1987)", "Drama|Film-Noir"),
    (4, 'Say "Olé", Sam (Dis Olé) (2001)', "Comedy"),
    (5, "Orbit 1999", "Sci-Fi"),
    (6, "Quiet Hours (2010) ", "(no genres listed)"),
    (7, "Harbor, The (1987)", "Drama"),
    (8, "Kite (1995)", "Drama"),
]

RATINGS = [
    (1, 1, 5.0, 1000000001),
    (1, 2, 4.0, 1000000002),
    (1, 3, 1.0, 1000000003),
    (2, 1, 4.0, 1000000004),
    (2, 2, 5.0, 1000000005),
    (2, 4, 1.0, 1000000006),
    (2, 4, 3.0, 1000000007),
    (3, 1, 3.0, 1000000008),
    (3, 3, 4.0, 1000000009),
    (3, 4, 4.5, 1000000010),
    (4, 1, 2.0, 1000000011),
    (4, 3, 5.0, 1000000012),
    (4, 7, 3.5, 1000000013),
    (5, 5, 2.0, 1000000014),
    (5, 6, 4.0, 1000000015),
    (6, 5, 1.5, 1000000016),
    (6, 6, 3.0, 1000000017),
    (7, 99, 0.5, 1000000018),
]


def movies(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(MOVIES, MOVIES_SCHEMA)


def raw_ratings(spark: SparkSession, extra=()) -> DataFrame:
    return spark.createDataFrame(RATINGS + list(extra), RAW_RATINGS_SCHEMA)
