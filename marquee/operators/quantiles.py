"""Exact nearest-rank quantiles of ratings without sorting.

Valid ratings take only ten values, so the sorted list of a movie's ratings is
determined by ten counts.  One ``groupBy`` computes those counts with map-side
partial aggregation; the quantile is then a pure expression over the counts.
No group is ever collected, so a movie holding a third of all ratings costs
the same per row as any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions import VALID_STARS


def star_count_columns(rating: str = "rating", prefix: str = "_n") -> list[Column]:
    """Aggregate expressions counting each half-star value."""
    return [F.count_if(F.col(rating) == v).alias(f"{prefix}{i}") for i, v in enumerate(VALID_STARS)]


def nearest_rank_quantile(p: float, total: str | Column, prefix: str = "_n") -> Column:
    """``v[floor((n - 1) * p + 0.5)]`` of the sorted ratings, from the star counts.

    ``total`` is the number of ratings (the sum of the counts); null when zero.
    """
    n = F.col(total) if isinstance(total, str) else total
    idx = F.floor((n - 1) * F.lit(p) + F.lit(0.5))
    expr = F.lit(None).cast("double")
    # Walk the values from the top down so the smallest qualifying value wins.
    for i in reversed(range(len(VALID_STARS))):
        cum = sum((F.col(f"{prefix}{k}") for k in range(1, i + 1)), F.col(f"{prefix}0"))
        expr = F.when(cum > idx, F.lit(VALID_STARS[i])).otherwise(expr)
    return F.when(n > 0, expr)


def drop_star_counts(df, prefix: str = "_n"):
    return df.drop(*[f"{prefix}{i}" for i in range(len(VALID_STARS))])


def quantile_columns(ps: Sequence[tuple[float, str]], total: str, prefix: str = "_n") -> list[Column]:
    return [nearest_rank_quantile(p, total, prefix).alias(name) for p, name in ps]
