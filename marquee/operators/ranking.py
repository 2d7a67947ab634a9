"""Top-k selection.

``top_n_per_group`` is ``row_number`` over a window with a filter on the rank,
which Spark turns into a ``WindowGroupLimit``: each task keeps only the best
``n`` rows of every group before the shuffle, so a hot group never ships more
than ``n`` rows per task.  ``top_n`` is ``orderBy().limit()``, planned as a
distributed ``TakeOrderedAndProject``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``n`` rows of every group in the given order, numbered 1..n."""
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_n(df: DataFrame, order_cols: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows overall, numbered 1..n.

    The limit runs first, so the numbering window only ever sees ``n`` rows.
    """
    limited = df.orderBy(*order_cols).limit(n)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_cols)))
