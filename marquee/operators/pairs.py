"""Sums of products over co-rated item pairs, split so that no user is one task.

For cosine similarity we need, for every pair of items (i, j) rated by a
common user, ``sum over users of r(u,i) * r(u,j)``.  The plain plan is a
self-join of the cells on ``user_id``: a user with ``k`` items emits ``k^2``
rows, all inside the one task that owns that user.  One account can hold a
large share of all ratings, so that task would never finish.

Here every user's items are hashed into ``b = ceil(k / block_size)`` blocks,
and the join key is ``(user_id, block_i, block_j)`` with ``block_i <= block_j``.
A cell is copied once per block pair it takes part in (about ``b / 2`` times on
each side), and each join key produces at most ``block_size^2`` pairs.  A heavy
user is therefore spread over ``b (b + 1) / 2`` evenly sized join keys, while
users with fewer than ``block_size`` items are not copied at all.  Each
unordered pair is emitted exactly once, with the smaller id first, and the
products are summed with map-side partial aggregation before the shuffle by
pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.workspace import shuffle_partitions

DEFAULT_BLOCK_SIZE = 1024


def user_blocks(cells: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Cells with ``n_blocks`` (per user) and ``block`` (per cell) columns.

    A user has at most one cell per item, so joining the degree back costs a
    task at most the number of items, however active the user; the quadratic
    work is what the blocks split.
    """
    degree = cells.groupBy("user_id").agg(F.count(F.lit(1)).alias("_k"))
    return (
        cells.join(degree, "user_id")
        .withColumn("n_blocks", F.greatest(F.lit(1), F.ceil(F.col("_k") / F.lit(block_size))).cast("int"))
        .withColumn("block", F.pmod(F.xxhash64("movie_id"), F.col("n_blocks")).cast("int"))
        .drop("_k")
    )


def pair_products(
    cells: DataFrame,
    block_size: int = DEFAULT_BLOCK_SIZE,
    value: str = "rating",
) -> DataFrame:
    """``(item_a, item_b, dot)`` for every co-rated pair with ``item_a < item_b``.

    ``cells`` has one row per ``(user_id, movie_id)`` with a numeric ``value``.
    """
    blocked = user_blocks(cells.select("user_id", "movie_id", value), block_size)
    left = blocked.select(
        "user_id",
        F.col("movie_id").alias("item_l"),
        F.col(value).alias("value_l"),
        F.col("block").alias("block_l"),
        F.explode(F.sequence(F.col("block"), F.col("n_blocks") - 1)).alias("block_r"),
    )
    right = blocked.select(
        "user_id",
        F.col("movie_id").alias("item_r"),
        F.col(value).alias("value_r"),
        F.col("block").alias("block_r"),
        F.explode(F.sequence(F.lit(0), F.col("block"))).alias("block_l"),
    )
    keys = ["user_id", "block_l", "block_r"]
    n_parts = shuffle_partitions(cells.sparkSession)
    joined = left.repartition(n_parts, *keys).join(right.repartition(n_parts, *keys), keys).where(
        (F.col("block_l") < F.col("block_r")) | (F.col("item_l") < F.col("item_r"))
    )
    return joined.groupBy(
        F.least("item_l", "item_r").alias("item_a"),
        F.greatest("item_l", "item_r").alias("item_b"),
    ).agg(F.sum(F.col("value_l") * F.col("value_r")).alias("dot"))


def small_pair_products(cells: DataFrame, value: str = "rating") -> DataFrame:
    """:func:`pair_products` of so few items that every user fits one block: cells are shuffled once, by user."""
    dealt = cells.select("user_id", "movie_id", value).repartition(shuffle_partitions(cells.sparkSession), "user_id")
    left = dealt.select("user_id", F.col("movie_id").alias("item_a"), F.col(value).alias("value_a"))
    right = dealt.select("user_id", F.col("movie_id").alias("item_b"), F.col(value).alias("value_b"))
    joined = left.join(right, "user_id").where("item_a < item_b")
    return joined.groupBy("item_a", "item_b").agg(F.sum(F.col("value_a") * F.col("value_b")).alias("dot"))


def seed_products(cells: DataFrame, seeds: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """``(movie_id, other_id, dot)`` between each of ``seeds.movie_id`` and every other item that shares a user with it.

    Only users who rated a seed are looked at.  A very active user's items are dealt into blocks,
    and the seeds among them are sent to every block.
    """
    blocked = user_blocks(cells.select("user_id", "movie_id", "rating"), block_size)
    own = blocked.join(seeds.select("movie_id").distinct(), "movie_id", "left_semi").select(
        "user_id", F.col("movie_id").alias("seed_id"), F.col("rating").alias("seed_rating"), F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("block")
    )
    met = blocked.join(own, ["user_id", "block"]).where("movie_id != seed_id")
    dots = met.groupBy("seed_id", "movie_id").agg(F.sum(F.col("rating") * F.col("seed_rating")).alias("dot"))
    return dots.select(F.col("seed_id").alias("movie_id"), F.col("movie_id").alias("other_id"), "dot")
