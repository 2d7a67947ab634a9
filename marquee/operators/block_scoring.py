"""Item-based scores as block matrix products.

With ``S`` the similarity matrix of the items, a user's scores are

    numerator   = sum over seen s of r(u, s) * S[s]
    denominator = sum over seen s of S[s]

for all candidates at once.  The cells are shuffled by user and sorted within each partition; a task
takes the rows of ``S`` for a run of cells and adds them up user by user, without one row per (cell,
neighbour) in Spark.

A matrix of up to ``BLOCK_BYTES`` is broadcast.  A larger one is cut into column blocks of that size.
Each task then holds one block, which reaches it through the shuffle ahead of the cells of its share
of the users.  Every candidate lies in one block, so scores are complete and only rankings are merged.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions import score_key
from marquee.operators.ranking import top_n_per_group
from marquee.workspace import shuffle_partitions

# Ship this module's functions to executors by value, so Python workers need
# not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: The most bytes of a dense similarity block, and the cells whose rows are added up at a time.
BLOCK_BYTES = 64 << 20
CELL_RUN = 1024
#: Columns that are looked at first for users whose scores are all equal.
LEADING = 64

SCORES_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType(), False),
        T.StructField("movie_id", T.LongType(), False),
        T.StructField("predicted_score", T.DoubleType(), False),
        T.StructField("seen", T.BooleanType(), False),
    ]
)

TOP_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType(), False),
        T.StructField("rank", T.IntegerType(), False),
        T.StructField("movie_id", T.LongType(), False),
        T.StructField("predicted_score", T.DoubleType(), False),
        T.StructField("seen", T.BooleanType(), False),
    ]
)


def dense_similarity(sims: DataFrame, max_items: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted item ids and the dense similarity matrix, from a table of at most ``max_items^2`` rows."""
    table = sims.select("movie_id", "other_id", "similarity").toArrow()
    a = table.column("movie_id").to_numpy()
    b = table.column("other_id").to_numpy()
    ids = np.unique(np.concatenate([a, b]))
    if len(ids) > max_items:
        raise ValueError(f"model has {len(ids)} items, more than its cap of {max_items}")
    s = np.zeros((len(ids), len(ids)), dtype=np.float64)
    s[np.searchsorted(ids, a), np.searchsorted(ids, b)] = table.column("similarity").to_numpy()
    return ids, s


_BROADCASTS: dict = {}


def forget_similarity(key: str) -> None:
    """Drop cached broadcasts of the model written at ``key`` (called when it is rewritten)."""
    for cache_key in [k for k in _BROADCASTS if k[1] == key]:
        _BROADCASTS.pop(cache_key).unpersist()


def broadcast_similarity(spark, sims: DataFrame, max_items: int, key: str | None = None):
    """A broadcast of ``(ids, dense matrix)``; reused for the same written model ``key``."""
    cache_key = (id(spark.sparkContext), key)
    if key is not None and cache_key in _BROADCASTS:
        return _BROADCASTS[cache_key]
    bc = spark.sparkContext.broadcast(dense_similarity(sims, max_items))
    if key is not None:
        _BROADCASTS[cache_key] = bc
    return bc


def _user_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Regroup batches sorted by user so that no user is split across two blocks."""
    carry = None
    for pdf in batches:
        if carry is not None and len(carry):
            pdf = pd.concat([carry, pdf], ignore_index=True)
        if not len(pdf):
            continue
        last = pdf["user_id"].iat[-1]
        done = pdf["user_id"].to_numpy() != last
        carry = pdf[~done]
        if done.any():
            yield pdf[done]
    if carry is not None and len(carry):
        yield carry


@dataclass(frozen=True)
class Block:
    """Columns of the similarity matrix: ``matrix[i, j]`` is the similarity of ``rows[i]`` and ``columns[j]`` (sorted ids)."""

    rows: np.ndarray
    columns: np.ndarray
    matrix: np.ndarray


def _places(ids: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``wanted`` stand in the sorted ``ids``, and which of them are there."""
    at = np.minimum(np.searchsorted(ids, wanted), len(ids) - 1)
    return at, ids[at] == wanted


def _sums(rows: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of the runs of ``rows`` that start at ``first``.

    Adds whole rows; ``np.add.reduceat`` would go down each column, which is many times slower.
    """
    sums = np.empty((len(first), rows.shape[1]))
    for at, (start, end) in enumerate(zip(first, [*first[1:], len(rows)])):
        np.add.reduce(rows[start:end], axis=0, out=sums[at])
    return sums


def _at_most_nth(score: np.ndarray, n: int) -> np.ndarray:
    """For each row a bound that at least ``n`` of its values reach (all, if fewer), close to the nth largest."""
    groups = 8 * n
    if score.shape[1] >= 2 * groups:  # the nth largest of the groups' maxima is reached by n values
        score = score[:, : score.shape[1] // groups * groups].reshape(len(score), -1, groups).max(axis=1)
    at = max(0, score.shape[1] - n)
    return np.partition(score, at, axis=1)[:, at]


def _products(pdf: pd.DataFrame, block: Block):
    """Users (in order), numerators, denominators and seen flags for the columns of ``block``."""
    users, first, user = np.unique(pdf["user_id"].to_numpy(), return_index=True, return_inverse=True)
    row, linked = _places(block.rows, pdf["movie_id"].to_numpy())
    rating = np.where(linked, pdf["rating"].to_numpy(), 0.0)
    similar = block.matrix[row]
    if not linked.all():
        similar[~linked] = 0
    den = _sums(similar, first)
    similar *= rating[:, None]
    num = _sums(similar, first)
    column, inside = _places(block.columns, pdf["movie_id"].to_numpy())
    seen = np.zeros(num.shape, dtype=bool)
    seen[user[inside], column[inside]] = True
    return users, num, den, seen


def _chunks(pdf: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Split a block of whole users, sorted by user, into runs of about ``CELL_RUN`` cells."""
    user = pdf["user_id"].to_numpy()
    starts = np.flatnonzero(np.concatenate([[True], user[1:] != user[:-1]]))
    start = 0
    for end in [*starts[1:], len(pdf)]:
        if end - start >= CELL_RUN or end == len(pdf):
            yield pdf[start:end]
            start = end


def _by_user(cells: DataFrame) -> DataFrame:
    n_parts = shuffle_partitions(cells.sparkSession)
    return (
        cells.select("user_id", "movie_id", F.col("rating").cast("double").alias("rating"))
        .repartition(n_parts, "user_id")
        .sortWithinPartitions("user_id")
    )


def _all_scores(chunk: pd.DataFrame, block: Block) -> pd.DataFrame:
    users, num, den, seen = _products(chunk, block)
    u, c = np.nonzero(den > 0)
    return pd.DataFrame({"user_id": users[u], "movie_id": block.columns[c], "predicted_score": num[u, c] / den[u, c], "seen": seen[u, c]})


def _top_scores(chunk: pd.DataFrame, block: Block, n: int, with_seen: bool) -> pd.DataFrame:
    """The ``n`` best columns of each user.

    All scores of a user who gave one rating only, to however many items, are that rating.  Their order is
    that of the ids, so the first columns settle it, unless too few of them are linked and unseen.
    """
    wide = len(block.columns) > LEADING
    user, rating = chunk["user_id"].to_numpy(), chunk["rating"].to_numpy()
    first = np.flatnonzero(np.concatenate([[True], user[1:] != user[:-1]]))
    level = np.minimum.reduceat(rating, first) == np.maximum.reduceat(rating, first)
    if not wide or not level.any():
        return _ranked(chunk, block, n, with_seen)
    sizes = np.diff(np.append(first, len(user)))
    leading = Block(block.rows, block.columns[:LEADING], block.matrix[:, :LEADING])
    found = _ranked(chunk[np.repeat(level, sizes)], leading, n, with_seen)
    settled = np.isin(user[first], found["user_id"].to_numpy()[found["rank"].to_numpy() == n])
    found = found[np.isin(found["user_id"].to_numpy(), user[first][settled])]
    if settled.all():
        return found
    return pd.concat([found, _ranked(chunk[np.repeat(~settled, sizes)], block, n, with_seen)], ignore_index=True)


def _ranked(chunk: pd.DataFrame, block: Block, n: int, with_seen: bool) -> pd.DataFrame:
    users, num, den, seen = _products(chunk, block)
    if not with_seen:
        den[seen] = 0
    score = np.full(den.shape, -np.inf)
    np.divide(num, den, out=score, where=den > 0)
    # Rounding decides only among scores this close; few are left to round.
    least = np.maximum(_at_most_nth(score, n) - 2e-9, np.finfo(float).min)
    rows, cols = np.nonzero(score >= least[:, None])
    key = -np.round(score[rows, cols], 9)
    order = np.lexsort((cols, key, rows))  # columns are in the order of their ids
    rows, cols = rows[order], cols[order]
    ranks = np.arange(len(rows)) - np.searchsorted(rows, rows) + 1
    rows, cols, ranks = (values[ranks <= n] for values in (rows, cols, ranks))
    return pd.DataFrame({"user_id": users[rows], "rank": ranks.astype(np.int32), "movie_id": block.columns[cols], "predicted_score": score[rows, cols], "seen": seen[rows, cols]})


def _with_streamed_blocks(cells: DataFrame, sims: DataFrame, n_blocks: int, score: Callable, schema: T.StructType) -> DataFrame:
    """``score(chunk, block)`` for all cells and each of ``n_blocks`` column blocks, which reach the tasks by shuffle."""
    groups = max(1, shuffle_partitions(cells.sparkSession) // n_blocks)
    deal = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    tasks = lambda first, step, n: F.explode(F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: first + i * step)).alias("task")
    lists = sims.groupBy("other_id", deal("movie_id", n_blocks).alias("block")).agg(
        F.collect_list("movie_id").alias("columns"), F.collect_list("similarity").alias("values")  # one block at most
    )
    matrix = lists.select(tasks(F.col("block"), n_blocks, groups), F.lit(None).cast("long").alias("user_id"), F.col("other_id").alias("movie_id"), F.lit(0.0).alias("rating"), "columns", "values")
    none = lambda kind: F.lit(None).cast(kind)
    rated = cells.select(
        tasks(deal("user_id", groups) * n_blocks, 1, n_blocks), "user_id", "movie_id", F.col("rating").cast("double").alias("rating"), none("array<long>").alias("columns"), none("array<double>").alias("values")
    )
    # Null users sort first, so a task has its block before its cells.
    dealt = matrix.union(rated).repartitionByRange(groups * n_blocks, "task").sortWithinPartitions("task", "user_id")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, parts, block, carry = None, [], None, None
        for batch in batches:
            for number, rows in batch.groupby("task"):
                if number != task:
                    if carry is not None:
                        yield from (score(chunk, block) for chunk in _chunks(carry))
                    task, parts, block, carry = number, [], None, None
                is_cell = rows["columns"].isna()
                if not is_cell.all():
                    parts.append(rows.loc[~is_cell, ["movie_id", "columns", "values"]])
                found = rows[is_cell]
                if found.empty or not parts and block is None:
                    continue
                if block is None:
                    block, parts = _dense_block(pd.concat(parts)), []
                found = found if carry is None else pd.concat([carry, found], ignore_index=True)
                last = found["user_id"].to_numpy() == found["user_id"].iat[-1]  # may go on in the next batch
                carry = found[last]
                if not last.all():
                    yield from (score(chunk, block) for chunk in _chunks(found[~last]))
        if carry is not None:
            yield from (score(chunk, block) for chunk in _chunks(carry))

    return dealt.mapInPandas(run, schema)


def _dense_block(lists: pd.DataFrame) -> Block:
    lists = lists.sort_values("movie_id")
    sizes = lists["columns"].map(len).to_numpy()
    found = np.concatenate(lists["columns"].to_list()).astype(np.int64)
    columns, at = np.unique(found, return_inverse=True)
    matrix = np.zeros((len(lists), len(columns)))
    matrix[np.repeat(np.arange(len(lists)), sizes), at] = np.concatenate(lists["values"].to_list())
    return Block(lists["movie_id"].to_numpy(np.int64), columns, matrix)


def column_blocks(n_items: int) -> int:
    """How many column blocks the similarity matrix of ``n_items`` items needs."""
    return max(1, -(-8 * n_items**2 // BLOCK_BYTES))


def _scored(cells: DataFrame, sims: DataFrame, n_items: int, key: str | None, score: Callable, schema: T.StructType) -> DataFrame:
    n_blocks = column_blocks(n_items)
    if n_blocks > 1:
        return _with_streamed_blocks(cells, sims, n_blocks, score, schema)
    bc = broadcast_similarity(cells.sparkSession, sims, n_items, key)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, matrix = bc.value
        for users in _user_blocks(batches):
            for chunk in _chunks(users):
                yield score(chunk, Block(ids, ids, matrix))

    return _by_user(cells).mapInPandas(run, schema)


def block_scores(cells: DataFrame, sims: DataFrame, n_items: int, key: str | None = None) -> DataFrame:
    """Every (user, item) with a positive denominator: score and whether the item is seen.

    ``key`` names the written model, so that its matrix is broadcast once.
    """
    return _scored(cells, sims, n_items, key, _all_scores, SCORES_SCHEMA)


def block_top(cells: DataFrame, sims: DataFrame, n_items: int, n: int, with_seen: bool = True, key: str | None = None) -> DataFrame:
    """Ranks 1..n of each user's items: score rounded to nine decimals descending, then lower id."""
    found = _scored(cells, sims, n_items, key, lambda chunk, block: _top_scores(chunk, block, n, with_seen), TOP_SCHEMA)
    if column_blocks(n_items) == 1:
        return found
    merged = top_n_per_group(found.drop("rank"), ["user_id"], [F.desc(score_key("predicted_score")), F.asc("movie_id")], n)
    return merged.select("user_id", F.col("rank").cast("int"), "movie_id", "predicted_score", "seen")


NEIGHBOURS_SCHEMA = T.StructType(
    [
        T.StructField("movie_id", T.LongType(), False),
        T.StructField("rank", T.IntegerType(), False),
        T.StructField("other_id", T.LongType(), False),
        T.StructField("similarity", T.DoubleType(), False),
    ]
)


def block_neighbours(seeds: DataFrame, bc, n: int) -> DataFrame:
    """The ``n`` nearest other items of each seed item, read off rows of the dense matrix.

    Order: similarity rounded to nine decimals descending, then lower id; items
    without a link have similarity 0, so short lists are padded with the
    lowest ids exactly as the sparse path pads them.  Seeds that are not items
    give no rows.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_, s_ = bc.value
        if not len(ids_):
            return
        for pdf in batches:
            seeds_ = pdf["movie_id"].to_numpy()
            pos = np.searchsorted(ids_, seeds_)
            ok = (pos < len(ids_)) & (ids_[np.minimum(pos, len(ids_) - 1)] == seeds_)
            seeds_, pos = seeds_[ok], pos[ok]
            if not len(seeds_):
                continue
            key = np.round(s_[pos], 9)
            key[np.arange(len(pos)), pos] = -np.inf
            k = min(n, len(ids_) - 1)
            # Stable sort on the negated key keeps the lower id first among equal keys.
            order = np.argsort(-key, axis=1, kind="stable")[:, :k]
            rows = np.repeat(np.arange(len(pos)), k)
            cols = order.ravel()
            yield pd.DataFrame(
                {
                    "movie_id": seeds_[rows],
                    "rank": np.tile(np.arange(1, k + 1, dtype=np.int32), len(pos)),
                    "other_id": ids_[cols],
                    "similarity": s_[pos[rows], cols],
                }
            )

    return seeds.select(F.col("movie_id").cast("bigint")).distinct().mapInPandas(run, NEIGHBOURS_SCHEMA)
