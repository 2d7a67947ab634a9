"""Hard negatives for contrastive training: similar vectors of another label.

For each anchor the nearest vectors of its own label are the positives.  A hard negative has
another label and an inner product within a window set by the positive's: close enough to teach
something, not so close that its label is likely wrong.

The vectors are dealt into groups of bounded size by a hash of their ids.  A task builds cover
trees over a group, then streams all anchors past them; the best of all groups are merged.  Tasks
hold the trees of one group and one batch of anchors, whatever the size of the table.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import kept
from marquee.llm.whole_vectors import whole_vectors
from marquee.operators.ranking import top_n_per_group
from marquee.workspace import shuffle_partitions

#: Vectors of one tree, and the most that a task holds in all its trees.
TREE, GROUP = 4096, 1 << 16
#: Anchors searched for at a time.
ANCHORS = 256


def _best_in_groups(points: DataFrame, n_points: int, anchors: DataFrame, same: bool, k: int, window: tuple[int, int] | None) -> DataFrame:
    """``(anchor_id, place, found_id, product)``: the ``k`` best of each group for each of an anchor's ``products``.

    ``window`` gives the bounds in hundredths of that product; None takes all.
    """
    groups = max(1, -(-n_points // GROUP), min(shuffle_partitions(points.sparkSession), -(-n_points // TREE)))
    point = points.select(F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int").alias("group"), F.lit(False).alias("is_anchor"), "*", F.array().cast("array<long>").alias("products"))
    anchor = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), F.lit(True).alias("is_anchor"), "vec_id", "label", "vector", "products")
    dealt = point.union(anchor).repartitionByRange(groups, "group").sortWithinPartitions("group", "is_anchor")

    def search(batches: Iterator) -> Iterator:
        import numpy as np
        import pandas as pd

        from marquee.llm.cover_tree import CoverTree, Windows

        group, waiting, trees = None, [], []

        def plant(least: int) -> None:
            """Turn the vectors that wait into trees, leaving fewer than ``least``."""
            while (n := sum(map(len, waiting))) >= max(1, least):
                rows = pd.concat(waiting)
                waiting[:] = [rows[TREE:]] if n > TREE else []
                rows = rows[:TREE]
                trees.append(CoverTree(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), np.stack(rows["vector"])))

        for batch in batches:
            for (number, is_anchor), rows in batch.groupby(["group", "is_anchor"]):
                if number != group:
                    group, waiting[:], trees[:] = number, [], []
                if not is_anchor:
                    waiting.append(rows)
                    plant(TREE)
                    continue
                plant(1)
                for start in range(0, len(rows), ANCHORS):
                    some = rows[start : start + ANCHORS]
                    sizes = some["products"].map(len).to_numpy()
                    query = np.repeat(np.arange(len(some)), sizes)
                    products = np.concatenate(some["products"].to_list()).astype(np.int64)
                    low, high = (np.full(len(query), -np.inf), np.full(len(query), np.inf)) if window is None else (-(-window[0] * products // 100), window[1] * products // 100)
                    ids = some["vec_id"].to_numpy()
                    windows = Windows(ids, some["label"].to_numpy(), np.stack(some["vector"]).astype(float), query, low, high, same, k)
                    for tree in trees:
                        tree.search(windows)
                    place = np.arange(len(query)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                    found, product, found_id = windows.found
                    yield pd.DataFrame({"anchor_id": ids[query[found]], "place": place[found], "found_id": found_id, "product": product.astype(np.int64)})

    return dealt.mapInPandas(search, "anchor_id long, place int, found_id long, product long")


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 10, window: tuple[int, int] = (30, 90), scale: int = 256
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for the rows that ``is_anchor`` picks.

    Scores are inner products of the vectors' whole parts at ``scale``; ties go to the smaller id.
    A negative's score lies between the two hundredths in ``window`` of the positive's.  Rows
    without a label or a sound vector (see :func:`whole_vectors`) take no part.  Other columns of
    ``vectors`` (``vec_id, label, embedding``) are left out.  Ids name one row each.
    """
    rows, n_rows, _ = whole_vectors(vectors, scale)
    rows = rows.where(F.col("label").isNotNull())
    anchors = rows.where(is_anchor)
    best = [F.desc("product"), F.asc("found_id")]
    every = anchors.withColumn("products", F.array(F.lit(0).cast("long")))
    positives = top_n_per_group(_best_in_groups(rows, n_rows, every, True, n_positives, None), ["anchor_id"], best, n_positives)
    positives = kept(positives.select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("found_id").alias("positive_id"), F.col("product").alias("positive_score")), "positives")

    in_order = F.sort_array(F.collect_list(F.struct("place", "positive_score")))["positive_score"]  # n_positives at most
    with_windows = anchors.join(positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(in_order.alias("products")), "vec_id")
    found = _best_in_groups(rows, n_rows, with_windows, False, n_negatives, window)
    negatives = top_n_per_group(found, ["anchor_id", "place"], best, n_negatives)
    return negatives.join(positives, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int"), F.col("found_id").alias("negative_id"), "positive_score", F.col("product").alias("negative_score")
    )
