"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are fitted over all vectors.  In every part, the vectors of a batch are sorted along
a Hilbert curve and cut into flat blocks of neighbours.  A block keeps the box around its points and
their sum.  In each round the distances between boxes and entries rule out most entries for a whole
block.  If one entry is left, the block's sum goes to it at once; else a small kernel compares the
points with the entries left.  Components are whole numbers, so distances, sums and ties are exact.

Blocks are written once and read in every round.  Only codebooks and their sums reach the driver:
their size is fixed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import kept, read_table
from marquee.llm.whole_vectors import whole_vectors

PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Vectors of one row of blocks, and points of one block.
BATCH, BLOCK = 8192, 64


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """The place of each point (rows of whole numbers) on a Hilbert curve through their bounding box.

    Axes beyond the 63rd do not count.
    """
    points = points[:, :63]
    bits = min(10, 63 // points.shape[1])
    low = points.min(axis=0)
    span = int((points - low).max()) + 1
    x = list(((points - low).astype(np.int64) * (1 << bits) // span).T)
    for level in range(bits - 1, 0, -1):  # undo the turns of the curve, from the largest cube to the smallest
        bit, lower = 1 << level, (1 << level) - 1
        for i in range(len(x)):
            swapped = (x[0] ^ x[i]) & lower
            inverted = (x[i] & bit) != 0
            first = np.where(inverted, x[0] ^ lower, x[0] ^ swapped)
            if i:
                x[i] = np.where(inverted, x[i], x[i] ^ swapped)
            x[0] = first
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    flips = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    keys = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            keys = keys << 1 | ((axis ^ flips) >> level & 1)
    return keys


def _blocks(vectors: np.ndarray) -> dict[str, bytes]:
    """Order, points, boxes and sums of all parts of a batch, part by part."""
    parts = vectors.reshape(len(vectors), PARTS, -1)
    starts = np.arange(0, len(vectors), BLOCK)
    found = {"order": [], "points": [], "lows": [], "highs": [], "sums": []}
    for part in range(PARTS):
        order = np.argsort(hilbert_keys(parts[:, part]), kind="stable")
        points = parts[order, part]
        found["order"].append(order.astype(np.uint16))
        found["points"].append(points.astype(np.int32))
        found["lows"].append(np.minimum.reduceat(points, starts).astype(np.int32))
        found["highs"].append(np.maximum.reduceat(points, starts).astype(np.int32))
        found["sums"].append(np.add.reduceat(points.astype(np.int64), starts))
    return {name: np.stack(values).tobytes() for name, values in found.items()}


def block_table(vectors: DataFrame) -> DataFrame:
    """Rows of blocks, up to ``BATCH`` vectors each, with the ids and labels of the vectors."""

    def build(batches: Iterator) -> Iterator:
        import pandas as pd

        for batch in batches:
            for start in range(0, len(batch), BATCH):
                rows = batch[start : start + BATCH]
                labels = rows["label"].astype("Int64")
                named = {"ids": rows["vec_id"].to_numpy(np.int64).tobytes(), "labels": labels.fillna(0).to_numpy(np.int64).tobytes(), "labelled": labels.notna().to_numpy(bool).tobytes()}
                yield pd.DataFrame([named | _blocks(np.stack(rows["vector"]).astype(np.int64))])

    columns = ("ids", "labels", "labelled", "order", "points", "lows", "highs", "sums")
    return kept(vectors.mapInPandas(build, ", ".join(f"{name} binary" for name in columns)), "vector_blocks")


def _box_shortlists(lows, highs, entries):
    """Which entries (columns) may be nearest to some point of each block: none is surely nearer to all of it."""
    lows, highs = lows[:, None].astype(np.int64), highs[:, None].astype(np.int64)
    nearest = (np.maximum(0, np.maximum(lows - entries, entries - highs)) ** 2).sum(axis=2)
    farthest = (np.maximum(np.abs(entries - lows), np.abs(highs - entries)) ** 2).sum(axis=2)
    return nearest <= farthest.min(axis=1, keepdims=True)


def _nearest(points, entries):
    """Index of the nearest entry to each point (the first of equals), and the squared distance."""
    points, entries = points.astype(np.float64), entries.astype(np.float64)  # whole numbers stay exact
    distances = (entries**2).sum(axis=1) - 2 * (points @ entries.T)
    index = distances.argmin(axis=1)
    return index, distances[np.arange(len(points)), index] + (points**2).sum(axis=1)


def _parts(row, length: int):
    """``(order, points, lows, highs, sums)`` of each part of a row of blocks."""
    width, n = length // PARTS, len(row.order) // (2 * PARTS)
    order = np.frombuffer(row.order, np.uint16).reshape(PARTS, n)
    points = np.frombuffer(row.points, np.int32).reshape(PARTS, n, width)
    boxes = [np.frombuffer(values, kind).reshape(PARTS, -1, width) for values, kind in ((row.lows, np.int32), (row.highs, np.int32), (row.sums, np.int64))]
    return zip(order, points, *boxes)


def _entry_sums(blocks: DataFrame, codebooks: np.ndarray, length: int) -> dict[tuple[int, int], tuple]:
    """``(part, entry)`` to the number and the sums of the points that are nearest to that entry."""
    width = length // PARTS

    def add(batches: Iterator) -> Iterator:
        import pandas as pd

        counts = np.zeros(codebooks.shape[:2], np.int64)
        totals = np.zeros(codebooks.shape, np.int64)
        for batch in batches:
            for row in batch.itertuples():
                for part, (_, points, lows, highs, sums) in enumerate(_parts(row, length)):
                    possible = _box_shortlists(lows, highs, codebooks[part])
                    for block, shortlist in enumerate(possible):
                        entries, some = np.flatnonzero(shortlist), points[block * BLOCK : (block + 1) * BLOCK]
                        if len(entries) == 1:
                            counts[part, entries[0]] += len(some)
                            totals[part, entries[0]] += sums[block]
                            continue
                        chosen = entries[_nearest(some, codebooks[part, entries])[0]]
                        np.add.at(counts[part], chosen, 1)
                        np.add.at(totals[part], chosen, some)
        part, entry = np.nonzero(counts)
        if len(part):
            yield pd.DataFrame({"part": part, "entry": entry, "n": counts[part, entry], "sums": list(totals[part, entry])})

    found = blocks.select("order", "points", "lows", "highs", "sums").mapInPandas(add, "part int, entry int, n long, sums array<long>")
    added = found.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("sums")[i]) for i in range(width))).alias("sums"))
    return {(row.part, row.entry): (row.n, row.sums) for row in added.collect()}  # one row per codebook entry


def fit_codebooks(vectors: DataFrame, blocks: DataFrame, length: int, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component), from the vectors of the smallest ids and ``rounds`` of means.

    With fewer vectors than ``entries`` there are as many entries as vectors.  Means are rounded
    down; an entry that is nearest to nothing stays.
    """
    first = vectors.orderBy("vec_id", "vector").limit(entries).select("vector").collect()
    codebooks = np.array([row.vector for row in first], np.int64).reshape(len(first), PARTS, length // PARTS).swapaxes(0, 1).copy()
    for _ in range(rounds):
        for (part, entry), (n, sums) in _entry_sums(blocks, codebooks, length).items():
            codebooks[part, entry] = np.array(sums) // n
    return codebooks


def encode_blocks(blocks: DataFrame, codebooks: np.ndarray, length: int) -> DataFrame:
    """``(vec_id, label, code, error)``: two hex digits per part, and the squared distance to the entries."""

    def encode(batches: Iterator) -> Iterator:
        import pandas as pd

        for batch in batches:
            for row in batch.itertuples():
                ids = np.frombuffer(row.ids, np.int64)
                codes, errors = np.empty((len(ids), PARTS), np.uint8), np.zeros(len(ids), np.int64)
                for part, (order, points, lows, highs, _) in enumerate(_parts(row, length)):
                    for block, shortlist in enumerate(_box_shortlists(lows, highs, codebooks[part])):
                        at, entries = slice(block * BLOCK, (block + 1) * BLOCK), np.flatnonzero(shortlist)
                        index, distance = _nearest(points[at], codebooks[part, entries])
                        codes[order[at], part] = entries[index]
                        errors[order[at]] += distance.astype(np.int64)
                digits = codes.tobytes().hex()
                labels = pd.Series(np.frombuffer(row.labels, np.int64)).astype("Int64").where(np.frombuffer(row.labelled, bool))
                yield pd.DataFrame({"vec_id": ids, "label": labels, "code": [digits[i : i + 2 * PARTS] for i in range(0, len(digits), 2 * PARTS)], "error": errors})

    return blocks.mapInPandas(encode, "vec_id long, label long, code string, error long")


def compress_vectors(vectors: DataFrame, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = 256) -> tuple[DataFrame, np.ndarray]:
    """The coded vectors (see :func:`encode_blocks`) and the codebooks.

    Takes ``vec_id, label, embedding``; other columns are left out.  Rows without a sound vector
    (see :func:`whole_vectors`) have no code.  The length must be a multiple of 16.  At most 256 entries.
    """
    rows, _, length = whole_vectors(vectors, scale)
    if length % PARTS:
        raise ValueError(f"vectors of {length} components cannot be cut into {PARTS} equal parts")
    blocks = block_table(rows)
    codebooks = fit_codebooks(rows, blocks, length, entries, rounds)
    return encode_blocks(blocks, codebooks, length), codebooks


def vector_code_report(spark, folder: str) -> DataFrame:
    """Codes and errors of all ``embeddings``, the error of each label, and a digest of the codebooks."""
    coded, codebooks = compress_vectors(read_table(spark, folder, "embeddings"))
    coded = kept(coded, "vector_codes")
    of_label = coded.groupBy(F.col("label").alias("its_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    joined = coded.join(of_label, F.col("label").eqNullSafe(F.col("its_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
