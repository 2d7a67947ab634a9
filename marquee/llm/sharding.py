"""Dealing documents into shards on a consistent-hash ring with bounded loads.

Every shard stands at many points of a ring, and a document belongs to the first
shard at or after its own hash.  A shard takes no more than its share of the rows;
what is beyond that continues clockwise to the next shard with room.  All shards thus
end with counts at most one apart, while most documents stay where the ring puts them
when the number of shards changes.

The ring is cut into a fixed number of cells.  Only the rows per cell are counted
centrally; the walk around the ring turns them into ranges of ranks within each cell,
a small table that every task joins in place.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.storage import read_table

CELLS = 4096
POINTS_PER_SHARD = 64
RANGE = "array<struct<cell:int,from_rank:bigint,to_rank:bigint,shard:int,first_slot:bigint>>"


def ring_points(shards: int) -> list[tuple[int, int]]:
    """``(cell, shard)`` of every virtual node, in ring order."""
    return sorted((zlib.crc32(f"{shard}/{point}".encode()) % CELLS, shard) for shard in range(shards) for point in range(POINTS_PER_SHARD))


def walk_ring(rows_in_cell: dict[int, int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Ranges ``(cell, from_rank, to_rank, shard, first_slot)`` that give every shard its share."""
    total = sum(rows_in_cell.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    taken = [0] * shards
    points = [p for p in ring_points(shards) if room[p[1]]]
    ranges = []
    for cell, count in sorted(rows_in_cell.items()):
        rank = 0
        while rank < count:
            shard = points[bisect_left(points, (cell, -1)) % len(points)][1]
            part = min(count - rank, room[shard] - taken[shard])
            ranges.append((cell, rank, rank + part, shard, taken[shard]))
            rank += part
            taken[shard] += part
            if taken[shard] == room[shard]:
                points = [p for p in points if p[1] != shard]
    return ranges


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)``; slots count from 0 in each shard without gaps.

    ``size`` is the text's UTF-8 bytes (null: none) plus 16 for the record around it.
    Rows with equal ids are placed one by one, as any others.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(F.col(id_col)), F.lit(CELLS)).cast("int").alias("cell"),
    )
    counts = {row["cell"]: row["count"] for row in rows.groupBy("cell").count().collect()}  # at most CELLS rows
    fields = ("cell", "from_rank", "to_rank", "shard", "first_slot")
    ranges = json.dumps([dict(zip(fields, found)) for found in walk_ring(counts, shards)])
    table = docs.sparkSession.range(1).select(F.inline(F.from_json(F.lit(ranges), RANGE)))  # at most CELLS + shards rows
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("doc_id", "text_crc32", "size")) - 1
    ranked = rows.withColumn("rank", rank.cast("long")).alias("r")
    inside = (F.col("r.cell") == F.col("t.cell")) & (F.col("rank") >= F.col("from_rank")) & (F.col("rank") < F.col("to_rank"))
    slot = (F.col("first_slot") + F.col("rank") - F.col("from_rank")).alias("slot")
    return ranked.join(F.broadcast(table.alias("t")), inside).select("doc_id", "size", "text_crc32", "shard", slot)


def shard_corpus(spark, folder: str, shards: int = 40) -> DataFrame:
    """All ``documents`` in ``shards`` shards under the law ``rows``: counts at most one apart."""
    placed = assign_shards(read_table(spark, folder, "documents"), shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
