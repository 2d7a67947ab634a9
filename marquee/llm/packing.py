"""Packing documents into training windows of several context sizes.

Every document's token ids (with an end id) go to the smallest context size that
holds them; longer documents first give away whole windows of the largest size.
Then each size is packed, the largest first: a window starts with one document of
its own size, and the gap behind it is filled from the shorter sizes, always with
the longest piece that still fits.  When nothing fits whole, one short document is
cut to close the gap, and its rest goes back to the size that now suits it.

All sizes are powers of two and every window but the last few of a block is filled
to the last token, so almost nothing is padded.  Windows of one size are dealt into
step groups that hold the same number of tokens.

Packing needs no shuffle: each task packs the documents it reads, a bounded block
at a time.  A block of millions of tokens leaves at most one window unfilled.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import read_table
from marquee.llm.word_ids import ID_BYTES, WordTokenizer, tokenizer_file

TIERS = (256, 512, 1024, 2048)
#: Tokens that a task holds before it packs them (16 MB of ids).
BLOCK_TOKENS = 4_000_000
#: Tokens of a step group: so many windows of one size together make a training step.
STEP_TOKENS = 16_384
#: Pieces that a task hands over at once, about; their ids are copied on the way.
PIECES_AT_ONCE = 1024
PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, `offset` long, "
    "context_size int, step_group long, ids binary"
)

# A piece is (length, document's position in the block, ids of the document before the piece).
Piece = tuple[int, int, int]


def pack_lengths(lengths: list[int], tiers: tuple[int, ...] = TIERS) -> list[tuple[int, list[Piece]]]:
    """Windows ``(context size, pieces)`` that hold every token of documents with these lengths once.

    All windows are full except the last, which may hold less than the smallest size.
    """
    largest = tiers[-1]
    windows: list[tuple[int, list[Piece]]] = []
    waiting: list[Piece] = []
    for doc, length in enumerate(lengths):
        whole = length - length % largest
        windows += [(largest, [(largest, doc, at)]) for at in range(0, whole, largest)]
        if length > whole:
            waiting.append((length - whole, doc, whole))
    waiting.sort()
    for size, shorter in zip(tiers[::-1], (*tiers[-2::-1], 0)):
        while waiting and waiting[-1][0] > shorter:
            pieces = [waiting.pop()]
            gap = size - pieces[0][0]
            while gap and waiting:
                at = bisect_right(waiting, (gap, len(lengths), 0))
                if at:
                    piece = waiting.pop(at - 1)
                else:  # nothing fits whole: cut the shortest
                    length, doc, start = waiting.pop(0)
                    piece = (gap, doc, start)
                    insort(waiting, (length - gap, doc, start + gap))
                pieces.append(piece)
                gap -= piece[0]
            windows.append((size, pieces))
    return windows


def _split_last(window: tuple[int, list[Piece]], tiers: tuple[int, ...]) -> list[tuple[int, list[Piece]]]:
    """Cut an unfilled window into full windows of smaller sizes and one short rest."""
    size, pieces = window
    total = sum(piece[0] for piece in pieces)
    if total == size:
        return [window]
    out = []
    for part in [t for t in tiers[::-1] if t < size] + [size]:
        if not pieces or (part < size and total < part):
            continue
        taken, gap = [], min(part, total)
        while gap:
            length, doc, start = pieces.pop(0)
            if length > gap:
                pieces.insert(0, (length - gap, doc, start + gap))
            taken.append((min(length, gap), doc, start))
            gap -= taken[-1][0]
        total -= min(part, total)
        out.append((part if part < size else tiers[0], taken))
    return out


def pack_documents(docs: DataFrame, tokenizer: WordTokenizer, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of all documents with the window (``sequence_id``, ``offset``) that each one fills.

    Null and empty texts are a single end id.  Repeated ids are packed as separate documents.
    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit integers.
    """

    def pack(batches: Iterator) -> Iterator:
        import pandas as pd
        from pyspark import TaskContext

        words = tokenizer.load()
        sequence = TaskContext.get().partitionId() << 40
        steps = {size: [sequence + (rank << 36), 0] for rank, size in enumerate(TIERS)}  # current group, its tokens

        def frame(rows: list[tuple]) -> pd.DataFrame:
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "context_size", "step_group", "ids"]
            return pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

        def flush(held: list[tuple[int, bytes]]) -> Iterator[pd.DataFrame]:
            nonlocal sequence
            windows = pack_lengths([len(ids) // ID_BYTES for _, ids in held])
            if windows:
                windows[-1:] = _split_last(windows[-1], TIERS)
            rows = []
            for size, pieces in windows:
                if steps[size][1] >= STEP_TOKENS:
                    steps[size] = [steps[size][0] + 1, 0]
                steps[size][1] += size
                offset = 0
                for length, doc, start in pieces:
                    doc_id, ids = held[doc]
                    part = ids[ID_BYTES * start : ID_BYTES * (start + length)]
                    rows.append((doc_id, start, length, zlib.crc32(part), len(ids) // ID_BYTES, sequence, offset, size, steps[size][0], part))
                    offset += length
                sequence += 1
                if len(rows) >= PIECES_AT_ONCE:
                    yield frame(rows)
                    rows = []
            if rows:
                yield frame(rows)

        held: list[tuple[int, bytes]] = []
        size = 0
        for batch in batches:
            for doc_id, text in zip(batch["_id"].astype("Int64"), batch["_text"]):
                held.append((doc_id, words.encode(text)))
                size += len(held[-1][1]) // ID_BYTES
                if size >= BLOCK_TOKENS:
                    yield from flush(held)
                    held, size = [], 0
        if held:
            yield from flush(held)

    return docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text")).mapInPandas(pack, PIECES)


def pack_corpus(spark, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every piece of ``documents`` in windows of at most 2048 tokens, without the ids themselves."""
    tokenizer = WordTokenizer.from_file(tokenizer_path or tokenizer_file("word_bpe_49k.json"))
    return pack_documents(read_table(spark, folder, "documents"), tokenizer).drop("ids")
