"""Document fingerprints from content-defined chunks.

A rolling gear hash over the last sixteen bytes decides where a text is cut, so an
insertion or deletion moves only the chunks around it.  Cutting is normalised: below
the usual chunk size a rarer hash value is asked for, above it a more common one,
which keeps most chunks near that size.  The fingerprint is the set of chunk digests
with their lengths.  Likeness of two fingerprints is containment: the bytes in shared
chunks over the bytes in the chunks of the smaller set.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import read_table
from marquee.workspace import shuffle_partitions

MIN_CHUNK, USUAL_CHUNK, MAX_CHUNK = 12, 36, 255
#: A cut needs a 16-bit gear hash below these: one byte in 64 before the usual size, one in 16 after it.
RARE_CUT, COMMON_CUT = 1 << 10, 1 << 12
#: Hex digits of one chunk in a fingerprint: a 40-bit digest and an 8-bit length.
CHUNK_DIGITS = 12


def gear_table():
    """The 16-bit number of each byte value, drawn from a digest of it."""
    import numpy as np

    return np.array([int.from_bytes(hashlib.md5(bytes([b])).digest()[:2], "little") for b in range(256)], np.uint16)


def gear_hashes(data: bytes, gear):
    """``sum(gear[byte j back] << j)`` over the last 16 bytes at every position, by doubling the span."""
    import numpy as np

    hashes = gear[np.frombuffer(data, np.uint8)]
    for span in (1, 2, 4, 8):
        earlier = hashes[:-span] << np.uint16(span)
        hashes[span:] += earlier
    return hashes


def chunk_ends(data: bytes, gear) -> list[int]:
    """Where each chunk of ``data`` ends."""
    import numpy as np

    hashes = gear_hashes(data, gear)
    cuts = np.flatnonzero(hashes < COMMON_CUT)
    rare = (hashes[cuts] < RARE_CUT).tolist()
    ends: list[int] = []
    start = 0
    for cut, is_rare in zip((cuts + 1).tolist(), rare):
        size = cut - start
        while size > MAX_CHUNK:
            start += MAX_CHUNK
            size -= MAX_CHUNK
            ends.append(start)
        if size >= USUAL_CHUNK or (is_rare and size >= MIN_CHUNK):
            ends.append(cut)
            start = cut
    while start < len(data):
        start = min(start + MAX_CHUNK, len(data))
        ends.append(start)
    return ends


def chunk_set(text: str | None, gear):
    """Sorted distinct chunks as numbers: digest above, length in the lowest eight bits."""
    import numpy as np
    from xxhash import xxh3_64_intdigest

    data = (text or "").encode("utf-8")
    if not data:
        return np.empty(0, np.uint64)
    ends = chunk_ends(data, gear)
    starts = [0, *ends[:-1]]
    digests = np.array([xxh3_64_intdigest(data[a:b]) for a, b in zip(starts, ends)], np.uint64)
    lengths = np.array(ends, np.uint64) - np.array(starts, np.uint64)
    return np.unique((digests >> np.uint64(24)) << np.uint64(8) | lengths)


def likeness(a, b) -> float:
    """Containment of the smaller chunk set in the other, by bytes; two empty sets are alike."""
    import numpy as np

    weight = lambda chunks: int((chunks & np.uint64(255)).sum())
    smaller = min(weight(a), weight(b))
    if not smaller:
        return float(len(a) == len(b))
    return weight(np.intersect1d(a, b, assume_unique=True)) / smaller


def as_text(chunks) -> str:
    """A chunk set as hex digits, ``CHUNK_DIGITS`` for each chunk."""
    return chunks.astype(">u8").view("u1").reshape(-1, 8)[:, 2:].tobytes().hex()


def fingerprint(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, fingerprint)`` of every row; null and empty texts have an empty fingerprint."""

    def compute(batches: Iterator) -> Iterator:
        import pandas as pd

        gear = gear_table()
        for batch in batches:
            prints = [as_text(chunk_set(text, gear)) for text in batch["_text"]]
            yield pd.DataFrame({"doc_id": batch["_id"].astype("Int64"), "fingerprint": prints})

    keyed = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"))
    return keyed.mapInPandas(compute, "doc_id long, fingerprint string")


def with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows dealt into ranges of ids and sorted, each range closed by a copy of the row that follows it.

    Columns: ``range, follows, unset, id, text``.  Range borders are ids that occur, so the
    row with a border's id is both the first of its range and the follower of the range
    before.  The smallest id follows the last range.  Null ids sort first.
    """
    partitions = shuffle_partitions(docs.sparkSession)
    rows = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63))).alias("id"), F.col(id_col).isNull().alias("unset"), F.col(text_col).alias("text")
    )
    shares = [i / (3 * partitions) for i in range(3 * partitions)]
    found = rows.agg(F.min("id"), F.percentile_approx("id", shares, 100 * partitions)).first()
    borders = sorted({found[0], *(found[1] or [])} - {None})
    listed = F.lit(borders).cast("array<bigint>")
    at = F.size(F.filter(listed, lambda border: border <= F.col("id"))) - 1
    copies = F.when(
        F.array_contains(listed, F.col("id")),
        F.array(F.struct(at.alias("range"), F.lit(False).alias("follows")), F.struct(F.pmod(at - 1, F.lit(max(1, len(borders)))).alias("range"), F.lit(True).alias("follows"))),
    ).otherwise(F.array(F.struct(at.alias("range"), F.lit(False).alias("follows"))))
    dealt = rows.select(F.inline(copies), "unset", "id", "text")
    return dealt.repartition(partitions, "range").sortWithinPartitions("range", "follows", "id", "text")


def edit_likeness(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited form of it, and how alike they are.

    The edited form ends with the beginning of the next document instead of its own last
    quarter.  A null text counts as empty; documents with equal ids are ordered by text.
    """

    def compare(batches: Iterator) -> Iterator:
        import pandas as pd

        gear = gear_table()
        names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        last = None  # the row that still waits for its next one: range, id, text, chunks
        closed = -1  # the range whose follower has been seen
        for batch in batches:
            out = []
            for part, follows, unset, doc_id, text in zip(*(batch[c] for c in ("range", "follows", "unset", "id", "text"))):
                if follows and part == closed:
                    continue
                text = text or ""
                chunks = chunk_set(text, gear)
                if last and last[0] == part:
                    _, own_id, own, own_chunks = last
                    quarter = len(own) // 4
                    edited = own[: len(own) - quarter] + text[:quarter]
                    edited_chunks = chunk_set(edited, gear)
                    digest = hashlib.sha256(edited.encode("utf-8")).hexdigest()
                    near = likeness(own_chunks, edited_chunks), likeness(own_chunks, chunks)
                    out.append((own_id, len(own), digest, as_text(own_chunks), as_text(edited_chunks), *near))
                if follows:
                    closed, last = part, None
                else:
                    last = (part, None if unset else doc_id, text, chunks)
            yield pd.DataFrame(out, columns=names).astype({"doc_id": "Int64"})

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_next(docs, id_col, text_col).mapInPandas(compare, schema)


def fingerprint_report(spark, folder: str) -> DataFrame:
    """Fingerprints of all ``documents``, compared with edited texts and with the next document."""
    return edit_likeness(read_table(spark, folder, "documents"))
