"""Token ids of a corpus in binary record files, and shuffled or whole reads of them.

A record file holds one record per document, in ascending order of document id:

    u32 length of the payload | u32 masked CRC-32 of those four bytes
    payload                   | u32 masked CRC-32 of the payload

The payload is the document's token ids: two bytes each when every id of the
document fits, else four (the first payload byte says which).  All numbers are
little-endian.  Masking (rotate, then add a constant) keeps a checksum from
looking like data that itself holds checksums.

Beside each record file lies an offset index of fixed-size entries, so a reader
can fetch any record by position without touching the others.  The manifest, a
small table, names the files in order with their numbers of records and tokens.

Every attempt of a writing task uses a file name of its own, and only the attempt
that Spark accepts gets into the manifest.  A task that is lost or run twice
therefore leaves no half-written or repeated records in what readers see.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import kept, read_table
from marquee.llm.word_ids import WordTokenizer, tokenizer_file
from marquee.workspace import job_folder, shuffle_partitions

MANIFEST = "shard int, path string, n_records long, n_tokens long"
RECORDS = "doc_id long, start long, ids binary"
#: doc_id, whether it is set, byte position of the record, its whole length, ids before it in the file.
INDEX_ENTRY = "<q?QQQ"
ENTRY_BYTES = struct.calcsize(INDEX_ENTRY)
MASK_DELTA = 0xA282EAD8


def masked_crc(data: bytes) -> int:
    """CRC-32 rotated right by 15 bits, plus a constant."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + MASK_DELTA) & 0xFFFFFFFF


def frame(ids: bytes) -> bytes:
    """The record of a sequence given as little-endian unsigned 32-bit ids."""
    import numpy as np

    wide = np.frombuffer(ids, "<u4")
    payload = b"\x04" + ids if len(wide) and wide.max() > 0xFFFF else b"\x02" + wide.astype("<u2").tobytes()
    length = struct.pack("<I", len(payload))
    return b"".join((length, struct.pack("<I", masked_crc(length)), payload, struct.pack("<I", masked_crc(payload))))


def unframe(record: bytes) -> bytes:
    """The ids of a record, after checking both checksums."""
    import numpy as np

    length, payload = record[:4], record[8:-4]
    stated, length_crc, payload_crc = struct.unpack("<III", record[:8] + record[-4:])
    if stated != len(payload) or length_crc != masked_crc(length) or payload_crc != masked_crc(payload):
        raise ValueError("damaged record: a checksum or length does not match")
    return payload[1:] if payload[:1] == b"\x04" else np.frombuffer(payload, "<u2", offset=1).astype("<u4").tobytes()


def _open_store(uri: str):
    """File system and path of a location, local or remote; ``s3a://``, as Spark writes it, means ``s3://``."""
    from pyarrow import fs

    return fs.FileSystem.from_uri("s3" + uri[3:] if uri.startswith("s3a://") else uri)


def write_token_records(docs: DataFrame, tokenizer: WordTokenizer, folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write every document's token ids to record files in ``folder``; returns the manifest.

    Null texts give just the end id.  A null id sorts first; equal ids keep one record each.
    ``folder`` is a location that all executors can write, by any URI that pyarrow opens.
    """

    def write(batches: Iterator) -> Iterator:
        import pandas as pd
        from pyspark import TaskContext

        words, shard = tokenizer.load(), TaskContext.get().partitionId()
        store, root = _open_store(folder)
        store.create_dir(root, recursive=True)
        path = f"{root}/part-{shard:06d}-{uuid.uuid4().hex}"
        n_records = n_tokens = at = 0
        with store.open_output_stream(f"{path}.rec", buffer_size=1 << 20) as out, store.open_output_stream(f"{path}.idx", buffer_size=1 << 20) as index:
            for batch in batches:
                for unset, doc_id, text in zip(batch["_unset"], batch["_id"], batch["_text"]):
                    ids = words.encode(text)
                    record = frame(ids)
                    out.write(record)
                    index.write(struct.pack(INDEX_ENTRY, doc_id, not unset, at, len(record), n_tokens))
                    at, n_records, n_tokens = at + len(record), n_records + 1, n_tokens + len(ids) // 4
        if n_records:
            yield pd.DataFrame({"shard": [shard], "path": [path], "n_records": [n_records], "n_tokens": [n_tokens]})

    rows = docs.select(
        F.col(id_col).isNull().alias("_unset"), F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63))).alias("_id"), F.col(text_col).alias("_text")
    )
    ordered = rows.repartitionByRange(shuffle_partitions(docs.sparkSession), "_id").sortWithinPartitions("_id")
    return kept(ordered.mapInPandas(write, MANIFEST), "token_manifest")


def read_token_records(manifest: DataFrame, folder: str) -> DataFrame:
    """Read every record back: ``(doc_id, start, ids)``; ``start`` counts the ids of all earlier records.

    One task reads one file, front to back and a piece at a time.
    """
    files = sorted(manifest.collect(), key=lambda row: row.shard)  # one small row per file
    before, listed = 0, []
    for row in files:
        listed.append((row.path, before))
        before += row.n_tokens

    def read(batches: Iterator) -> Iterator:
        import pandas as pd

        store, _ = _open_store(folder)
        for path, base in (pair for batch in batches for pair in zip(batch["path"], batch["base"])):
            with store.open_input_stream(f"{path}.idx") as index, store.open_input_stream(f"{path}.rec", buffer_size=1 << 20) as records:
                while entries := index.read(ENTRY_BYTES * 500):
                    rows = [(i if known else None, base + start, unframe(records.read(size))) for i, known, _, size, start in struct.iter_unpack(INDEX_ENTRY, entries)]
                    ids, starts, tokens = zip(*rows)
                    yield pd.DataFrame({"doc_id": pd.array(ids, "Int64"), "start": starts, "ids": tokens})

    spark = manifest.sparkSession
    table = spark.createDataFrame(listed, "path string, base long").repartition(max(1, len(listed)))
    return table.mapInPandas(read, RECORDS)


def read_record(folder: str, path: str, position: int) -> tuple[int | None, bytes]:
    """Document id and token ids of the record at ``position`` of one file: a single shuffled read."""
    store, _ = _open_store(folder)
    with store.open_input_file(f"{path}.idx") as index, store.open_input_file(f"{path}.rec") as records:
        doc_id, known, at, size, _ = struct.unpack(INDEX_ENTRY, index.read_at(ENTRY_BYTES, ENTRY_BYTES * position))
        return doc_id if known else None, unframe(records.read_at(size, at))


def token_record_report(spark, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the token ids of ``documents`` to record files, read them back and list each document's place.

    ``ids_crc32`` is the checksum of the ids as little-endian unsigned 32-bit integers.
    """
    tokenizer = WordTokenizer.from_file(tokenizer_path or tokenizer_file("word_bpe_49k.json"))
    out = job_folder(spark, "token_records")
    manifest = write_token_records(read_table(spark, folder, "documents"), tokenizer, out)
    records = read_token_records(manifest, out)
    return records.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
