"""Removing passages that an earlier document already holds.

A window is a run of 50 words.  Every window is stood for by its anchor, the run of 25
words in it with the smallest hash, so equal windows have equal anchors while a text has
few different ones.  Three steps find repeats among all documents:

1. Anchors are counted; those in two documents or more go into a Bloom filter of bounded
   size, which every task gets.
2. Documents are read again.  Windows with an anchor in the filter are the only ones that
   can repeat; for each the smallest document id is found.  A false hit of the filter costs
   a row and changes nothing.
3. Windows that start in a smaller document are joined to maximal spans and cut out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm import bloom
from marquee.llm.storage import kept, read_table
from marquee.llm.word_hashes import run_hashes, sliding_minimum, split_words, word_hashes

WINDOW, ANCHOR = 50, 25
WORD = re.compile(rb"[^ \t-\r]+")


def _window_anchors(text: str | None):
    """Hash of every window of a text, and of its anchor."""
    import numpy as np

    hashes = word_hashes(text)
    if len(hashes) < WINDOW:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    return run_hashes(hashes, WINDOW), sliding_minimum(run_hashes(hashes, ANCHOR), WINDOW - ANCHOR + 1)


def _rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id`` (null: below all others), ``row`` naming id and text, and ``text``."""
    order = F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63)))
    return docs.select(order.alias("id"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("row"), F.col(text_col).alias("text"))


def shared_anchor_filter(rows: DataFrame) -> bytes:
    """Bloom filter of the anchors that stand in rows with different ids."""

    def anchors(batches: Iterator) -> Iterator:
        import numpy as np
        import pandas as pd

        for batch in batches:
            found = [np.unique(_window_anchors(text)[1]) for text in batch["text"]]
            ids = np.repeat(batch["id"].to_numpy(np.int64), [len(a) for a in found])
            yield pd.DataFrame({"anchor": np.concatenate([*found, np.empty(0, np.uint64)]).view(np.int64), "id": ids})

    seen = rows.select("id", "text").mapInPandas(anchors, "anchor long, id long")
    shared = seen.groupBy("anchor").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").select("anchor")
    return bloom.build(kept(shared, "shared_anchors"))


def repeated_windows(rows: DataFrame) -> DataFrame:
    """``(row, starts)``: word positions of the windows that also start in a row with a smaller id."""
    shared = rows.sparkSession.sparkContext.broadcast(shared_anchor_filter(rows))

    def candidates(batches: Iterator) -> Iterator:
        import numpy as np
        import pandas as pd

        for batch in batches:
            found = [_window_anchors(text) for text in batch["text"]]
            lengths = [len(windows) for windows, _ in found]
            windows, anchors = (np.concatenate([*(pair[i] for pair in found), np.empty(0, np.uint64)]) for i in (0, 1))
            possible = bloom.may_hold(shared.value, anchors)
            starts = np.arange(len(windows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            repeat = lambda name: np.repeat(batch[name].to_numpy(np.int64), lengths)[possible]
            yield pd.DataFrame(
                {"window": windows[possible].view(np.int64), "anchor": anchors[possible].view(np.int64), "id": repeat("id"), "row": repeat("row"), "start": starts[possible]}
            )

    schema = "window long, anchor long, id long, row long, start int"
    found = kept(rows.mapInPandas(candidates, schema), "repeat_candidates")
    owners = found.groupBy("window", "anchor").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    # Written first: a join of two plain shuffles lets Spark split the rows of a very common window.
    owners = kept(owners.select("window", "anchor", "first"), "repeat_owners")
    later = found.join(owners, ["window", "anchor"]).where("id > first")
    return later.groupBy("row").agg(F.collect_set("start").alias("starts"))


def _cut(texts: Iterator) -> Iterator:
    """Cut the windows that start at the given words out of each text."""
    import numpy as np
    import pandas as pd

    for text_column, starts_column in texts:
        out = []
        for text, starts in zip(text_column, starts_column):
            words = split_words(text)
            spans: list[list[int]] = []
            if starts is not None and len(starts):
                starts = np.sort(np.asarray(starts, np.int64))
                gaps = np.flatnonzero(np.diff(starts) > WINDOW)
                firsts, lasts = starts[[0, *(gaps + 1)]], starts[[*gaps, -1]]
                spans = [[int(first), int(last) + WINDOW] for first, last in zip(firsts, lasts)]
            left, at = [], 0
            for start, end in spans:
                left += words[at:start]
                at = end
            out.append((len(words), spans, b" ".join(left + words[at:]).decode("utf-8")))
        yield pd.DataFrame(out, columns=["n_words", "spans", "kept_text"])


def _with_starts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc``, a struct of all columns so that no names clash, and the ``starts`` of its repeated windows."""
    repeated = repeated_windows(_rows(docs, id_col, text_col))
    packed = docs.select(F.struct("*").alias("doc"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("row"))
    return packed.join(repeated, "row", "left")


def with_cut(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``cut``, in place of any other of that name: ``n_words``, removed ``spans`` and ``kept_text``.

    ``spans`` are maximal and given as ``[first word, end)``.  ``kept_text`` is the rest, words
    joined by one space.  Null texts have no words.  Rows with equal ids never take from each
    other, and a null id comes before all others.
    """
    cut = F.pandas_udf(_cut, "n_words long, spans array<array<long>>, kept_text string", F.PandasUDFType.SCALAR_ITER)
    others = [F.col("doc")[name].alias(name) for name in docs.columns if name != "cut"]
    return _with_starts(docs, id_col, text_col).select(*others, cut(F.col("doc")[text_col], F.col("starts")).alias("cut"))


def _cut_out(texts: Iterator) -> Iterator:
    """Texts without their repeated windows, from the first word of each stretch up to the next word that stays."""
    import numpy as np
    import pandas as pd

    for text_column, starts_column in texts:
        out = []
        for text, starts in zip(text_column, starts_column):
            if starts is None or not len(starts):
                out.append(text)
                continue
            data = text.encode("utf-8")
            edges = np.array([found.start() for found in WORD.finditer(data)] + [len(data)])
            gone = np.zeros(len(edges) + 1, np.int64)
            np.add.at(gone, starts, 1)
            np.add.at(gone, np.asarray(starts) + WINDOW, -1)
            stays = np.cumsum(gone)[: len(edges) - 1] == 0
            out.append((data[: edges[0]] + b"".join(data[edges[i] : edges[i + 1]] for i in np.flatnonzero(stays))).decode("utf-8"))
        yield pd.Series(out, dtype=object)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the repeated passages cut out of their texts; all else stays, line breaks included."""
    cut_out = F.pandas_udf(_cut_out, "string", F.PandasUDFType.SCALAR_ITER)
    text = cut_out(F.col("doc")[text_col], F.col("starts")).alias(text_col)
    return _with_starts(docs, id_col, text_col).select(*(text if name == text_col else F.col("doc")[name].alias(name) for name in docs.columns))


def repeated_passage_report(spark, folder: str) -> DataFrame:
    """Words removed from every one of ``documents``, and a digest of what is left."""
    cut = with_cut(read_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "cut.*")
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span[1] - span[0])
    digest = F.sha2(F.col("kept_text").cast("binary"), 256)
    return cut.select("doc_id", "n_words", removed.alias("n_removed"), digest.alias("kept_sha256"), "spans")
