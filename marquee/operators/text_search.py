"""Many literal substring searches over many texts in one pass.

The searches are dealt into chunks of bounded size and the texts into slices.  A task holds one
automaton, built from a chunk of searches, and streams a slice of the texts through it.  The
automaton finds all searches that a text contains while reading the text once, however many
searches there are.  Nothing is broadcast, and no task holds more than one chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.workspace import shuffle_partitions

#: The most characters of searches in one automaton (on average; chunks are dealt by hash).
CHUNK_CHARACTERS = 4_000_000


def lowest_ids_containing(texts: DataFrame, searches: DataFrame) -> DataFrame:
    """``(query, id)``: for each distinct non-empty ``searches.query`` the lowest ``texts.id`` whose ``text`` contains it.

    Matching is literal, over code points.  Searches found nowhere have no row; null texts contain nothing.
    """
    wanted = searches.where(F.length("query") > 0).select("query").distinct()
    characters = wanted.agg(F.coalesce(F.sum(F.length("query")), F.lit(0))).first()[0]
    if not characters:
        return wanted.select("query", F.lit(None).cast("long").alias("id"))
    chunks = -(-characters // CHUNK_CHARACTERS)
    slices = max(1, shuffle_partitions(texts.sparkSession) // chunks)
    deal = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    tasks = lambda first, step, n: F.explode(F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: first + i * step)).alias("task")

    query_rows = wanted.select(tasks(deal("query", chunks) * slices, 1, slices), F.lit(None).cast("long").alias("id"), F.col("query").alias("text"))
    text_rows = texts.where(F.col("text").isNotNull()).select(tasks(deal("id", slices), slices, chunks), "id", "text")
    # Null ids sort first, so a task sees its searches before its texts.
    dealt = query_rows.union(text_rows).repartitionByRange(chunks * slices, "task").sortWithinPartitions("task", "id")

    def search(batches: Iterator) -> Iterator:
        import pandas as pd
        from ahocorasick import TRIE, Automaton

        task, automaton, found = None, Automaton(), {}
        result = lambda: pd.DataFrame({"query": list(found), "id": list(found.values())})
        for batch in batches:
            known = batch["id"].notna()
            for number, is_text, identifier, text in zip(batch["task"], known, batch["id"].where(known, 0).astype("int64"), batch["text"]):
                if number != task:
                    if found:
                        yield result()
                    task, automaton, found = number, Automaton(), {}
                if not is_text:
                    automaton.add_word(text, text)
                    continue
                if not len(automaton):
                    continue
                if automaton.kind == TRIE:  # all searches are in
                    automaton.make_automaton()
                for _, query in automaton.iter(text):
                    found.setdefault(query, identifier)  # texts come in order of their ids
        if found:
            yield result()

    hits = dealt.mapInPandas(search, "query string, id long")
    return hits.groupBy("query").agg(F.min("id").alias("id"))
