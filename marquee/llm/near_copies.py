"""Documents linked by the Jaccard similarity of their word n-gram sets.

Documents with equal sets are one class, and only classes are compared.  Two similar sets
must share some of their rarest n-grams, so each class files only a prefix of its n-grams,
rarest first.  A prefix lengthened by k n-grams must share k + 1 of them with any similar
prefix.  Each class picks its own k by the estimated cost of the candidates it would get;
how common an n-gram is comes from a sketch of counts over all documents.

Large groups of near copies would give a quadratic number of pairs.  So each n-gram's classes
are first compared with one pivot, and what is linked joins one group.  Only classes outside
the pivot's group are then compared with all others under that n-gram.  Where these are many,
parity bits tell most of them apart before a pair is formed.  No link between different groups is
lost, and pairs inside a group are never listed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm import bloom
from marquee.llm.storage import kept, read_table
from marquee.llm.word_hashes import run_hashes, word_hashes
from marquee.operators.components import connected_components

#: Slots of the count sketch, in blocks that are summed apart.  Its size is fixed: 16 MB.
SLOTS, BLOCK = 1 << 24, 1 << 18
#: The most n-grams that two prefixes may have to share.
MOST_SHARED = 6
#: Parity bits of a set, in 64-bit words.  More bits tell sets apart that are just too different.
PARITY_WORDS = 8
#: Under an n-gram with so many classes outside its pivot's group, pairs are told apart before they are formed.
CROWDED = 16


@dataclass(frozen=True)
class Similarity:
    """Sets of ``words``-grams are linked from ``percent`` of shared n-grams in their union."""

    words: int = 3
    percent: int = 90

    def enough(self, shared: Column, a: Column, b: Column) -> Column:
        """Whether sets of sizes ``a`` and ``b`` with ``shared`` common n-grams are linked."""
        return 100 * shared >= self.percent * (a + b - shared)

    def told_apart(self, a: Column, b: Column, sizes: Column) -> Column:
        """Whether parity bits ``a`` and ``b`` of sets with ``sizes`` n-grams together show that they are not linked.

        Twice the shared n-grams is at most ``sizes`` less the differing bits, twice the union at least both added.
        """
        differing = sum((F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(PARITY_WORDS)), F.lit(0))
        return (100 + self.percent) * differing > (100 - self.percent) * sizes


def ngram_set(text: str | None, words: int):
    """Sorted distinct hashes of the text's n-grams in lower case (A-Z only).

    A text with fewer words is one n-gram; one without words has none.
    """
    import numpy as np

    found = word_hashes(text, lower=True)
    return np.unique(run_hashes(found, min(words, len(found)))) if len(found) else found


def class_number(grams) -> int:
    """Names a set of n-grams by a signed 64-bit hash."""
    from xxhash import xxh3_64_intdigest

    return int.from_bytes(xxh3_64_intdigest(grams.tobytes(), seed=len(grams)).to_bytes(8, "little"), "little", signed=True)


def parity_bits(grams) -> bytes:
    """``64 * PARITY_WORDS`` bits; each n-gram flips one.

    Where two sets' bits differ, some n-gram is in one of them only, so the number of
    differing bits never exceeds the number of n-grams that the sets do not share.
    """
    import numpy as np

    bits = 64 * PARITY_WORDS
    return np.packbits(np.bincount((grams % np.uint64(bits)).astype(np.int64), minlength=bits) & 1).tobytes()


def row_hash(id_col: str, text_col: str) -> Column:
    return F.xxhash64(F.col(id_col), F.col(text_col)).alias("row")


def _slots(grams):
    import numpy as np

    return (grams >> np.uint64(40)).astype(np.int64)


def profile(docs: DataFrame, rule: Similarity, id_col: str, text_col: str) -> DataFrame:
    """One row per document: ``id, row, n_ngrams, class, parity``; and blocks of n-gram counts from each task.

    ``row`` names a document by a hash of its id and text.
    """

    def read(batches: Iterator) -> Iterator:
        import numpy as np
        import pandas as pd

        counts = np.zeros(SLOTS, np.uint32)
        for batch in batches:
            if batch.empty:
                continue
            sets = [ngram_set(text, rule.words) for text in batch["text"]]
            for grams in sets:
                np.add.at(counts, _slots(grams), np.uint32(1))
            numbers = pd.array([class_number(grams) if len(grams) else None for grams in sets], "Int64")
            yield pd.DataFrame({"id": batch["id"].astype("Int64"), "row": batch["row"], "n_ngrams": [len(grams) for grams in sets], "class": numbers, "parity": [np.frombuffer(parity_bits(grams), ">i8") for grams in sets], "block": None, "counts": None}).astype({"block": "Int32"})
        for block in range(SLOTS // BLOCK):
            part = counts[block * BLOCK : (block + 1) * BLOCK]
            if part.any():
                packed = zlib.compress(np.minimum(part, 0xFFFF).astype("<u2").tobytes(), 1)
                yield pd.DataFrame({name: pd.array([None], "Int64") for name in ("id", "row", "n_ngrams", "class")} | {"parity": [None], "block": [block], "counts": [packed]})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), row_hash(id_col, text_col), F.col(text_col).alias("text"))
    return kept(rows.mapInPandas(read, "id long, row long, n_ngrams long, class long, parity array<long>, block int, counts binary"), "ngram_profile")


def commonness(profiled: DataFrame) -> bytes:
    """For each slot the binary logarithm of its count above the mean of all slots: one byte each."""

    def add(key, rows):
        import numpy as np
        import pandas as pd

        total = np.zeros(BLOCK, np.int64)
        for packed in rows["counts"]:
            total += np.frombuffer(zlib.decompress(packed), "<u2")
        excess = np.maximum(total - total.mean(), 0) + 1
        return pd.DataFrame({"block": [key[0]], "levels": [np.log2(excess).astype(np.uint8).tobytes()]})

    blocks = profiled.where(F.col("block").isNotNull()).select("block", "counts").groupBy("block").applyInPandas(add, "block int, levels binary")
    levels = bytearray(SLOTS)
    for row in blocks.collect():  # SLOTS bytes in all
        levels[row.block * BLOCK : (row.block + 1) * BLOCK] = row.levels
    return bytes(levels)


def prefix_length(levels, size: int, total: int, percent: int) -> tuple[int, int]:
    """How many n-grams to file, and how many of them a similar prefix must share.

    ``levels`` are those of the set's n-grams, rarest first.  Sharing k is asked for at the cost
    of k - 1 more n-grams; it leaves about ``listed ** k / (total ** (k - 1) * k!)`` chance
    candidates, each as dear as the set is large.
    """
    least_shared = -(-percent * size // 100)
    best, choice, factorial = None, (size, 1), 1
    for shared in range(1, min(MOST_SHARED, least_shared) + 1):
        factorial *= shared
        length = size - least_shared + shared
        listed = float((2.0 ** levels[:length]).sum())
        cost = listed + size * listed * (listed / total) ** (shared - 1) / factorial
        if best is None or cost < best:
            best, choice = cost, (length, shared)
    return choice


def shared_prefixes(docs: DataFrame, levels: bytes, total: int, rule: Similarity, text_col: str) -> DataFrame:
    """Filed n-grams that two or more classes have, each row with the n-gram's pivot.

    The pivot is the class in which the n-gram comes first: of near copies, the one with the
    fewest n-grams of its own.
    """
    shared_levels = docs.sparkSession.sparkContext.broadcast(levels)

    def file(batches: Iterator) -> Iterator:
        import numpy as np
        import pandas as pd

        level_of = np.frombuffer(shared_levels.value, np.uint8)
        seen: set[int] = set()  # equal sets are filed once per task
        for batch in batches:
            keys_of, rows = [np.empty(0, np.uint64)], []
            for text in batch["text"]:
                grams = ngram_set(text, rule.words)
                number = class_number(grams) if len(grams) else None
                if number is None or number in seen:
                    continue
                seen.add(number)
                keys = np.sort(level_of[_slots(grams)].astype(np.uint64) << np.uint64(58) | grams >> np.uint64(6))
                length, shared = prefix_length((keys >> np.uint64(58)).astype(np.float64), len(keys), total, rule.percent)
                keys_of.append(keys[:length])
                rows.append((number, len(keys), shared, length))
            if rows:
                numbers, sizes, shares, lengths = (np.array(values, np.int64) for values in zip(*rows))
                ends = np.cumsum(lengths)
                repeat = lambda values: np.repeat(values, lengths)
                at = np.arange(ends[-1]) - repeat(ends - lengths)
                yield pd.DataFrame({"gram": np.concatenate(keys_of).view(np.int64), "class": repeat(numbers), "size": repeat(sizes), "at": at, "share": repeat(shares)})

    filed = docs.select(F.col(text_col).alias("text")).mapInPandas(file, "gram long, class long, size int, at int, share int")
    by_gram = Window.partitionBy("gram")
    pivot = F.first(F.struct("class", "size", "at", "share")).over(by_gram.orderBy("at", "class"))
    several = F.min("class").over(by_gram) != F.max("class").over(by_gram)
    found = filed.withColumns({"pivot": pivot, "several": several}).where("several").drop("several")
    return kept(found, "shared_ngrams")


def candidates(pairs: DataFrame, rule: Similarity) -> DataFrame:
    """``(a, b)`` that may be linked, from rows of an n-gram's two entries ``x`` and ``y``.

    The n-grams from a shared one onwards bound what two sets can still share, so one too far
    back in either set is no evidence, whichever of the needed ones it is.
    """
    x, y = (lambda name: F.col(f"x.{name}")), (lambda name: F.col(f"y.{name}"))
    most = F.least(x("size") - x("at"), y("size") - y("at")) + F.least(x("share"), y("share")) - 1
    possible = pairs.where(rule.enough(F.least(most, x("size"), y("size")), x("size"), y("size")))
    grouped = possible.groupBy(F.least(x("class"), y("class")).alias("a"), F.greatest(x("class"), y("class")).alias("b"))
    counted = grouped.agg(F.count(F.lit(1)).alias("found"), F.min(F.least(x("share"), y("share"))).alias("needed"))
    return counted.where("found >= needed").select("a", "b")


def with_groups(filed: DataFrame, groups: DataFrame) -> DataFrame:
    """``gram, x, x_group, x_outside``: each entry with its class's group, and whether that is another one than the pivot's."""
    own, of_pivot = groups.select("class", "group"), groups.select(F.col("class").alias("pivot_class"), F.col("group").alias("pivot_group"))
    entries = filed.select("gram", F.struct("class", "size", "at", "share").alias("x"), "class", F.col("pivot.class").alias("pivot_class"))
    group, pivot_group = F.coalesce("group", "class"), F.coalesce("pivot_group", "pivot_class")
    return entries.join(own, "class", "left").join(of_pivot, "pivot_class", "left").select("gram", "x", group.alias("x_group"), (group != pivot_group).alias("x_outside"))


def open_entries(filed: DataFrame, groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Entries (see :func:`with_groups`) of the n-grams that have classes outside their pivot's group: few such classes, and many.

    Under all other n-grams every class is in one group already.  Each table is written, as it is read several times.
    """
    labelled = kept(with_groups(filed, groups), "grouped_ngrams")
    outside = labelled.where("x_outside").groupBy("gram").agg(F.count(F.lit(1)).alias("n_outside"))
    entries = kept(labelled.join(outside, "gram"), "open_ngrams")
    return tuple(entries.where(size).drop("n_outside") for size in (F.col("n_outside") < CROWDED, F.col("n_outside") >= CROWDED))


def near_parity(pairs: DataFrame, rows: DataFrame, rule: Similarity) -> DataFrame:
    """The ``pairs`` that are not told apart by their parity bits."""
    known = rows.where(F.col("class").isNotNull()).groupBy("class").agg(F.first(F.struct("parity", "n_ngrams")).alias("of"))
    both = pairs.join(known.toDF("a", "of_a"), "a").join(known.toDF("b", "of_b"), "b")
    return both.where(~rule.told_apart(F.col("of_a.parity"), F.col("of_b.parity"), F.col("of_a.n_ngrams") + F.col("of_b.n_ngrams"))).select("a", "b")


def verified(docs: DataFrame, rows: DataFrame, pairs: DataFrame, rule: Similarity, id_col: str, text_col: str) -> DataFrame:
    """The ``pairs`` whose whole n-gram sets are similar enough.

    One document of each class is read again, found by its ``row`` in ``rows``.
    """
    pairs = kept(pairs, "candidate_pairs")
    classes = pairs.select(F.col("a").alias("class")).union(pairs.select("b")).distinct()
    wanted_rows = kept(rows.join(classes, "class", "left_semi").groupBy("class").agg(F.min("row").alias("row")), "candidate_classes")
    wanted = docs.sparkSession.sparkContext.broadcast(bloom.build(wanted_rows.select("row")))

    def read(batches: Iterator) -> Iterator:
        import numpy as np
        import pandas as pd

        for batch in batches:
            found = batch[bloom.may_hold(wanted.value, batch["row"].to_numpy(np.int64).view(np.uint64))]
            if len(found):  # an empty list column has no type
                yield pd.DataFrame({"row": found["row"], "grams": [ngram_set(text, rule.words).view(np.int64) for text in found["text"]]})

    texts = docs.select(row_hash(id_col, text_col), F.col(text_col).alias("text")).mapInPandas(read, "row long, grams array<long>")
    # Copies go before the join, which then finds the sets where they are: they are large and move once.
    sets = kept(texts.dropDuplicates(["row"]).join(wanted_rows, "row").select("class", "grams"), "candidate_sets")
    left = pairs.join(sets.select(F.col("class").alias("a"), F.col("grams").alias("a_grams")), "a")
    both = left.join(sets.select(F.col("class").alias("b"), F.col("grams").alias("b_grams")), "b")
    shared = F.size(F.array_intersect("a_grams", "b_grams"))
    return kept(both.where(rule.enough(shared, F.size("a_grams"), F.size("b_grams"))).select("a", "b"), "links")


def grouped_classes(links: DataFrame) -> DataFrame:
    """``(class, group)`` of all linked classes."""
    ids = links.select(F.col("a").alias("id")).union(links.select("b")).distinct()
    return connected_components(ids, links.toDF("src", "dst")).toDF("class", "group")


def linked_documents(docs: DataFrame, rule: Similarity = Similarity(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_ngrams, component_id)`` for every row.

    ``component_id`` is the smallest id that can be reached over links, the row's own included.
    Texts without words are linked with nothing.  Null ids are passed over when looking for the
    smallest one.
    """
    profiled = profile(docs, rule, id_col, text_col)
    rows = profiled.where(F.col("block").isNull()).select("id", "row", "n_ngrams", "class", "parity")
    filed = shared_prefixes(docs, commonness(profiled), max(1, rows.count()), rule, text_col)

    entry = F.struct("class", "size", "at", "share").alias("x")
    with_pivot = filed.where(F.col("class") != F.col("pivot.class")).select(entry, F.col("pivot").alias("y"))
    links = verified(docs, rows, near_parity(candidates(with_pivot, rule), rows, rule), rule, id_col, text_col)
    groups = grouped_classes(links)

    few, many = open_entries(filed, groups)
    parities = rows.where(F.col("class").isNotNull()).groupBy("class").agg(F.first("parity").alias("x_parity"))
    many = many.withColumn("class", F.col("x.class")).join(parities, "class").drop("class")

    def across(entries: DataFrame, far: Column) -> DataFrame:
        others = entries.toDF("gram", "y", "y_group", "y_outside", "y_parity")
        met = entries.where("x_outside").join(others, "gram").where("x_group != y_group and (not y_outside or x.class < y.class)")
        return met.where(~far).select("x", "y")

    told_apart = rule.told_apart(F.col("x_parity"), F.col("y_parity"), F.col("x.size") + F.col("y.size"))
    pairs = across(few.withColumn("x_parity", F.lit(None).cast("array<long>")), F.lit(False)).union(across(many, told_apart))
    near = near_parity(candidates(pairs, rule), rows, rule)
    more = verified(docs, rows, near, rule, id_col, text_col)
    if not more.isEmpty():
        groups = grouped_classes(links.union(more))

    firsts = rows.where(F.col("class").isNotNull()).groupBy("class").agg(F.min("id").alias("first"))
    firsts = firsts.join(groups, "class", "left").select("class", "first", F.coalesce("group", "class").alias("group"))
    smallest = firsts.groupBy("group").agg(F.min("first").alias("component_id"))
    named = firsts.join(smallest, "group").select("class", "component_id")
    return rows.join(named, "class", "left").select(F.col("id").alias("doc_id"), "n_ngrams", F.coalesce("component_id", "id").alias("component_id"))


def near_copy_report(spark, folder: str) -> DataFrame:
    """The component of every one of ``documents`` under 3-word shingles and a similarity of 0.9."""
    return linked_documents(read_table(spark, folder, "documents")).withColumnRenamed("n_ngrams", "n_shingles")
