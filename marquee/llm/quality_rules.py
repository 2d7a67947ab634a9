"""Quality rules: simple counts, then a likelihood ratio between trusted and raw text.

Two multinomials over hashed n-grams are compared: one of trusted documents, one of the whole
corpus.  N-grams are single words and pairs of neighbours, each counted once per document, so one
long document full of its own words does not weigh more than others.  A document's score is the
mean log ratio of its n-grams.  A few words that trusted documents avoid hardly move that mean, so
the ratio of a document's most untypical word is judged too.  The longer a text, the lower its
lowest ratio; thresholds are therefore taken from trusted documents of about the same length.

Words have counts of their own, in a table that grows with the vocabulary.  Pairs share buckets,
whose number grows with the corpus.  The ratios of the most frequent words are broadcast; only the
other words are joined to the table.  Those of all buckets are one array, read by position.

Everything runs as DataFrame operations and SQL expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.near_copies import row_hash
from marquee.llm.storage import kept, read_table

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: The most words whose ratios are broadcast.
FREQUENT = 1 << 20
#: There are this many buckets for pairs, times the square root of the number of documents.
PAIR_BUCKETS = 256
#: The most trusted documents whose words are counted, about; their ids are broadcast.
MOST_TRUSTED = 1_000_000
#: Log ratios are whole numbers of this unit, so that their sums do not depend on the order.
UNIT = 1e-6
#: Share of trusted documents that may lie below each threshold.
TRUSTED_BELOW = 0.01
#: Thresholds by the number of binary digits of a text's number of different words.
LENGTHS = 32


def replaced(text: Column, characters: str, by: str) -> Column:
    """``text`` with each of ``characters`` replaced; plain searches, far cheaper than a pattern."""
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(by))
    return text


def words_of(text: Column) -> Column:
    """The text's words between ASCII white space; none for null."""
    return F.array_remove(F.split(replaced(F.coalesce(text, F.lit("")), SPACE[1:], " "), " "), "")


def word_numbers(text: Column) -> Column:
    """Hashes of the text's words."""
    return F.transform(words_of(text), lambda w: F.xxhash64(w))


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` needs it within other lambdas."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_window_words(hashes: Column) -> Column:
    """Words in 3-word windows that stand at two or more places of the text, each word once.

    Takes word hashes.  Each window becomes one number, the upper bits of its hash with its
    position below, so that sorting brings equal windows together.  A match of the upper
    bits is confirmed by the full hashes.
    """
    none = F.lit(0).cast("long")

    def covered(starts: Column) -> Column:
        step = lambda state, at: F.struct((state["n"] + F.least(F.lit(3).cast("long"), at - state["last"])).alias("n"), at.alias("last"))
        return F.aggregate(starts, F.struct(none.alias("n"), F.lit(-3).cast("long").alias("last")), step, lambda state: state["n"])

    def count(windows: Column, span: Column) -> Column:
        full = lambda p: F.get(windows, F.pmod(p, span).cast("int"))
        same = lambda p, q: F.coalesce((p.bitwiseXOR(q) < span) & (full(p) == full(q)), F.lit(False))
        order = F.sort_array(F.transform(windows, lambda h, i: h - F.pmod(h, span) + i))
        again = _let(order, lambda o: F.filter(o, lambda p, i: same(p, F.get(o, i + 1)) | same(p, F.get(o, i - 1))))
        return covered(F.sort_array(F.transform(again, lambda p: F.pmod(p, span))))

    def with_span(windows: Column) -> Column:
        power = F.pow(F.lit(2), F.length(F.bin(F.size(windows)))).cast("long")  # more than there are windows
        repeated = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(repeated, _let(power, lambda span: count(windows, span))).otherwise(none)

    def windows_of(words: Column) -> Column:
        window = lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
        return F.transform(F.sequence(F.lit(0), F.size(words) - 3), window)

    return F.when(F.size(hashes) < 4, none).otherwise(_let(hashes, lambda words: _let(windows_of(words), with_span)))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n", -1), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    return _let(lines, lambda found: (F.size(found) - F.size(F.array_distinct(found))).cast("long"))


def text_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``row`` (a hash of id and text), the word hashes and the counts that the plain rules use.  Null texts have no words."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.select(
        F.col(id_col).alias("doc_id"),
        row_hash(id_col, text_col),
        word_numbers(F.col(text_col)).alias("words"),
        F.length(replaced(text, SPACE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(replaced(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        repeated_lines(F.col(text_col)).alias("n_dup_lines"),
    )
    return counted.withColumns({"n_words": F.size("words").cast("long"), "n_repeat_words": repeated_window_words(F.col("words"))})


def distinct_words(words: Column) -> Column:
    """The different words of a text, given its word hashes, as odd numbers."""
    return F.transform(F.array_distinct(words), lambda h: h.bitwiseOR(F.lit(1)))


def distinct_pairs(words: Column, buckets: int) -> Column:
    """The different buckets of a text's pairs of neighbours, given its word hashes, as even numbers: twice the bucket."""
    bucket = lambda h, after: F.shiftleft(F.pmod(h.bitwiseXOR(F.shiftright(after, 1)), F.lit(buckets)), 1)
    n_pairs = F.greatest(F.size(words) - 1, F.lit(0))
    return F.array_distinct(F.zip_with(F.slice(words, 1, n_pairs), F.slice(words, 2, n_pairs), bucket))


def ngrams(words: Column, buckets: int) -> Column:
    """The different n-grams of a text, given its word hashes: words and buckets of pairs."""
    return F.concat(distinct_words(words), distinct_pairs(words, buckets))


def _is_word(gram: Column) -> Column:
    return gram.bitwiseAND(F.lit(1)) == 1


@dataclass(frozen=True)
class NgramRatios:
    """``log(p_trusted / p_corpus)`` of every n-gram, in units of ``UNIT``.

    ``table`` has ``gram`` and ``ratio`` of the words that two or more documents share, ``frequent``
    those of the most frequent words (``FREQUENT`` at most).  ``unseen`` is the ratio of all other
    words.  ``pairs`` is one row with the array of all buckets' ratios.
    """

    table: DataFrame
    frequent: DataFrame
    pairs: DataFrame
    buckets: int
    unseen: int


def ngram_ratios(corpus: DataFrame, trusted: DataFrame) -> NgramRatios:
    """Count the n-grams of all texts of ``corpus``, and of those whose ``doc_id`` is in ``trusted``.

    One count is added to each n-gram on both sides.  A word of a single document says nothing
    about others; it counts as one that no trusted document has, wherever it stands.
    """
    spark = corpus.sparkSession
    n_trusted = trusted.count()
    ids = trusted.select("doc_id", F.lit(1).alias("trusted")).distinct().where(F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(max(1, n_trusted))) < MOST_TRUSTED)
    marked = corpus.select("doc_id", "text").join(F.broadcast(ids), "doc_id", "left")
    size = marked.agg(F.count(F.lit(1)).alias("raw"), F.count("trusted").alias("good")).first()
    buckets = 1 << math.ceil(math.log2(PAIR_BUCKETS * math.sqrt(size.raw + 1)))
    texts = marked.select(word_numbers(F.col("text")).alias("words"), F.coalesce("trusted", F.lit(0)).alias("trusted"))
    grams = texts.select(F.explode(ngrams(F.col("words"), buckets)).alias("gram"), "trusted")
    shift = math.log(size.raw + 1) - math.log(size.good + 1)
    ratio = F.round((F.log(F.col("good") + 1) - F.log(F.col("raw") + 1) + F.lit(shift)) / F.lit(UNIT)).cast("int")
    counts = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("raw"), F.sum("trusted").alias("good"))
    table = kept(counts.where(~_is_word(F.col("gram")) | (F.col("raw") > 1)).select("gram", "raw", ratio.alias("ratio")), "ngram_ratios")

    words, pairs = table.where(_is_word(F.col("gram"))), table.where(~_is_word(F.col("gram")))
    step = F.floor(F.log2("raw") * 16)  # few different values
    room, least = FREQUENT, math.inf
    for row in words.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        room -= row["count"]
        if room < 0:
            break
        least = row.step
    frequent = words.where(step >= least).select("gram", "ratio")
    every_bucket = spark.range(buckets).join(pairs.select(F.shiftright("gram", 1).alias("id"), "ratio"), "id", "left")
    in_order = F.array_sort(F.collect_list(F.struct("id", F.coalesce("ratio", F.lit(0)).alias("ratio"))))
    by_bucket = kept(every_bucket.agg(in_order.alias("found")).select(F.col("found.ratio").alias("ratios")), "pair_ratios")
    return NgramRatios(words.select("gram", "ratio"), frequent, by_bucket, buckets, round((shift - math.log(2)) / UNIT))


def likelihood_scores(docs: DataFrame, ratios: NgramRatios, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(row, score, lowest, n)``: the mean log ratio of each text's n-grams, the lowest of a word, and their number.

    Texts without words have no row.
    ``row`` is a hash of id and text; identical rows give one.
    """
    def pair_sum(found: Column) -> Column:
        add = lambda total, pair: total + F.get(found, F.shiftright(pair, 1).cast("int"))
        return _let(F.col("pairs"), lambda pairs: F.struct(F.aggregate(pairs, F.lit(0).cast("long"), add).alias("total"), F.size(pairs).alias("n")))

    # In steps, or each text would be hashed again for every one of its words.  ``ratios`` and ``pairs``
    # are used once, so that Spark puts them in place and never copies the array of ratios into a row.
    texts = docs.select(row_hash(id_col, text_col), word_numbers(F.col(text_col)).alias("words"))
    texts = texts.select("row", distinct_words(F.col("words")).alias("words"), distinct_pairs(F.col("words"), ratios.buckets).alias("pairs"))
    texts = texts.withColumn("ratios", ratios.pairs.scalar()).select("row", "words", _let(F.col("ratios"), pair_sum).alias("pairs"))
    texts = texts.select("row", "words", F.col("pairs.total").alias("pair_total"), F.col("pairs.n").alias("n_pairs"))
    grams = texts.select("row", "pair_total", "n_pairs", F.posexplode("words").alias("at", "gram"))
    known = grams.join(F.broadcast(ratios.frequent.withColumnRenamed("ratio", "known")), "gram", "left")
    # What is known adds up to one line per text before the shuffle; its key is the text, which matches no word.
    key = F.when(F.col("known").isNull(), F.col("gram")).otherwise(F.col("row").bitwiseAND(F.lit(-2)))
    once = [F.sum(F.when(F.col("at") == 0, F.col(name)).otherwise(0)).alias(name) for name in ("pair_total", "n_pairs")]
    sums = known.groupBy("row", key.alias("gram")).agg(F.sum("known").alias("total"), F.min("known").alias("lowest"), F.count(F.lit(1)).alias("n"), *once)
    found = sums.join(ratios.table, "gram", "left")
    ratio = F.when(_is_word(F.col("gram")), F.coalesce("ratio", F.lit(ratios.unseen)))
    total, n = F.sum(F.coalesce("total", ratio * F.col("n")) + F.col("pair_total")), F.sum(F.col("n") + F.col("n_pairs"))
    return found.groupBy("row").agg((total / n * F.lit(UNIT)).alias("score"), (F.min(F.coalesce(ratio, "lowest")) * F.lit(UNIT)).alias("lowest"), n.alias("n"))


@dataclass(frozen=True)
class QualityModel:
    """What judging needs: the log ratio of each n-gram, and the least mean and single-word ratio to keep, by length.

    ``scores`` are the likelihood scores of the documents that it was fitted on.
    """

    ratios: NgramRatios
    scores: DataFrame
    thresholds: list[float]
    word_thresholds: list[float]


def _length(n: Column) -> Column:
    return F.least(F.length(F.bin(n)), F.lit(LENGTHS - 1))


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on all ``docs`` and on those of them that ``labels`` (``doc_id, quality, toxic``) call good.

    Half of the good documents, picked by a hash of their ids, give the n-gram counts and the
    other half, which the counts have not seen, the thresholds.  Lengths without trusted documents
    take the lowest threshold of all.  Without any, no document is rejected by its score.
    """
    good = labels.where((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).select("doc_id").distinct()
    half = lambda i: good.where(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)) == i)
    ratios = ngram_ratios(docs, half(0))
    scores = kept(likelihood_scores(docs, ratios), "likelihood_scores")
    held_out = scores.join(docs.select("doc_id", row_hash("doc_id", "text")).join(half(1), "doc_id").select("row").distinct(), "row")
    names = ("score", "lowest")
    least = held_out.groupBy(_length(F.col("n")).alias("length")).agg(*(F.percentile_approx(name, TRUSTED_BELOW, 10_000).alias(name) for name in names)).collect()
    thresholds = ([{row.length: row[name] for row in least}.get(i, min((row[name] for row in least), default=-math.inf)) for i in range(LENGTHS)] for name in names)
    return QualityModel(ratios, scores, *thresholds)


def _base_failed(n_words: Column, n_repeat_words: Column) -> Column:
    """Texts that fail at once: under 50 words, or mostly made of repeated windows."""
    return (n_words < 50) | (100 * n_repeat_words > 50 * n_words)


def _score_passes(model: QualityModel) -> Column:
    least = lambda values: F.get(F.array(*map(F.lit, values)), _length(F.col("n")))
    return F.coalesce((F.col("score") >= least(model.thresholds)) & (F.col("lowest") >= least(model.word_thresholds)), F.lit(False))


def judge_quality(docs: DataFrame, model: QualityModel, scores: DataFrame | None = None) -> DataFrame:
    """Counts, ``base_failed``, ``score``, ``lowest`` and ``kept`` for every row of ``docs``.

    ``scores`` saves scoring documents again whose scores are known, such as ``model.scores``.
    """
    counted = text_counts(docs).drop("words").join(scores or likelihood_scores(docs, model.ratios), "row", "left").drop("row")
    judged = counted.withColumn("base_failed", _base_failed(F.col("n_words"), F.col("n_repeat_words")))
    return judged.withColumn("kept", ~F.col("base_failed") & _score_passes(model))


def good_documents(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text", scores: DataFrame | None = None) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps, with all their columns."""
    words = F.col("words")
    packed = docs.select(F.struct("*").alias("doc"), row_hash(id_col, text_col), word_numbers(F.col(text_col)).alias("words"))  # so that no names clash
    sound = packed.where(~_base_failed(F.size(words), repeated_window_words(words))).select("doc", "row")
    passing = (scores or likelihood_scores(docs, model.ratios, id_col, text_col)).where(_score_passes(model)).select("row")
    return sound.join(passing, "row", "left_semi").select("doc.*")


def quality_report(spark, folder: str) -> DataFrame:
    """Counts and verdict for every one of ``documents``, with ``labels`` naming trusted ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, folder, "labels"))
    judged = judge_quality(docs, model, model.scores)
    names = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")
    return judged.select(*names)
