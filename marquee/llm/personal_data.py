"""Finding and masking personal data, and the words that give it away.

Patterns find e-mail and IP addresses, card and phone numbers.  Each distinct value is a
protected entity.  A word in the same documents can disclose it: someone who reads the word
then knows part of what naming the entity would tell.  That part is

    PMI(word; entity) / IC(entity) = 1 + log p(entity | word) / IC(entity)

with probabilities counted over all whole documents.  Words that reach the threshold, with the
same entity in several different surroundings, are removed like the entity itself, wherever
they stand in any document.

All of it runs as DataFrame operations and SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import kept, read_table

#: A match may start where the last one ended or at the start of a run of these characters;
#: starting later in the run never finds more, and long runs are then read only once.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
UP_TO_255 = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
TERM = r"\p{L}[\p{L}\p{M}]{2,}"
KINDS = ("email", "ip", "card", "phone")

#: Characters on each side of an entity that are its surroundings.
REACH = 60
#: Different surroundings of an entity that a word must go with.  A document counts by each one
#: that holds the word, and by one of them for words that stand further away.
MIN_CONTEXTS = 3
#: Share of an entity's information that a word may disclose.
MAX_DISCLOSURE = 0.9

SPAN = "struct<kind:string,start:bigint,end:bigint,value:string>"
MENTION = "array<struct<entity:bigint,context:bigint,words:array<struct<term:string,start:bigint,end:bigint>>>>"


def find_spans(text: Column, pattern: str, kind: str, wanted=lambda match: F.lit(True)) -> Column:
    """The ``wanted`` ones of all leftmost, non-overlapping matches with their places in code points, end exclusive.

    A place follows from the lengths of the matches and of the text between them.
    """
    zero = F.lit(0).cast("bigint")
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["match"])
        found = F.array(F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), part["match"].alias("value")))
        return F.when(part["match"].isNull(), state).otherwise(F.struct(end.alias("at"), F.when(wanted(part["match"]), F.concat(state["found"], found)).otherwise(state["found"]).alias("found")))

    first = F.struct(zero.alias("at"), F.array().cast(f"array<{SPAN}>").alias("found"))
    return F.aggregate(parts, first, step, lambda state: state["found"])


def personal_spans(text: Column) -> Column:
    """Valid e-mail, IP, card and phone spans of a text, by kind and then by place.

    Each search runs only in texts that can hold a valid match.
    """
    none = F.array().cast(f"array<{SPAN}>")
    digits = lambda span: F.regexp_replace(span["value"], "[^0-9]", "")
    length = lambda span, low, high: F.length(digits(span)).between(low, high)
    ip_parts = r"\A" + r"\.".join([UP_TO_255] * 4) + r"\z"
    searches = (
        (F.contains(text, F.lit("@")), EMAIL, lambda span: F.lit(True)),
        (text.rlike(IP), IP, lambda span: span["value"].rlike(ip_parts)),
        (text.rlike("[0-9](?:[ -]?[0-9]){15}"), CARD, lambda span: length(span, 16, 19) & F.call_function("luhn_check", digits(span))),
        (F.contains(text, F.lit("+")), PHONE, lambda span: length(span, 8, 15)),
    )
    found = [F.when(possible, F.filter(find_spans(text, pattern, kind), valid)).otherwise(none) for kind, (possible, pattern, valid) in zip(KINDS, searches)]
    return F.concat(*found)


def _mentions(text: Column, spans: Column) -> Column:
    """For each span: its entity, a hash of its surroundings and the words there."""

    def mention(span: Column) -> Column:
        low = F.greatest(span["start"] - REACH, F.lit(0).cast("bigint"))
        around = text.substr((low + 1).cast("int"), (span["end"] + REACH - low).cast("int"))
        whole = lambda w: ((w["start"] > 0) | (low == 0)) & ((w["end"] < F.length(around)) | (low + F.length(around) == F.length(text)))
        free = lambda w: ~F.exists(spans, lambda s: (s["start"] < low + w["end"]) & (s["end"] > low + w["start"]))
        words = F.filter(find_spans(around, TERM, "term"), lambda w: whole(w) & free(w))
        placed = F.transform(words, lambda w: F.struct(F.lower(w["value"]).alias("term"), (low + w["start"]).alias("start"), (low + w["end"]).alias("end")))
        return F.struct(F.xxhash64(span["kind"], F.lower(span["value"])).alias("entity"), F.xxhash64(around).alias("context"), placed.alias("words"))

    return F.transform(spans, mention)


def distinct_terms(text: Column) -> Column:
    """The text's different words in lower case."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)), lambda term: F.lower(term)))


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Names a row by id and text, so that repeated ids do not mix; identical rows share it."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def detect(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, row, spans, mentions, words)`` for every row, written once to the shared folder.

    ``words`` are those of the whole text outside its spans, for texts that have any spans.
    Null and empty texts have none.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), row_key(id_col, text_col).alias("row"), text.alias("text"), personal_spans(text).alias("spans"))
    mentions = F.when(F.size("spans") > 0, _mentions(F.col("text"), F.col("spans"))).otherwise(F.array().cast(MENTION))
    blank = F.transform("spans", lambda s: s.withField("kind", F.lit("")))
    words = F.when(F.size("spans") > 0, distinct_terms(masked_text(F.col("text"), blank))).otherwise(F.array().cast("array<string>"))
    return kept(rows.select("doc_id", "row", "spans", mentions.alias("mentions"), words.alias("words")), "personal_data")


def disclosing_terms(docs: DataFrame, found: DataFrame, text_col: str = "text") -> DataFrame:
    """``term``: every word that discloses an entity, from counts over whole documents.

    A word and an entity meet in no more documents than hold the entity, so words in too many
    documents are left out before pairs are formed; so are entities with too few surroundings.
    """
    count = F.count(F.lit(1))
    mentions = found.select("row", F.inline("mentions"))
    entity_docs = found.select(F.explode(F.array_distinct("mentions.entity")).alias("entity")).groupBy("entity").agg(count.alias("entity_docs"))
    varied = mentions.select("entity", "context").distinct().groupBy("entity").agg(count.alias("n")).where(F.col("n") >= MIN_CONTEXTS).select("entity")
    information = -F.log2(F.col("entity_docs") / F.lit(max(1, found.count())))
    tried = entity_docs.join(varied, "entity").withColumn("information", information).where("information > 0")
    tried = kept(mentions.groupBy("row", "entity").agg(F.min("context").alias("context")).join(tried, "entity"), "tried_entities")

    term_docs = docs.select(F.explode(distinct_terms(F.col(text_col))).alias("term")).groupBy("term").agg(count.alias("term_docs"))
    words = found.join(tried.select("row").distinct(), "row", "left_semi").select("row", F.explode("words").alias("term")).join(term_docs, "term")
    most_docs = F.col("entity_docs") * F.pow(F.lit(2.0), (1 - MAX_DISCLOSURE) * F.col("information")) + F.lit(1e-6)
    together = words.join(tried, "row").where(F.col("term_docs") <= most_docs).select("entity", "term", "context", F.lit(1).alias("n"), "term_docs", "information")
    none = F.lit(None)
    beside = mentions.join(tried.select("entity").distinct(), "entity", "left_semi").select("entity", "context", F.inline("words"))
    beside = beside.select("entity", "term", "context", F.lit(0).alias("n"), none.cast("long").alias("term_docs"), none.cast("double").alias("information"))
    known = [F.max(name).alias(name) for name in ("term_docs", "information")]
    surroundings = together.union(beside).groupBy("entity", "term", "context").agg(F.sum("n").alias("n"), *known)
    pairs = surroundings.groupBy("entity", "term").agg(count.alias("contexts"), F.sum("n").alias("together"), *known)
    disclosed = 1 + F.log2(F.col("together") / F.col("term_docs")) / F.col("information")
    return pairs.where((F.col("contexts") >= MIN_CONTEXTS) & (disclosed >= MAX_DISCLOSURE)).select("term").distinct()


def disclosing_spans(docs: DataFrame, found: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(row, terms)``: all places of words that disclose an entity, for rows that have any."""
    telling = kept(disclosing_terms(docs, found, text_col), "disclosing_terms")
    rows = docs.select(row_key(id_col, text_col).alias("row"), F.col(text_col).alias("text"))
    holding = rows.select("row", F.explode(distinct_terms(F.col("text"))).alias("term")).join(telling, "term").groupBy("row").agg(F.collect_set("term").alias("telling"))
    places = find_spans(F.col("text"), TERM, "term", lambda match: F.array_contains("telling", F.lower(match)))
    placed = rows.join(holding, "row").select("row", places.alias("terms"), personal_spans(F.col("text")).alias("spans"))
    free = lambda w: ~F.exists("spans", lambda s: (s["start"] < w["end"]) & (s["end"] > w["start"]))
    terms = F.transform(F.filter("terms", free), lambda w: w.withField("value", F.lower(w["value"])))
    return placed.select("row", terms.alias("terms")).dropDuplicates(["row"])


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, row, spans, terms)``: pattern matches and disclosing words of every row."""
    found = detect(docs, id_col, text_col)
    terms = F.coalesce("terms", F.array().cast(f"array<{SPAN}>")).alias("terms")
    return found.join(disclosing_spans(docs, found, id_col, text_col), "row", "left").select("doc_id", "row", "spans", terms)


def masked_text(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def step(state: Column, span: Column) -> Column:
        between = text.substr((state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        masked = F.concat(state["out"], between, F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(span["start"] >= state["at"], masked).otherwise(state["out"]).alias("out"))

    rest = lambda state: F.concat(state["out"], text.substr((state["at"] + 1).cast("int"), F.length(text)))
    first = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))
    return F.when(F.size(spans) > 0, F.aggregate(ordered, first, step, rest)).otherwise(text)


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with personal data and disclosing words masked in ``text_col``; other columns stay.

    Null texts stay null.
    """
    terms = disclosing_spans(docs, detect(docs, id_col, text_col), id_col, text_col)
    packed = docs.select(F.struct("*").alias("doc"), row_key(id_col, text_col).alias("row"))  # so that no names clash
    text = F.col("doc")[text_col]
    spans = F.concat(personal_spans(text), F.coalesce("terms", F.array().cast(f"array<{SPAN}>")))
    marked = packed.join(terms, "row", "left").select("doc", spans.alias("spans"))
    return marked.select(*(masked_text(text, F.col("spans")).alias(name) if name == text_col else F.col("doc")[name].alias(name) for name in docs.columns))


def personal_data_report(spark, folder: str) -> DataFrame:
    """Counts and places of personal data in every one of ``documents``."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(written(F.col("spans")).cast("binary"), 256).alias("base_sha256"), written(F.concat("spans", "terms")).alias("spans")
    )
