"""URL filtering by host and path rules, and by rules mined from labelled pages.

Stated rules decide first.  For every other page, FP-growth finds combinations of URL
tokens that go with rejected pages.  Combinations with enough support and confidence
become blocking rules.  Each is filed under its rarest token, so a URL is compared only
with the rules filed under its own tokens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.quality_rules import SPACE, replaced
from marquee.llm.storage import read_table

#: (host, start of the path, verdict)
HOST_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
#: A mined rule needs this share of all labelled pages, and this many, among the rejected ones it fits.
MIN_SUPPORT, MIN_PAGES = 0.001, 20
MIN_CONFIDENCE = 0.6
REJECTED = "rejected page"
URL_PARTS = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
ENTITIES = (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#x27;", "'"), ("&#39;", "'"), ("&nbsp;", " "), ("&amp;", "&"))
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; empty if there is none."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS, 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """From the end of the host to the first ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS, 2)


def url_tokens(url: Column) -> Column:
    """Distinct tokens of a URL, marked by the part they stand in; numbers only say that there is one."""
    host = F.transform(F.split(url_host(url), r"\."), lambda t: F.concat(F.lit("host:"), t))
    path = F.transform(F.split(url_path(url), r"[^\p{L}\p{N}]+"), lambda t: F.concat(F.lit("path:"), F.regexp_replace(t, r"^\d+$", "#")))
    query = F.transform(F.split(F.regexp_extract(url, r"(?s)://[^?#]*(.*)", 1), r"[?#&]"), lambda t: F.concat(F.lit("query:"), t))
    scheme = F.array(F.concat(F.lit("scheme:"), F.substring_index(url, "://", 1)))
    return F.coalesce(F.array_distinct(F.filter(F.concat(host, path, query, scheme), lambda t: ~t.endswith(":"))), F.array().cast("array<string>"))


def stated_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, as text and verdict; both null if none does."""
    text = verdict = F.lit(None).cast("string")
    for rule_host, start, decision in sorted(rules, key=lambda rule: len(rule[0] + rule[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(start)
        text, verdict = F.when(fits, rule_host + start).otherwise(text), F.when(fits, decision).otherwise(verdict)
    return text, verdict


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Blocking rules ``(items, confidence, filed_under)`` from rows of ``url`` and ``rejected``.

    The number of rules is bounded by the support, not by the number of pages.
    """
    items = F.when(F.col("rejected"), F.array_append(url_tokens(F.col("url")), F.lit(REJECTED))).otherwise(url_tokens(F.col("url")))
    baskets = labelled.where(F.col("url").isNotNull()).select(items.alias("items"))
    support = min(1.0, max(min_support, MIN_PAGES / max(1, baskets.count())))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.where((F.element_at("consequent", 1) == REJECTED) & (F.col("lift") > 1))
    rarity = model.freqItemsets.where(F.size("items") == 1).select(F.element_at("items", 1).alias("token"), "freq")
    by_token = rules.select("antecedent", "confidence", F.explode("antecedent").alias("token")).join(rarity, "token")
    return by_token.groupBy(F.col("antecedent").alias("items"), "confidence").agg(F.min_by("token", F.struct("freq", "token")).alias("filed_under"))


def matching_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``(url, confidence)`` of the distinct URLs that a mined rule fits."""
    tokens = urls.select("url").where(F.col("url").isNotNull()).distinct().withColumn("tokens", url_tokens(F.col("url")))
    filed = tokens.select("url", "tokens", F.explode("tokens").alias("filed_under")).join(rules, "filed_under")
    fitting = filed.where(F.size(F.array_except("items", "tokens")) == 0)
    return fitting.groupBy("url").agg(F.max("confidence").alias("confidence"))


def filter_urls(pages: DataFrame, labelled: DataFrame, rules: Sequence[tuple[str, str, str]] = HOST_RULES) -> DataFrame:
    """``(page_id, host, path, rule, verdict, confidence)`` for every page.

    ``labelled`` has ``url`` and ``rejected``.  A URL that is null or has no ``://`` has an
    empty host and path, fits no rule and is allowed.  Without labels nothing is mined.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    rule, stated = stated_rule(F.col("host"), F.col("path"), rules)
    found = matching_urls(pages, mine_rules(labelled))
    mined = F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")
    return (
        pages.select("page_id", "url", host.alias("host"), path.alias("path"))
        .join(found, "url", "left")
        .select("page_id", "host", "path", rule.alias("rule"), F.coalesce(stated, mined).alias("verdict"), "confidence")
    )


def text_hash(text: Column) -> Column:
    """Names a text by its characters other than white space; null if there are none."""
    dense = replaced(text, SPACE, "")
    return F.when(dense != "", F.xxhash64(dense))


def article_text(html: Column) -> Column:
    """The text of a page's article, without its heading."""
    text = F.regexp_replace(F.regexp_extract(html, r"(?s)<article\b[^>]*>(.*?)</article>", 1), r"(?s)<h1\b.*?</h1>|<[^>]*>", "")
    for written, character in ENTITIES:
        text = F.replace(text, F.lit(written), F.lit(character))
    return text


def labelled_pages(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(url, rejected)`` of the pages whose article is the text of a labelled document.

    Of documents with the same text, one rejected is enough.
    """
    rejected = F.coalesce((F.col("quality") == 0) | (F.col("toxic") == 1), F.lit(False))
    texts = docs.select("doc_id", text_hash(F.col("text")).alias("text")).where("text is not null")
    judged = texts.join(labels.select("doc_id", rejected.alias("rejected")), "doc_id").groupBy("text").agg(F.max("rejected").alias("rejected"))
    return pages.select("url", text_hash(article_text(F.col("html"))).alias("text")).join(judged, "text").select("url", "rejected")


def judge_pages(spark, folder: str) -> DataFrame:
    """A verdict for the URL of every one of ``pages``; ``labels`` say which documents were rejected."""
    pages, docs, labels = (read_table(spark, folder, name) for name in ("pages", "documents", "labels"))
    return filter_urls(pages.select("page_id", "url"), labelled_pages(pages, docs, labels))
