"""From raw documents to packed training windows, in five stages.

Each stage reads everything that the one before it kept.  ``run`` writes every stage's
result to the shared folder and starts the next one from there, so a lost executor
repeats part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.near_copies import Similarity, linked_documents
from marquee.llm.packing import pack_documents
from marquee.llm.personal_data import sanitise
from marquee.llm.quality_rules import fit_quality, good_documents
from marquee.llm.repeated_passages import without_repeats
from marquee.llm.storage import kept, read_table
from marquee.llm.word_ids import WordTokenizer, tokenizer_file

#: Near copies share eight tenths of their 5-word shingles.
NEAR_COPY = Similarity(words=5, percent=80)


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules; ``labels`` name the trusted ones."""
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return good_documents(docs, model, scores=model.scores)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    copies = linked_documents(docs, NEAR_COPY).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages of 50 words or more that an earlier one holds."""
    return without_repeats(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and the words that disclose it masked."""
    return sanitise(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into training windows."""
    return pack_documents(docs, WordTokenizer.from_file(tokenizer_file("word_bpe_49k.json")))


STAGES = [
    ("quality rules", drop_poor_quality),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take ``documents`` of a data folder through all stages; returns the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
