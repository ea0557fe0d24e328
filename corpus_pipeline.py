"""Prepares a documents table for training: identify, deduplicate, decontaminate, encode.

Each stage gets what the one before kept.  All but the last return the columns
of ``documents``; the last returns token ids.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm import decontamination, exact_dedup, jaccard_join, language_id, sentencepiece_codec
from barlake.sources.lake import materialize
from barlake.sources.tables import table


def in_known_language(spark: SparkSession, docs: DataFrame, folder: str, languages: Collection[str] | None = None) -> DataFrame:
    """Documents found to be in one of ``languages`` (default: any that ``docs`` names), and ``lang`` filled where it is missing.

    A text without any letter is in none.  If ``docs`` names no language to learn, only such texts go.
    """
    network = language_id.learn(docs)
    if not network.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify(docs, network)
    wanted = F.col("found.lang").isin(list(network.languages if languages is None else languages))
    filled = F.coalesce("row.lang", "found.lang").alias("lang")
    return found.filter(wanted).select(*[filled if c == "lang" else F.col(f"row.`{c}`") for c in docs.columns])


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with the same text."""
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of similar texts, the one with the smallest id."""
    groups = jaccard_join.similar_documents(docs)
    return exact_dedup.keep_ids(docs, groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.drop_contaminated(docs, table(spark, folder, "benchmark"))


def as_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document, an end id included."""
    found = sentencepiece_codec.encode_documents(docs, sentencepiece_codec.model_file())
    return found.select("row.doc_id", "row.lang", "row.source", "found.ids")


STAGES = [
    ("language_id", in_known_language),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmark),
    ("sentencepiece", as_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``folder/documents.parquet``, each written before the next reads it."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
