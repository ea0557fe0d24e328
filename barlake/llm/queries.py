"""The corpus operators applied to whole tables, each as ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm import (decontamination, exact_dedup, jaccard_join, language_id, license_scan, line_dedup, personal_data,
                         ppm_scoring, sentencepiece_codec, source_mixing, toxicity, whitening)
from barlake.sources.tables import table


def _held_out(parts: int, part: int):
    """Whether a document is kept from learning: by a checksum of its id, the same in every run."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % parts == part


def sentencepiece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's SentencePiece ids and of the text they decode to."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return sentencepiece_codec.digest_round_trip(docs, sentencepiece_codec.model_file()).select("row.doc_id", "found.*")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in benchmark windows, and the items they come from."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.mark_contamination(docs, table(spark, folder, "benchmark"))
    hits = decontamination.hit_words(F.col("found.covered"))
    return found.select("row.doc_id", "found.n_words", hits.alias("n_hit"),
                        F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "found.items"), 256).alias("items_sha256"),
                        (F.size("found.covered") > 0).alias("contaminated"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of those with the same text."""
    return exact_dedup.exact_groups(table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of every document under models of the documents that aren't held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scores = ppm_scoring.score_documents(docs, docs.filter(~_held_out(7, 2)))
    return scores.select("doc_id", _held_out(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
                         "score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from the labelled documents that aren't held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").select("doc_id", "toxic")
    learned = toxicity.learn(docs.filter(~_held_out(3, 1)), labels.filter(~_held_out(3, 1)))
    found = toxicity.score_toxicity(docs, learned).select("row.doc_id", "found.score")
    return found.select("doc_id", _held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document, the closest first."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = license_scan.scan_licenses(docs).select("row.doc_id", "found.*")
    best = F.array_max(F.transform("notices", lambda x: x["dice"]))
    names = F.array_sort(F.array_distinct(F.transform("notices", lambda x: x["license"])))
    return found.select("doc_id", "n_lines", F.size("notices").cast("long").alias("n_notices"),
                        F.concat_ws(",", names).alias("licenses"), best.alias("best_dice"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the documents that aren't held out."""
    docs = table(spark, folder, "documents")
    network = language_id.learn(docs.filter(~_held_out(4, 2)))
    found = language_id.identify(docs.select("doc_id", "text"), network).select("row.doc_id", "found.*")
    return found.select("doc_id", _held_out(4, 2).alias("held_out"), F.col("lang").alias("lang_pred"), "score")


def boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The text of every page without the lines that its site repeats."""
    found = line_dedup.drop_boilerplate(table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("row.page_id", F.size("found.lines").cast("long").alias("n_kept"),
                        F.col("found.dropped").alias("n_dropped"), F.concat_ws("\n", "found.lines").alias("text"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of similar documents that it belongs to."""
    return jaccard_join.similar_documents(table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of strict matches, their digest, and all spans."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.learn(docs)).select("row.doc_id", "found.*")
    written = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(written("base"), 256).alias("base_sha256"),
                        written("spans").alias("spans"))


#: Shares of the sources in the mix, in the order of their names, over and over.
MIX_WEIGHTS = (5, 2, 1)


def whitened_embeddings(spark: SparkSession, folder: str, components: int = 4) -> DataFrame:
    """The first whitened components of every embedding, a row for each."""
    vectors = table(spark, folder, "embeddings").select("vec_id", "embedding")
    learned = whitening.learn(vectors)
    if learned is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, "
                                         "identity_error double")
    explained = F.array(*[F.lit(x) for x in learned.explained[:components]])
    found = whitening.whiten(vectors, learned, components)
    empty = F.array_repeat(F.lit(None).cast("double"), min(components, len(learned.explained)))
    rows = found.select("row.vec_id", "found.deviation", F.posexplode(F.coalesce("found.whitened", empty)).alias("at", "whitened"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(learned.n).cast("long").alias("n"), "deviation", "whitened",
                       F.element_at(explained, F.col("at") + 1).alias("explained"),
                       F.lit(learned.identity_error).alias("identity_error"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources by fixed weights takes."""
    docs = table(spark, folder, "documents").select("doc_id", "source", source_mixing.word_count(F.col("text")).alias("size"))
    mixed = source_mixing.mix_sources(docs, MIX_WEIGHTS)
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
