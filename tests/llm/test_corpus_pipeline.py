"""Each stage's decisions take effect on what the stage before kept."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from barlake.llm import language_id


def test_stages(spark, documents, scratch, monkeypatch):
    monkeypatch.setattr(language_id, "STEPS", 30)
    draw = random.Random(1)
    text = lambda: " ".join(f"word{draw.randint(0, 500)}" for _ in range(60))
    clean, passage = [text() for _ in range(5)], text()
    near = clean[0].split(" ")
    near[30] = "changed"
    texts = clean + [clean[1].upper(), " ".join(near), "12 34", None, text() + " " + passage + " " + text()]
    documents(texts).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append(sorted(r.doc_id for r in docs.collect()))
    assert kept == [[0, 1, 2, 3, 4, 5, 6, 9], [0, 2, 3, 4, 5, 6, 9], [0, 2, 3, 4, 5, 9], [0, 2, 3, 4, 5]]
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()) == [0, 2, 3, 4, 5]


def test_texts_stay_when_no_language_is_named(spark, documents):
    docs = documents(["some words", "12 34", None, "слово"]).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.in_known_language(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 3]


def test_predicted_languages_decide_what_stays(spark, documents):
    draw = random.Random(3)
    text = lambda letters: " ".join("".join(draw.choice(letters) for _ in range(6)) for _ in range(40))
    texts = [text("abcde") for _ in range(40)] + [text("vwxyz") for _ in range(40)]
    named = F.when(F.col("doc_id") % 10 == 0, None).when(F.col("doc_id") < 40, "first").otherwise("second")
    docs = documents(texts).withColumn("lang", named)
    filled = {r.doc_id: r.lang for r in corpus_pipeline.in_known_language(spark, docs, "").collect()}
    assert filled == {i: "first" if i < 40 else "second" for i in range(80)}
    kept = corpus_pipeline.in_known_language(spark, docs, "", ["second"])
    assert sorted(r.doc_id for r in kept.collect()) == list(range(40, 80))
