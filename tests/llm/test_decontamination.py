"""Contamination against a brute-force search over lists of words."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from barlake.llm import decontamination as d

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, size):
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        w = words(passage)
        for k in range(max(len(w) - size, 0) + 1) if w else ():
            window = w[k:k + size]
            for i in range(len(own) - len(window) + 1):
                if own[i:i + len(window)] == window:
                    hit |= set(range(i, i + len(window)))
                    found.add("" if item is None else str(item))
    return len(own), len(hit), sorted(found)


@pytest.fixture
def cases():
    draw = random.Random(5)
    text = lambda n: " ".join(draw.choice(["a", "B", "c,", "é", "日本", "10"]) for _ in range(n))
    items = [(i, text(draw.randint(0, 9))) for i in range(30)] + [(3, "a b"), (None, "c c c"), (7, None), (8, ""), (9, "..")]
    texts = [text(draw.randint(0, 60)) for _ in range(80)]
    texts += [None, "", "...", texts[0], texts[0], text(3000), "À" + texts[1] + "\n", texts[2].upper()]
    return texts, items


@pytest.mark.parametrize("block", [10_000, 40])
def test_equals_brute_force(spark, documents, cases, block):
    texts, items = cases
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(texts).withColumn("covered", F.lit("taken"))
    got = d.mark_contamination(docs, benchmark, size=4, block_windows=block)
    rows = got.select("row.*", "found.n_words", d.hit_words(F.col("found.covered")).alias("n_hit"), "found.items").collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.n_words, row.n_hit, row["items"]) == brute_force(texts[row.doc_id], items, 4), texts[row.doc_id]


def test_only_contaminated_documents_go(spark, documents):
    passage = "one two three four five six seven eight nine ten eleven"
    docs = documents(["x " + passage.upper() + " y", passage.replace("five", "5"), None])
    benchmark = spark.createDataFrame([("q", passage)], "item_id string, text string")
    kept = d.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_empty_benchmark(spark, documents):
    got = d.mark_contamination(documents(["a b", None]), spark.createDataFrame([], "item_id long, text string"))
    assert [tuple(r) for r in got.select("found.n_words", F.size("found.covered")).orderBy("n_words").collect()] == [(0, 0), (2, 0)]
