"""Held-out accuracy on invented texts, and texts without evidence."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from barlake.llm import toxicity as t
from barlake.llm.arrow_text import ALPHANUMERIC, split_words

#: Made-up stand-ins for insults.
INSULTS = ["grobnik", "fleezer", "vurmpot"]


def corpus(n, seed):
    draw = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    texts, labels = [], []
    for i in range(n):
        words = [draw.choice(vocabulary) for _ in range(draw.randint(30, 120))]
        toxic = i % 4 == 0
        for _ in range(max(2, len(words) // 25) if toxic else 0):
            words[draw.randrange(len(words))] = draw.choice(INSULTS)
        texts.append(" ".join(words))
        labels.append((i, int(toxic)))
    return texts, labels


def test_held_out_texts_are_told_apart(spark, documents):
    texts, labels = corpus(600, 1)
    marked = spark.createDataFrame([*labels, (None, 1), (3, None), (9999, 1)], "doc_id long, toxic int")
    learned = t.learn(documents(texts), marked)
    new, truth = corpus(200, 2)
    odd = [None, "", "...", "unseen words only", new[0] * 50]
    got = {r.doc_id: r.score for r in t.score_toxicity(documents(new + odd), learned).select("row.doc_id", "found.score").collect()}
    assert len(got) == 205 and all(0 <= s <= 1 for s in got.values())
    right = np.mean([(got[i] >= 0.7) == bool(y) for i, y in truth])
    assert right > 0.95
    assert got[200] == got[201] == got[202] < 0.7
    assert got[204] >= 0.7


def test_rare_words_of_toxic_texts_tell(spark, documents):
    """Each toxic text has a few of many made-up insults, so each of them is rare."""
    draw = random.Random(4)
    insults, vocabulary = [f"grob{i}" for i in range(60)], [f"w{i}" for i in range(400)]
    texts = []
    for i in range(800):
        words = [draw.choice(vocabulary) for _ in range(60)]
        for _ in range(4 if i % 8 == 0 else 0):
            words[draw.randrange(60)] = draw.choice(insults)
        texts.append((i, " ".join(words)))
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(400)], "doc_id long, toxic int")
    scored = t.score_toxicity(documents(texts[400:]), t.learn(documents(texts[:400]), labels))
    got = {r.doc_id: r.score >= 0.7 for r in scored.select("row.doc_id", "found.score").collect()}
    assert np.mean([got[i] for i in got if i % 8 == 0]) > 0.8
    assert np.mean([got[i] for i in got if i % 8]) < 0.02


def test_pair_counts_start_anew_in_each_text():
    words = split_words(pa.array(["a b", None, "b a"]), ALPHANUMERIC)
    before, word = t.word_pairs(words)
    assert before.tolist() == [t.OPENING, word[0], t.OPENING, word[2]]


def test_no_labels(spark, documents):
    learned = t.learn(documents(["a"]), spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r.score for r in t.score_toxicity(documents(["a b"]), learned).select("found.score").collect()] == [0.5]
