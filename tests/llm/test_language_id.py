"""The network's gradients, held-out accuracy on invented languages, and texts without words."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from barlake.llm import language_id as li


def test_gradients_equal_differences():
    draw = np.random.default_rng(0)
    net = li.Network(["a", "b", "c"])
    net.layers = [li.Layer(*(w.astype(float) for w in (x.bytes_, x.gates, x.new))) for x in net.layers]
    net.out = draw.standard_normal(net.out.shape)
    table, length, truth = draw.integers(97, 100, (7, 6)), np.array([6, 1, 3, 6, 2, 5, 4]), draw.integers(0, 3, 7)

    def loss():
        inside = np.arange(6)[:, None] < length
        return -(np.log(net.label(table, length)[0][:, np.arange(7), truth]) * inside).sum() / inside.sum()

    for weight, gradient in zip(net.weights, net.gradients(table, length, truth)):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        weight[at] += 1e-3
        up = loss()
        weight[at] -= 2e-3
        assert np.isclose(gradient[at], (up - loss()) / 2e-3, rtol=1e-2)
        weight[at] += 1e-3


def texts(seed, n):
    draw = random.Random(seed)
    parts = {"xx": ["ka", "lo", "mi", "tu"], "yy": ["ßen", "ört", "gru", "lo"], "zz": ["日", "本", "語", "ka"]}
    return [(lang, " ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(30))) for _ in range(n) for lang in parts]


def test_held_out_texts_get_their_language(documents, monkeypatch):
    monkeypatch.setattr(li, "STEPS", 150)
    train, new = texts(1, 15), texts(2, 15)
    lang = F.create_map(*[x for i, (k, _) in enumerate(train) for x in (F.lit(i), F.lit(k))])
    docs = documents([t for _, t in train] + ["no label", None]).withColumn("lang", lang[F.col("doc_id").cast("int")])
    network = li.learn(docs)
    odd = [None, "", "12 34 !", "—", new[0][1] * 300, "ka" * 30000]
    found = li.identify(documents([t for _, t in new] + odd), network).select("row.doc_id", "found.*").collect()
    got = {r.doc_id: (r.lang, r.score) for r in found}
    assert [got[i][0] for i in range(len(new))] == [k for k, _ in new]
    assert all(got[len(new) + k] == ("und", 0) for k in range(4))
    assert got[len(new) + 4][0] == "xx" and all(0 <= s <= 1 for _, s in got.values())


def test_nothing_to_learn_from(documents):
    empty = documents([])
    assert [r.lang for r in li.identify(documents(["abc"]), li.learn(empty)).select("found.lang").collect()] == ["und"]


def test_sample_is_bounded_for_each_language(documents):
    docs = documents([(i % 900, f"text {i}") for i in range(1000)]).withColumn("lang", F.when(F.col("doc_id") < 4, "few").otherwise("many"))
    got = [sorted((r.lang, r.text) for r in li.sample(part, 20).collect()) for part in (docs, docs.repartition(7))]
    assert got[0] == got[1] and [k for k, _ in got[0]] == ["few"] * 8 + ["many"] * 20


def test_probabilities_are_the_mean_over_all_bytes_of_words():
    net = li.Network(["a", "b"], seed=3)
    net.out = np.random.default_rng(3).standard_normal(net.out.shape).astype(np.float32)
    text = "Ab, ört 12 ab " + "xyz" * 20
    words = ["ab", "ört", "ab", *(("xyz" * 20)[k:k + li.WORD_BYTES] for k in range(0, 60, li.WORD_BYTES))]
    each = [net.label(np.frombuffer(w.encode(), np.uint8)[None], np.array([len(w.encode())]))[0][:, 0] for w in words]
    assert np.allclose(net.pool(li.pa.array([None, text])), [[0, 0], np.concatenate(each).mean(0)], atol=1e-5)
