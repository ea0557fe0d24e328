"""Token sums against a counter, and the byte model as a probability distribution."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from barlake.llm import ppm_scoring as p


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


@pytest.mark.parametrize("broadcast", [1_000, 4])
def test_base_scores_equal_a_counter(documents, broadcast):
    draw = random.Random(2)
    text = lambda: " ".join(draw.choice(["a", "B", "b", "é", "x.", "日本", str(draw.randint(0, 40))]) for _ in range(draw.randint(0, 50)))
    training = [text() for _ in range(60)] + [None, ""]
    scored = [text() for _ in range(40)] + [None, "", "new words only", " \n", "A\ta\x0bB b " * 2000]
    counts = Counter(t for x in training for t in tokens(x))
    total, distinct = sum(counts.values()), len(counts)
    pairs = [*enumerate(scored), (None, "a b"), (3, scored[3]), (3, scored[3])]
    got = p.score_documents(documents(pairs), documents(training), broadcast).collect()
    assert Counter(r.doc_id for r in got) == Counter(i for i, _ in pairs)
    texts = dict(pairs)
    for r in got:
        own = tokens(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in counts for t in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in own))
        assert r.score < 0


def test_each_context_shares_out_all_probability():
    codes, counts = np.unique(p.symbols(pa.array(["abracadabra", "abc", None, "é"]))[0], return_counts=True)
    model = p.ByteModel(codes, counts)
    assert np.allclose((10.0 ** model.table).sum(1), 1, atol=1e-4)


@pytest.mark.parametrize(("broadcast", "held"), [(100_000, 500_000), (4, 5)])
def test_scores_escape_through_all_contexts(documents, monkeypatch, broadcast, held):
    """Against the counts of each context, taken from the longest to none."""
    monkeypatch.setattr(p, "PHRASES", held)
    training = ["the cat sat on the mat", "the dog sat on the log", "a cat and a dog", None, "abracadabra"] * 2
    texts = ["the cat sat on the log", "the bat", "abracadabrac", None, "", "Zzz the doge", "é"]
    contexts = {}
    padded = lambda text: b"\xff" * 5 + (text or "").lower().encode() + b"\xff"
    for text in map(padded, training):
        for i in range(5, len(text)):
            for depth in range(6):
                contexts.setdefault(text[i - depth:i], np.zeros(256))[text[i]] += 1
    got = {r.doc_id: r.score for r in p.score_documents(documents(texts), documents(training), broadcast).collect()}
    for k, text in enumerate(map(padded, texts)):
        levels = lambda i: [contexts.get(text[i - d:i], np.zeros(256)) for d in range(5, -1, -1)]
        want = sum(math.log10(p.mixed(*levels(i))[text[i]]) for i in range(5, len(text)))
        assert got[k] == pytest.approx(want, rel=1e-5)


def test_model_prefers_text_like_its_training(documents):
    training = documents(["the cat sat on the mat and the dog sat on the log"] * 20)
    got = {r.doc_id: r.score for r in p.score_documents(documents(["the dog sat on the mat", "xq jz vvk qqp wzx kkj"]), training).collect()}
    assert got[0] > got[1] / 2


@pytest.mark.parametrize("one_in", [1, 1_000_000])
def test_rows_that_share_an_id_keep_their_own_scores(documents, one_in):
    """Whether words are looked up by the join (none is the whole of the corpus) or broadcast."""
    training = documents(["aa bb cc"] * 3)
    got = sorted(p.score_documents(documents([(7, "aa bb"), (7, "zz"), (7, "zz")]), training, one_in).collect())
    assert [(r.doc_id, r.n_tokens, r.n_known) for r in got] == [(7, 2, 1), (7, 2, 1), (7, 3, 3)]
    assert got[0] == got[1] and got[0].score != got[2].score


def test_nothing_to_learn_from(documents):
    got = p.score_documents(documents(["a b", None]), documents([])).orderBy("doc_id").collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in got] == [(3, 0, 0, 0.0), (1, 0, 0, 0.0)]
