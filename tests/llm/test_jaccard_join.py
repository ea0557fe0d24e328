"""Components against all pairs of shingle sets."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from barlake.llm import jaccard_join as j


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def all_pairs(texts):
    sets = [shingle_set(t) for t in texts]
    label = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    return [(len(s), label[i]) for i, s in enumerate(sets)]


def near_copies(seed, n=260):
    draw = random.Random(seed)
    texts = []
    for _ in range(n):
        if texts and draw.random() < 0.7:
            words = (draw.choice(texts) or "").split(" ")
            for _ in range(draw.randint(0, 3)):
                words[draw.randrange(len(words))] = draw.choice(["new", "é", "X", "x"])
            texts.append(" ".join(words))
        else:
            texts.append(" ".join(str(draw.randint(0, 60)) for _ in range(draw.choice([1, 3, 5, 6, 40, 90]))))
    return texts + [None, "", " \n", "a b", "A  B", "a b c d e", "word " * 30000]


@pytest.mark.parametrize("part", [1_000, 6])
def test_components_equal_all_pairs(documents, monkeypatch, part):
    monkeypatch.setattr(j, "PART", part)
    texts = near_copies(part)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in j.similar_documents(documents(texts)).collect()}
    assert [got[i] for i in range(len(texts))] == all_pairs(texts)


def test_unlike_texts_with_one_key_meet_in_bounded_parts(spark, monkeypatch):
    monkeypatch.setattr(j, "PART", 50)
    loose = [(1, i, i, True, 1001, 1000) for i in range(1, 1001)] + [(1, 0, 0, False, 1001, 1000)]
    few = [(2, i, 5, False, 400, 2) for i in range(398)] + [(2, 1000 + i, i, True, 400, 2) for i in range(2)]
    members = spark.createDataFrame(loose + few, "key long, id long, component long, loose boolean, count long, n_loose long")
    parts = {}
    for r in j._parts(members).collect():
        parts.setdefault(r.part, set()).add(r.id)
    assert max(map(len, parts.values())) < 4 * 50  # two blocks, unevenly filled
    met = {(part.key, a, b) for part, ids in parts.items() for a in ids for b in ids}
    assert all((1, a, b) in met for a in range(1001) for b in range(1001))
    assert all((2, 1000 + i, b) in met for i in range(2) for b in [*range(398), 1000, 1001])


def test_pages_of_one_template_equal_all_pairs(documents, monkeypatch):
    """Half of each page is the same, so many unlike pages share keys."""
    monkeypatch.setattr(j, "PART", 8)
    draw = random.Random(4)
    template = " ".join(f"menu{i}" for i in range(60))
    texts = [f"{template} {' '.join(str(draw.randint(0, 10**6)) for _ in range(40))}" for _ in range(250)]
    texts += [t + " more" for t in texts[:40]]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in j.similar_documents(documents(texts)).collect()}
    assert [got[i] for i in range(len(texts))] == all_pairs(texts)


def test_tree_finds_every_link():
    draw = np.random.default_rng(1)
    base = [np.unique(draw.integers(0, 400, 60).astype(np.uint64)) for _ in range(6)]
    sets = [np.unique(np.append(b[draw.random(len(b)) > 0.08], draw.integers(0, 400, 3).astype(np.uint64)))
            for b in base for _ in range(9)]
    label = np.arange(len(sets))
    for a in range(len(sets)):
        for b in range(a):
            same = len(np.intersect1d(sets[a], sets[b]))
            if 100 * same >= 75 * (len(sets[a]) + len(sets[b]) - same):
                label[label == label[a]] = label[b]
    found = j.Tree(sets, np.arange(len(sets))).join()
    assert len(set(zip(label, found))) == len(set(label)) == len(set(found)) > 1


def test_chains_and_stars_are_one_component(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(139, 200), (7, 7)]
    got = {r.id: r.component for r in j.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 51)}, **{i: 100 for i in [*range(101, 140), 200]}}


def test_rows_without_ids_and_no_rows(documents):
    text = "a b c d e f g"
    got = j.similar_documents(documents([(None, text), (5, text), (4, text), (4, text)])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (4, 4), (4, 4), (5, 4)]
    assert j.similar_documents(documents([])).count() == 0
