"""Exact groups against a dictionary of lower-cased texts."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa

from barlake.llm import exact_dedup as e
from barlake.llm.arrow_text import text_bytes


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def long_text(seed, size=200_000):
    draw = random.Random(seed)
    return "".join(draw.choice("abcdé \n") for _ in range(size))


def test_groups_equal_a_dictionary(documents):
    big = long_text(1)
    texts = ["a", "A", "a ", None, "", "É", "é", "b", big, big[:-1], big.upper().replace("É", "é"), big[1:], "x" * 300_000,
             "x" * 300_000, "x" * 299_999, big + big]
    groups: dict[str, list[int]] = {}
    for i, text in enumerate(texts):
        groups.setdefault(lower(text), []).append(i)
    got = {r.doc_id: r for r in e.exact_groups(documents(texts)).collect()}
    assert len(got) == len(texts)
    for text, ids in groups.items():
        for i in ids:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(ids), len(ids), i == max(ids))
            assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_rows_without_ids_and_repeated_rows(documents):
    got = e.exact_groups(documents([(None, "a"), (1, "b"), (1, "b"), (None, "b")])).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in got) == [
        (0, 0, 1, True), (0, 1, 3, False), (1, 1, 3, True), (1, 1, 3, True)]


def test_copies_go_and_columns_stay(documents):
    docs = documents(["one", "ONE", "two", None, ""])
    kept = e.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 4]
    assert e.exact_groups(documents([])).count() == 0


def test_cuts_follow_the_content():
    text = long_text(2)
    chunks = []
    for t in (text, "some new words at the start " + text):
        data, at = text_bytes(pa.array([t]))
        cuts = e.cut_points(data, at)
        assert cuts[0][0] == 0 and cuts[-1][1] == len(data) and all(a[1] == b[0] for a, b in zip(cuts, cuts[1:]))
        chunks.append({data[a:b].tobytes() for a, b in cuts})
    assert len(chunks[0] & chunks[1]) > 0.7 * len(chunks[0])
    assert np.mean([len(c) for c in chunks[0]]) < e.MOST
