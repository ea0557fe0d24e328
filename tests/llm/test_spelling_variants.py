"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import itertools

from barlake.llm import spelling_variants
from barlake.sources.lake import materialize


def _near(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def _all_pairs(counts: dict[str, int]) -> dict[str, tuple]:
    near = {a: [b for b in counts if _near(a, b)] for a in counts}
    best = {a: min(b, key=lambda w: (-counts[w], w)) for a, b in near.items() if b}
    form = {a: b for a, b in best.items() if counts[b] >= 2 * counts[a]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {a: (form.get(a), root(a), counts[a], len(near[a]), counts.get(form.get(a))) for a in counts}


def _forms(spark, counts: dict[str, int]) -> dict[str, tuple]:
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(5)
    got = spelling_variants.variant_forms(words).collect()
    assert len(got) == len(counts)
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got}


def test_equals_all_pairs_on_crowded_words(spark):
    """All words of two letters lie close together, with runs of equal letters and every length."""
    words = ["".join(w) for k in (5, 6, 7) for w in itertools.product("ab", repeat=k)] + ["señor", "señora", "senor", "ßßßßß", "ßßßßßß"]
    counts = {w: 1 + (i * i * 7919) % 97 for i, w in enumerate(words)}
    assert _forms(spark, counts) == _all_pairs(counts)


def test_chains_of_forms_end_at_their_root(spark):
    chain = ["aaaaaaaa", "aaaaaaab", "aaaaaabb", "aaaaabbb", "aaaabbbb", "aaabbbbb", "aabbbbbb"]
    counts = {w: 3 * 2**k for k, w in enumerate(chain)}
    got = _forms(spark, counts)
    assert got == _all_pairs(counts)
    assert {r[1] for r in got.values()} == {chain[-1]}
    ties = {"kitten": 3, "mitten": 6, "bitten": 6}
    assert _forms(spark, ties)["kitten"][0] == "bitten"


def test_words_of_texts(documents):
    texts = ["Ünder UNDER under", "x1y under_score don't", None, "", "ab " * 50_000 + "under", "under", "under×÷"]
    runs = spelling_variants.letter_runs(documents(texts))
    counts = {r.word: r.n for r in spelling_variants.vocabulary(runs, min_length=2, min_count=1).collect()}
    assert counts == {"Ünder": 1, "under": 5, "under×÷": 1, "score": 1, "don": 1, "ab": 50_000}
    assert runs.columns == ["doc_id", "lang", "source", "n_chars", "word"]
    nothing = spelling_variants.vocabulary(spelling_variants.letter_runs(documents([None, "", "1 2"])))
    assert spelling_variants.variant_forms(nothing).collect() == []


def test_chunks_are_never_broadcast(spark):
    """A small stored vocabulary has many chunks, which must not be gathered in the driver."""
    words = materialize(spark.createDataFrame([("abcde", 9), ("abcdf", 3)], "word string, n long"))
    plan = spark._jvm.PythonSQLUtils.explainString(spelling_variants.near_pairs(words)._jdf.queryExecution(), "simple")
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
