"""Toxicity scores from class-conditional Kneser-Ney models of word pairs.

One model learns from toxic texts and one from ordinary texts.  Both discount
the pairs they have seen.  What is left goes to the pairs of both classes
together, then to how many different words each word follows in the class, and
last to the rare words of both.  The evidence of a word is the difference of
its two log-likelihoods.  Beside it stands the word's own share of toxic
occurrences, which counts for less the fewer there are, so that rare words of
toxic texts tell without those that one class has by chance.

A logistic curve turns both into a score.  It weighs evidence by its strength,
and is fitted on all labelled texts, each seen by models of the other parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.arrow_text import ALPHANUMERIC, Words, annotate, slices, split_words
from barlake.sources.lake import materialize

#: Labelled texts of each class to learn from at most, taken by a checksum of their ids.
SAMPLE_TEXTS = 4_000
#: Parts of them; the curve learns from each part what models of the others say.
PARTS = 4
#: Taken from each count, so that what was seen once counts as not seen.
DISCOUNT = 1
#: Evidence of a word from which on the curve gives it another weight.
LEVELS = (0, 1, 2, 3)
#: Occurrences of a word that weigh as much as the toxic share of all words.
SUPPORT = 1
#: Different words before a word, up to which it counts as rare.
RARE = 3
#: The columns of pair counts.
CLASSES = ("toxic", "ordinary")
#: The word before a text's first.
OPENING = np.uint64(0)


def discounted(n: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """The discounted shares of counts in their contexts' totals."""
    return np.maximum(n - DISCOUNT, 0) / np.maximum(total, 1)


def left_over(kinds: np.ndarray | int, total: np.ndarray | int) -> np.ndarray:
    """What contexts with so many different words leave to a shorter context."""
    return np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1)


def word_pairs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The word before each word, and the word."""
    before = np.concatenate([[OPENING], words.hash[:-1]])[:len(words.hash)]
    before[words.first[:-1][words.counts > 0]] = OPENING
    return before, words.hash


def pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return before * np.uint64(0x9E3779B97F4A7C15) + word


def pair_counts(labelled: DataFrame) -> DataFrame:
    """(before, word, toxic_0, ordinary_0, toxic_1, ...): how often each pair of words occurs in either class of each part."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, lambda b: b.column(0)):
                words = split_words(part.column(0), ALPHANUMERIC)
                group = part.column(1).to_numpy(zero_copy_only=False)[words.doc]
                before, word = word_pairs(words)
                _, first, n = np.unique(pair_keys(before, word) * np.uint64(2 * PARTS) + group.astype(np.uint64),
                                        return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (group[first], before[first].view(np.int64), word[first].view(np.int64), n)],
                    ["group", "before", "word", "n"])

    group = (2 * F.col("part") + 1 - F.col("toxic")).cast("long").alias("group")
    pairs = labelled.select("text", group).mapInArrow(count, "group long, before long, word long, n long")
    return pairs.groupBy("before", "word").agg(*(
        F.sum(F.when(F.col("group") == 2 * k + i, F.col("n")).otherwise(0)).alias(f"{c}_{k}")
        for k in range(PARTS) for i, c in enumerate(CLASSES)))


def counts_of(pairs: DataFrame, parts: list[int]) -> DataFrame:
    """(before, word, toxic, ordinary): the pairs that occur in some parts."""
    total = [sum((F.col(f"{c}_{k}") for k in parts), F.lit(0)).alias(c) for c in CLASSES]
    return pairs.select("before", "word", *total).filter("toxic + ordinary > 0")


def columns(df: DataFrame) -> dict[str, np.ndarray]:
    got = df.toArrow()
    return {name: got.column(name).to_numpy() for name in got.column_names}


def log_odds(share: np.ndarray | float) -> np.ndarray:
    return np.log(share) - np.log1p(-share)


class Evidence:
    """log P(word | before, toxic) - log P(word | before, ordinary) for any two words, and the log odds of each word's own share."""

    def __init__(self, pairs: DataFrame):
        """Learn from ``pairs`` (before, word, toxic, ordinary).

        A pair seen once has only what its context leaves over, like one never
        seen, so it counts in the totals of its words but is not held itself.
        """
        kinds = [F.count_if(F.col(c) > 0).alias(f"{c}_kinds") for c in CLASSES]
        after = columns(pairs.groupBy("before").agg(*(F.sum(c).alias(c) for c in CLASSES), *kinds, F.count("*").alias("kinds")))
        own = columns(pairs.groupBy("word").agg(*(F.sum(c).alias(c) for c in CLASSES), *kinds))
        held = columns(pairs.filter(F.col("toxic") + F.col("ordinary") > DISCOUNT))
        hashes = lambda table, name: table[name].view(np.uint64)
        self.words = np.unique(np.concatenate([hashes(after, "before"), hashes(own, "word")]))

        def per_word(table: dict[str, np.ndarray], key: str, name: str) -> np.ndarray:
            out = np.zeros(len(self.words), np.int64)
            out[np.searchsorted(self.words, hashes(table, key))] = table[name]
            return out

        order = np.argsort(pair_keys(hashes(held, "before"), hashes(held, "word")))
        before, word = (hashes(held, name)[order] for name in ("before", "word"))
        self.keys = pair_keys(before, word)
        v, w = np.searchsorted(self.words, before), np.searchsorted(self.words, word)
        follows = {c: per_word(own, "word", f"{c}_kinds") for c in CLASSES}
        # What a class has not seen is expected to be rare, so a frequent word of the other class gets no more.
        shared = np.minimum(sum(follows.values()), RARE) + 1.0
        shared /= shared.sum()
        totals = {c: per_word(after, "before", c) for c in CLASSES}
        both = sum(totals.values())
        seen = discounted((held["toxic"] + held["ordinary"])[order], both[v])
        escape = left_over(per_word(after, "before", "kinds"), both)
        pair, alone, left = [], [], []
        for c in CLASSES:
            total = follows[c].sum()
            alone.append(discounted(follows[c], total) + left_over(np.count_nonzero(follows[c]), total) * shared)
            left.append(left_over(per_word(after, "before", f"{c}_kinds"), totals[c]))
            pair.append(discounted(held[c][order], totals[c][v]) + left[-1][v] * (seen + escape[v] * alone[-1][w]))
        self.pair, self.word, self.escape = (np.log(a) - np.log(b) for a, b in (pair, alone, left))
        toxic, ordinary = (per_word(own, "word", c) for c in CLASSES)
        usual = (toxic.sum() + 1) / (toxic.sum() + ordinary.sum() + 2)
        self.share = log_odds((toxic + SUPPORT * usual) / (toxic + ordinary + SUPPORT)) - log_odds(usual)

    @staticmethod
    def _found(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(keys):
            return np.zeros(len(wanted), bool), np.zeros(len(wanted))
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return keys[at] == wanted, values[at]

    def per_word(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The evidence of each word of some texts after the one before, and by its own share."""
        before, word = word_pairs(words)
        distinct, where = np.unique(np.append(word, OPENING), return_inverse=True)
        place = lambda values: np.multiply(*self._found(self.words, values, distinct))
        out = place(self.word)[where[:-1]]
        back = np.concatenate([where[-1:], where[:-2]])[:len(word)]
        back[before == OPENING] = where[-1]
        out = out + place(self.escape)[back]
        seen, value = self._found(self.keys, self.pair, pair_keys(before, word))
        return np.where(seen, value, out), place(self.share)[where[:-1]]

    def of(self, texts: pa.Array) -> np.ndarray:
        """What the curve weighs, for each text: its length, and its evidence beyond each level."""
        words = split_words(texts, ALPHANUMERIC)
        out = [np.ones(len(texts)), np.log1p(words.counts) / 3]
        for evidence in self.per_word(words):
            for level in LEVELS:
                beyond = np.sign(evidence) * np.maximum(np.abs(evidence) - level, 0)
                sums = np.diff(np.concatenate([[0], np.cumsum(beyond)])[words.first])
                out.append(sums / np.sqrt(np.maximum(words.counts, 1)))
        return np.stack(out, 1)


def fit_curve(x: np.ndarray, toxic: np.ndarray, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression with a small ridge, by Newton's method."""
    weights, ridge = np.zeros(x.shape[1]), 0.1 * np.eye(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        weights = weights + np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + ridge, x.T @ (toxic - p) - ridge @ weights)
    return weights


def learn(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> tuple[Evidence, np.ndarray]:
    """The evidence and curve learned from the texts of ``docs`` that ``labels`` (doc_id, toxic) marks 0 or 1."""
    order = F.crc32(F.concat(F.lit("sample"), F.col("doc_id").cast("string")))
    marked = labels.filter("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("long").alias("toxic"))
    picked = None
    for label in (0, 1):
        own = marked.filter(F.col("toxic") == label).distinct().orderBy(order, "doc_id").limit(sample_texts)
        picked = own if picked is None else picked.union(own)
    # At most 2 * sample_texts ids.
    sample = materialize(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").withColumn("part", order % PARTS))
    pairs = materialize(pair_counts(sample))
    x, toxic = [np.zeros((0, 2 + 2 * len(LEVELS)))], [np.zeros(0)]
    for part in range(PARTS):
        shared = docs.sparkSession.sparkContext.broadcast(Evidence(counts_of(pairs, [k for k in range(PARTS) if k != part])))
        seen = annotate(sample.filter(F.col("part") == part), lambda texts: {"x": list(shared.value.of(texts))}, "x array<double>")
        for row in seen.select("row.toxic", "found.x").collect():
            x.append(np.array([row.x]))
            toxic.append(np.array([row.toxic]))
        shared.destroy()
    return Evidence(counts_of(pairs, list(range(PARTS)))), fit_curve(np.concatenate(x), np.concatenate(toxic))


def score_toxicity(docs: DataFrame, learned: tuple[Evidence, np.ndarray]) -> DataFrame:
    """``row`` with ``found.score``, from 0 to 1, for each whole text.

    A null text counts as empty; a text without words gets the score of no
    evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learned)

    def found(texts: pa.Array) -> dict[str, object]:
        evidence, weights = shared.value
        return {"score": 1 / (1 + np.exp(-np.clip(evidence.of(texts) @ weights, -30, 30)))}

    return annotate(docs, found, "score double")
