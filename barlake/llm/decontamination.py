"""Benchmark decontamination: find benchmark passages inside training documents.

A window is a run of ``size`` words of a benchmark item, or the whole item if
it is shorter.  The distinct windows form a hash set that is broadcast; each
document's word windows are looked up in it, and the words of every hit are
compared with the benchmark's own.  A set of more than ``block_windows``
windows is broadcast in blocks, one after another, so no task or driver ever
holds more than a block.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.arrow_text import ALPHANUMERIC, Words, annotate, join_runs, shingles, split_words

WINDOW = 10
#: Windows in a broadcast block: some 100 bytes each.
BLOCK_WINDOWS = 500_000

_FOUND = "n_words long, covered array<struct<start:long,end:long>>, items array<string>"


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """Distinct (window, item): the window's words with single spaces, and the item's id as text."""

    def found(texts: pa.Array) -> dict[str, object]:
        words = split_words(texts, ALPHANUMERIC)
        out = []
        for first, last in zip(words.first, words.first[1:]):
            own = [words.text(i).decode() for i in range(first, last)]
            out.append([" ".join(own[i:i + size]) for i in range(max(len(own) - size, 0) + 1)] if own else [])
        return {"windows": out}

    item = F.coalesce(F.col("row.item_id").cast("string"), F.lit(""))
    return (annotate(benchmark.select("item_id", "text"), found, "windows array<string>")
            .select(F.explode("found.windows").alias("window"), item.alias("item")).distinct())


@dataclass
class WindowSet:
    """Distinct windows sorted by hash, their words, and the items that hold each."""

    hashes: np.ndarray
    lengths: np.ndarray  # words in each window
    words: Words
    first: np.ndarray  # each window's first word
    items: list[list[str]]
    longest_tie: int  # most windows with one hash

    @classmethod
    def of(cls, items: dict[str, list[str]]) -> WindowSet:
        words = split_words(pa.array(list(items), pa.string()), ALPHANUMERIC)
        lengths, hashes = words.counts, np.zeros(len(items), np.uint64)
        for size in np.unique(lengths):
            at, code = shingles(words, int(size))
            whole = np.isin(at, words.first[:-1][lengths == size])
            hashes[words.doc[at[whole]]] = code[whole]
        order = np.argsort(hashes, kind="stable")
        held = list(items.values())
        ties = np.unique(hashes, return_counts=True)[1].max(initial=0)
        return cls(hashes[order], lengths[order], words, words.first[:-1][order], [held[i] for i in order], int(ties))

    def hits(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Each occurrence of a window: its first word in the texts, and the window."""
        places, windows = [], []
        seen = np.zeros(1 << 20, bool)
        seen[self.hashes & np.uint64(len(seen) - 1)] = True
        for size in np.unique(self.lengths):
            at, code = shingles(words, int(size))
            maybe = seen[code & np.uint64(len(seen) - 1)]
            at, code = at[maybe], code[maybe]
            low = np.searchsorted(self.hashes, code)
            for step in range(self.longest_tie):
                which = np.minimum(low + step, len(self.hashes) - 1)
                same = (self.hashes[which] == code) & (self.lengths[which] == size)
                a, w = at[same], which[same]
                equal = _same_words(words, a, self.words, self.first[w], int(size))
                places.append(a[equal])
                windows.append(w[equal])
        none = np.zeros(0, np.int64)
        return np.concatenate([none, *places]), np.concatenate([none, *windows])


def _same_words(a: Words, i: np.ndarray, b: Words, j: np.ndarray, size: int) -> np.ndarray:
    """Whether the ``size`` words of ``a`` from each ``i`` are those of ``b`` from each ``j``."""
    i, j = ((x[:, None] + np.arange(size)).ravel() for x in (i, j))
    length, other = a.end[i] - a.start[i], b.end[j] - b.start[j]
    same = length == other
    own = np.flatnonzero(same)
    if len(own):
        differs = join_runs(a.data, a.start[i[own]], length[own]) != join_runs(b.data, b.start[j[own]], length[own])
        begins = np.cumsum(length[own]) - length[own]
        same[own] = ~np.logical_or.reduceat(differs, begins)
    return same.reshape(-1, size).all(axis=1)


def mark_contamination(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW,
                       block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """``row`` with ``found``: number of words, runs of words inside benchmark windows, and the items they are from.

    Words are runs of letters, digits and non-ASCII characters, after
    lower-casing A-Z.  ``covered`` holds disjoint word ranges, ends exclusive.
    A null text has no words and no hits; an item without words is never
    found, a null item id counts as an empty one, and repeated items count
    once.
    """
    spark = docs.sparkSession
    windows = benchmark_windows(benchmark, size).persist(StorageLevel.DISK_ONLY)
    blocks = max(1, -(-windows.count() // block_windows))
    block = F.pmod(F.xxhash64("window", "item"), F.lit(blocks))
    marked = None
    for k in range(blocks):
        items: dict[str, list[str]] = {}
        for window, item in windows.filter(block == k).toLocalIterator():
            items.setdefault(window, []).append(item)
        held = spark.sparkContext.broadcast(WindowSet.of(items))

        def found(texts: pa.Array, held=held) -> dict[str, object]:
            words = split_words(texts, ALPHANUMERIC)
            at, window = held.value.hits(words)
            edge = np.zeros(len(words.hash) + 1, np.int64)
            np.add.at(edge, at, 1)
            np.add.at(edge, at + held.value.lengths[window], -1)
            inside = np.cumsum(edge) > 0
            covered: list[list[dict[str, int]]] = [[] for _ in range(len(texts))]
            items: list[set[str]] = [set() for _ in range(len(texts))]
            doc = words.doc
            for d in np.unique(doc[at]):
                first, last = words.first[d], words.first[d + 1]
                turns = np.flatnonzero(np.diff(np.concatenate([[False], inside[first:last], [False]]).astype(np.int8)))
                covered[d] = [{"start": int(a), "end": int(b)} for a, b in zip(turns[::2], turns[1::2])]
            for d, w in {*zip(doc[at].tolist(), window.tolist())}:
                items[d].update(held.value.items[w])
            return {"n_words": words.counts, "covered": covered, "items": [sorted(x) for x in items]}

        if marked is None:
            marked = annotate(docs, found, _FOUND)
        else:  # The next block reads what the last has marked.
            before = marked.select("row.*", F.col("found").alias("__before")).checkpoint()
            row = F.struct(*[F.col(f"row.`{c}`") for c in docs.columns])
            marked = annotate(before, found, _FOUND).select(row.alias("row"), F.struct(
                "found.n_words", _merged(F.col("row.__before.covered"), F.col("found.covered")).alias("covered"),
                F.array_sort(F.array_union("row.__before.items", "found.items")).alias("items")).alias("found"))
    windows.unpersist()
    return marked


def _merged(a, b):
    """Disjoint ranges in order that cover what the ranges of either side cover."""

    def add(done, x):
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], x["end"]).alias("end"))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= x["start"]),
                      F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined))
                      ).otherwise(F.concat(done, F.array(x)))

    return F.aggregate(F.array_sort(F.concat(a, b)), F.array().cast("array<struct<start:long,end:long>>"), add)


def hit_words(covered):
    """Words inside the ranges of ``covered``."""
    return F.aggregate(covered, F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark window."""
    return mark_contamination(docs, benchmark, size).filter(F.size("found.covered") == 0).select("row.*")
