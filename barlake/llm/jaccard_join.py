"""Similarity join on word shingles with signature trees.

Texts that may be alike are brought together by minimum hashes of their
shingle sets.  Each group of them is a signature tree: a leaf has a bitmap of
one text's shingles, and a node above combines the bitmaps by OR and keeps the
range of set sizes.  Two nodes are traversed together only while the shingles
that they could share at most suffice for a link, so unlike texts are ruled
out many at a time; at the leaves the count is exact.

A pair at the threshold meets in none of the groups with probability below
1e-7, a closer pair far more rarely.  Equal sets are one leaf.  A first round
links each group's members to its smallest id in parts of a bounded size; the
second compares only texts that are still in different components, again in
bounded parts, however many unlike texts have a key in common.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.arrow_text import SPACED, annotate, mix, shingles, split_words
from barlake.sources.lake import materialize

SHINGLE = 5
#: Percent of the union that two sets must share.
SIMILARITY = 75
#: Minimum hashes that a group key joins, and group keys of each set; the first round uses the first few.
ROWS, BANDS, FIRST_BANDS = 3, 32, 4
#: Members of a group in one block; a tree holds two blocks.
PART = 1_000
#: Bytes of bitmaps compared at a time.
COMPARED_BYTES = 16 << 20

_ODD = mix(np.arange(1, ROWS * BANDS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle, without words none."""
    words = split_words(texts, SPACED)
    at, code = shingles(words, SHINGLE)
    first = np.searchsorted(at, words.first)
    out = [np.unique(code[a:b]) for a, b in zip(first, first[1:])]
    for size in range(1, SHINGLE):
        at, code = shingles(words, size)
        for d in np.flatnonzero(words.counts == size):
            out[d] = code[np.searchsorted(at, words.first[d])][None]
    return out


def sketches(docs: DataFrame) -> DataFrame:
    """doc_id, number of shingles, a digest of the set, and its group keys, for each row."""

    def found(texts: pa.Array) -> dict[str, object]:
        sets = shingle_sets(texts)
        size = np.array([len(s) for s in sets])
        full = np.flatnonzero(size)
        keys = np.zeros((len(sets), BANDS), np.uint64)
        if len(full):
            codes, begins = np.concatenate(sets), (np.cumsum(size) - size)[full]
            for k, odd in enumerate(_ODD):
                band = k // ROWS
                keys[full, band] = mix(keys[full, band] + np.minimum.reduceat(codes * odd, begins) + np.uint64(band))
        return {"n": size, "digest": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                "keys": list(keys.view(np.int64))}

    return annotate(docs.select("doc_id", "text"), found, "n long, digest binary, keys array<long>").select(
        "row.doc_id", "found.*")


class Tree:
    """A signature tree over sets, and the components that links have joined so far."""

    def __init__(self, sets: list[np.ndarray], components: np.ndarray):
        order = np.lexsort(([len(s) for s in sets], components))
        self.order = order
        size = np.array([len(sets[i]) for i in order])
        tokens, where, times = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True, return_counts=True)
        shared = times > 1  # a shingle of one set can't be in two
        bit = np.cumsum(shared) - 1
        wide = np.zeros((len(sets), -(-max(int(shared.sum()), 1) // 64) * 64), bool)
        of = np.repeat(np.arange(len(sets)), size)
        wide[of[shared[where]], bit[where[shared[where]]]] = True
        self.label = np.unique(components[order], return_inverse=True)[1]
        self.levels = [(np.packbits(wide, axis=1).view(np.uint64), size, size)]
        while len(self.levels[-1][0]) > 1:
            bits, low, high = self.levels[-1]
            pairs = np.arange(0, len(bits), 2)
            self.levels.append((np.bitwise_or.reduceat(bits, pairs), np.minimum.reduceat(low, pairs),
                                np.maximum.reduceat(high, pairs)))

    def possible(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether nodes ``a`` and ``b`` could hold a link; at the leaves, whether they do."""
        bits, low, high = self.levels[level]
        most = np.minimum(high[a], high[b])
        least = (SIMILARITY * (low[a] + low[b]) + 99 + SIMILARITY) // (100 + SIMILARITY)
        out = most >= least
        rows = np.flatnonzero(out)
        step = max(1, COMPARED_BYTES // (8 * bits.shape[1]))
        for k in range(0, len(rows), step):
            own = rows[k:k + step]
            out[own] = np.bitwise_count(bits[a[own]] & bits[b[own]]).sum(1, dtype=np.int64) >= least[own]
        return out

    def apart(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether two nodes hold members of different components."""
        begins = np.arange(0, len(self.label), 1 << level)
        low, high = np.minimum.reduceat(self.label, begins), np.maximum.reduceat(self.label, begins)
        return (low[a] != high[a]) | (low[b] != high[b]) | (low[a] != low[b])

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        for x, y in zip(a, b):
            if self.label[x] != self.label[y]:
                self.label[self.label == self.label[y]] = self.label[x]

    def join(self) -> np.ndarray:
        """The component of each set, once all links are found."""
        # Most groups are copies of one text: what is like the first member needs no traversal.
        rest = np.arange(1, len(self.label))
        first = np.zeros_like(rest)
        same = self.possible(0, first, rest)
        self.link(first[same], rest[same])
        top = len(self.levels) - 1
        waiting = [(top, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while waiting:
            level, a, b = waiting.pop()
            if len(a) > 4096:
                waiting += [(level, a[4096:], b[4096:])]
                a, b = a[:4096], b[:4096]
            keep = self.apart(level, a, b)
            a, b = a[keep], b[keep]
            keep = self.possible(level, a, b)
            a, b = a[keep], b[keep]
            if level == 0:
                self.link(a, b)
            elif len(a):
                a, b = (np.concatenate(x) for x in ((2 * a, 2 * a, 2 * a + 1, 2 * a + 1), (2 * b, 2 * b + 1, 2 * b, 2 * b + 1)))
                keep = (a <= b) & (b < len(self.levels[level - 1][0]))
                if level == 1:
                    keep &= a < b
                waiting.append((level - 1, a[keep], b[keep]))
        out = np.empty_like(self.label)
        out[self.order] = self.label
        return out


def tree_links(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b), b the smaller, that join what is alike in each group of ``members`` (part, id, component)."""

    def join(group: pd.DataFrame) -> pd.DataFrame:
        tree = Tree([np.frombuffer(s, np.uint64) for s in group["set"]], group["component"].to_numpy())
        least = group["id"].groupby(tree.join()).transform("min")
        found = pd.DataFrame({"a": group["id"], "b": least})
        return found[found.a > found.b].drop_duplicates()

    return members.join(sets, "id").groupBy("part").applyInPandas(join, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """(id, component): the smallest id reachable over ``links`` (a, b), for every id that has a link.

    Each round hooks all larger neighbours of an id onto its smallest one, then
    the id and its smaller neighbours, until only stars are left.
    """
    pair = lambda a, b: (F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    links = materialize(links.select(*pair("a", "b")).filter("a <> b").distinct())
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.filter("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a")
        links = materialize(smaller.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)
                            .filter("a <> b").distinct())
        new = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        state = new


def _parts(members: DataFrame) -> DataFrame:
    """Members split into parts of about two ``PART`` at most, so that each ``loose`` one meets all others of its group.

    Both the loose members and the rest are cut into blocks.  A part is a block
    of each, or two blocks of loose members.  ``count`` and ``n_loose`` are the
    sizes of the member's group.
    """
    blocks = lambda n: F.greatest(F.ceil(n / PART), F.lit(1)).cast("int")
    # A few loose members are cheap to copy, so the rest is cut smaller then.
    few = F.col("n_loose") <= PART
    fixed, loose = blocks(F.col("count") - F.when(few, 1).otherwise(F.col("n_loose"))), blocks(F.col("n_loose"))
    own = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    upto = lambda n: F.sequence(F.lit(0), n - 1)
    part = lambda kind, x, y: F.struct(F.lit(kind).alias("kind"), x.alias("x"), y.alias("y"))
    meets_fixed = F.transform(upto(fixed), lambda k: part(0, k, own(loose)))
    meets_loose = F.transform(F.filter(upto(loose), lambda k: k != own(loose)),
                              lambda k: part(1, F.least(k, own(loose)), F.greatest(k, own(loose))))
    meets = F.when(F.col("loose"), F.concat(meets_fixed, meets_loose)).otherwise(
        F.transform(upto(loose), lambda k: part(0, own(fixed), k)))
    return members.select("key", "id", "component", F.explode(meets).alias("k")).select(
        F.struct("key", "k").alias("part"), "id", "component")


def similar_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable by links), for each row of ``docs``.

    A text's set has the distinct runs of five words; words are separated by
    ASCII white space, after lower-casing A-Z.  Two texts link when they share
    75 % of the union of their sets.  A text without words links with nothing,
    and neither does a row without an id.  Rows that share an id are one
    document with several texts.
    """
    own = materialize(sketches(docs))
    classes = materialize(own.filter("n > 0 and doc_id is not null").groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.any_value("keys").alias("keys")))
    keys = classes.select("id", F.posexplode("keys").alias("band", "key"))
    groups = keys.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high"),
                                     F.count("*").alias("count")).filter("low < high")
    keys = materialize(keys.join(groups, "key"))
    alike = docs.select("doc_id", "text").join(keys.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    found = annotate(alike, lambda texts: {"set": [s.tobytes() for s in shingle_sets(texts)]}, "set binary")
    sets = materialize(found.select(F.col("row.doc_id").alias("id"), "found.set").filter("length(set) > 0"))

    first = keys.filter(F.col("band") < FIRST_BANDS).withColumns(
        {"component": F.col("id"), "loose": F.col("id") == F.col("low"), "n_loose": F.lit(1)})
    links = materialize(tree_links(_parts(first), sets))
    joined = components(links)
    keys = keys.join(joined, "id", "left").withColumn("component", F.coalesce("component", "id"))
    main = keys.groupBy("key", "component").count().groupBy("key").agg(
        F.max_by("component", F.struct("count", "component")).alias("main"), (F.sum("count") - F.max("count")).alias("n_loose"))
    apart = keys.join(main.filter("n_loose > 0"), "key").withColumn("loose", F.col("component") != F.col("main"))
    more = tree_links(_parts(apart), sets)
    joined = components(links.union(more))
    labels = classes.select("digest", "id").join(joined, "id", "left").select(
        "digest", F.coalesce("component", "id").alias("component"))
    return own.join(labels, "digest", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when((F.col("n") > 0) & F.col("doc_id").isNotNull(), F.col("component")).otherwise(F.col("doc_id")).alias("component_id"))
