"""Exact deduplication by content-defined chunk recipes.

A text is cut where a hash of its last bytes has a given form, so equal
passages are cut alike wherever they stand.  Each chunk is known by a digest,
and a text's recipe is the ordered list of its chunks' digests.  The contents
behind every digest are compared once, after each batch and each task has
dropped its own repeats; then only recipes are grouped and joined, and long
texts do not move again.
"""

from __future__ import annotations

import hashlib
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.arrow_text import LOWER, annotate, hash_runs, text_bytes
from barlake.sources.lake import materialize

DIGEST_BYTES = 16
#: A cut needs this many trailing bytes; chunks have LEAST to MOST bytes, and LEAST + EVERY on average.
REACH, LEAST, EVERY, MOST = 32, 4 << 10, 8 << 10, 64 << 10


def cut_points(data: np.ndarray, at: np.ndarray) -> list[tuple[int, int]]:
    """The chunks of texts that lie in ``data`` from each offset in ``at`` to the next."""
    ends = np.arange(REACH, len(data) + 1)
    cuts = ends[hash_runs(data, ends - REACH, ends) % np.uint64(EVERY) == 0] if len(data) >= REACH else ends[:0]
    chunks = []
    for first, last in zip(at.tolist(), at[1:].tolist()):
        while last - first > LEAST:
            # A cut within LEAST bytes of the start is passed over, so its hash sees this text only.
            k = np.searchsorted(cuts, first + LEAST)
            cut = min(int(cuts[k]) if k < len(cuts) else last, first + MOST, last)
            chunks.append((first, cut))
            first = cut
        if first < last:
            chunks.append((first, last))
    return chunks


def recipes(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``row`` with ``found``: the recipe and SHA-256 digest of the text, and chunks that are new in their batch.

    A-Z are lower-cased first; null counts as empty, whose recipe is empty.
    """

    def found(texts: pa.Array) -> dict[str, object]:
        data, at = text_bytes(texts)
        data = LOWER[data]
        raw = data.tobytes()
        seen: dict[bytes, bytes] = {}
        recipe: list[list[bytes]] = [[] for _ in range(len(texts))]
        chunks: list[list[dict[str, bytes]]] = [[] for _ in range(len(texts))]
        cuts = cut_points(data, at)
        for (a, b), d in zip(cuts, np.searchsorted(at, [a for a, _ in cuts], "right") - 1):
            own = raw[a:b]
            digest = hashlib.blake2b(own, digest_size=DIGEST_BYTES, salt=seed.to_bytes(8, "big")).digest()
            recipe[d].append(digest)
            if seen.setdefault(digest, own) is own or seen[digest] != own:
                chunks[d].append({"digest": digest, "content": own})
        return {"recipe": [b"".join(r) for r in recipe], "chunks": chunks,
                "text_sha256": [hashlib.sha256(raw[a:b]).hexdigest() for a, b in zip(at, at[1:])]}

    return annotate(docs, found, "recipe binary, text_sha256 string, chunks array<struct<digest:binary,content:binary>>")


def verified(found: DataFrame) -> bool:
    """Whether each chunk digest stands for one content."""
    chunks = found.select(F.explode("found.chunks").alias("c")).select("c.digest", "c.content")
    contents = chunks.groupBy("digest").agg(F.min("content").alias("low"), F.max("content").alias("high"))
    return contents.filter("low <> high").isEmpty()


def exact_groups(docs: DataFrame) -> DataFrame:
    """Documents with equal texts: doc_id, keep_id, group_size, kept and text_sha256, a row for each document.

    Texts are equal when they are identical after lower-casing A-Z; a null text
    equals an empty one.  The largest doc_id of a group stays.  Rows that
    repeat the id that stays all say so; a group without any id keeps its rows.
    """
    docs = docs.select("doc_id", "text")
    seed = next(seed for seed in count() if verified(recipes(docs, seed)))
    rows = materialize(recipes(docs, seed).select("row.doc_id", "found.recipe", "found.text_sha256"))
    groups = rows.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return rows.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts."""
    return keep_ids(docs, exact_groups(docs).filter("kept"))


def keep_ids(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """One row of ``docs`` for each doc_id in ``kept``, nulls included."""
    ids = kept.select(F.col("doc_id").alias("__kept")).distinct()
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    found = packed.join(ids, F.col("row.doc_id").eqNullSafe(F.col("__kept")), "left_semi")
    return found.select("row.*")
