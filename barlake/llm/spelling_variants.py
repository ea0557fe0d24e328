"""Grouping of spelling variants: words that one inserted, deleted or replaced letter turns into each other.

Candidates come from asymmetric chunks.  One word contributes two disjoint
chunks, its halves; the other contributes its positional grams of that length.
One edit leaves a half as it was, at the same place or shifted by one, so every
near pair meets on a half.  Halves alone are poor keys: thousands of words share
a frequent beginning.  What is left of two words that share a half differs by
one edit again, so the rule is applied a second time to the rest, and a key is a
half and a half of the rest: the word without one of four blocks.  The work then
grows with the words, not with the square of those that share a half.

A word's form is its most frequent near word if that is at least ``RATIO`` times
as frequent as the word.  Counts at least double from form to form, so chains
are short, and pointer jumping finds all their ends in a few joins.

Every join merges sorted sides.  The words are few bytes as a stored table, but
their chunks are many times as many, so a join planned by the table's size would
gather all of them in the driver to broadcast them.

Everything is DataFrame functions.  Letters are code points.  NULL and empty
texts have no words; repeated rows count again; among near words with the same
count the smallest by code point is the form; an empty table has no words.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.sources.lake import materialize

#: Letters of words: A to Z in either case and the Latin-1 letters from U+00C0 on.
LETTERS = r"A-Za-z\x{00C0}-\x{00FF}"

MIN_LENGTH = 5
MIN_COUNT = 3
RATIO = 2

BLOCKS = 4


def letter_runs(texts: DataFrame, column: str = "text", min_length: int = 1) -> DataFrame:
    """Every run of at least ``min_length`` letters as ``word``, A-Z lower-cased, beside the other columns."""
    lower = F.translate(column, string.ascii_uppercase, string.ascii_lowercase)
    runs = F.regexp_extract_all(lower, F.lit(f"([{LETTERS}]{{{min_length},}})"), F.lit(1))
    return texts.select(*[F.col(f"`{c}`") for c in texts.columns if c != column], F.explode(runs).alias("word"))


def vocabulary(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """Words of at least ``min_length`` letters and their counts ``n``, at least ``min_count``."""
    long = words.filter(F.char_length("word") >= min_length)
    return long.groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_count)


def _bound(block: Column | int, length: Column) -> Column:
    """Letters before ``block``, for a word of ``length`` letters cut into four: halves, and halves of them."""
    return F.floor(length * block / BLOCKS).cast("int")


def _without(word: Column, block: Column, length: Column, shift: int) -> Column:
    """``word`` without a block, as seen from words of ``length`` letters, which is ``shift`` fewer than it has."""
    return F.concat_ws(" ", F.substring(word, F.lit(1), _bound(block, length)),
                       F.substring(word, _bound(block + 1, length) + 1 + shift, length))


def near_pairs(words: DataFrame) -> DataFrame:
    """Each pair of ``word``s at edit distance one, once: ``a`` and ``b``, with their counts ``a_n`` and ``b_n``.

    Of two words of the same length the smaller is ``a``; else the shorter.  A
    replaced letter lies in one block, so such a pair meets once.  An inserted
    letter can be seen in several blocks, as in a run of equal letters; the
    first of them counts.
    """
    word, size = F.col("word"), F.char_length("word")
    blocks = F.explode(F.array(*[F.lit(k) for k in range(BLOCKS)]))
    cut = words.select("word", "n", blocks.alias("block"))
    chunks = cut.select(F.col("word").alias("a"), F.col("n").alias("a_n"), "block", size.alias("length"),
                        _without(word, F.col("block"), size, 0).alias("rest"))
    grams = cut.select(F.col("word").alias("b"), F.col("n").alias("b_n"), "block", F.explode(F.array(
        *[F.struct((size - shift).alias("length"), F.lit(shift).alias("shift"),
                   _without(word, F.col("block"), size - shift, shift).alias("rest")) for shift in (0, 1)])).alias("g"))
    grams = grams.select("b", "b_n", "block", "g.*")
    start = _bound(F.col("block"), F.col("length"))
    seen_before = (F.col("block") > 0) & (F.substring("a", start + 1, F.col("length"))
                                          == F.substring("b", start + 2, F.col("length")))
    same_length = F.col("shift") == 0
    met = chunks.join(grams.hint("merge"), ["length", "block", "rest"]).filter(
        F.when(same_length, F.col("a") < F.col("b")).otherwise(~seen_before))
    return met.filter(F.levenshtein("a", "b", 1) == 1).select("a", "a_n", "b", "b_n")


def variant_forms(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """Each word with its form, the end of its chain of forms and the number of its near words.

    ``words`` holds each ``word`` once with its count ``n``.  Output: word, form, root, n, n_near, form_n.
    """
    words = materialize(words.select("word", "n"))
    both = F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
                             F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n"))))
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near").alias("word")))
    near = near_pairs(words).select(both.alias("p")).select("p.*").groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    is_form = -F.col("best.minus_n") >= F.col("n") * ratio
    forms = materialize(words.join(near.hint("merge"), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.word")).alias("form"),
        F.when(is_form, -F.col("best.minus_n")).alias("form_n")))
    roots = chain_ends(forms.filter(F.col("form").isNotNull()).select("word", F.col("form").alias("root")))
    return forms.join(roots.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def chain_ends(links: DataFrame) -> DataFrame:
    """Follow ``word`` to ``root`` links to their ends; each join doubles the distance covered."""
    while True:
        beyond = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = materialize(links.join(beyond.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                       F.col("next").isNotNull().alias("moved")))
        if links.filter("moved").isEmpty():
            return links.select("word", "root")
        links = links.select("word", "root")
