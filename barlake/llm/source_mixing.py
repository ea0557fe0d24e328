"""Mixing the documents of many sources so that each gives its target number of words.

Entropy balancing: of all document rates that meet every source's target, take
those that stay closest, in relative entropy, to taking each document once.
They are ``exp(tilt * size)`` with one tilt for each source, and at most
``MOST_COPIES``.  The tilts minimise a convex dual whose slope is the gap
between the words taken and the target; Newton's method finds them, each step
being one aggregation over the whole corpus and a guard keeping it within the
interval that holds the root.

Rates are then rounded into whole copies.  Documents of one source and size
have one rate, so the whole copies are found for each such group: from large
sizes to small, each group also makes up for the words that rounding the groups
before it has left over or overdrawn.  What remains at the end is a fraction of
a small document.  Within a group the copies go to its documents in the order of
a checksum of their ids, so every run takes the same ones.

Nothing has a row for each document but the last step.  A source's number of
sizes is at most the root of twice its words, whatever its number of documents,
and a large group's documents are ranked in blocks of about ``BLOCK``.

Defined results: NULL and empty texts have no words and are never taken; rows
without a source form one, after all others; rows with equal ids, source and size are
interchangeable; an empty table gives an empty result.  Columns of the input
are kept in the struct ``row``, so none can clash with a result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.session import broadcast_if_small
from barlake.sources.lake import materialize

#: No document is taken more often, so no source gives more than so many times its words.
MOST_COPIES = 3

#: Documents of a group that are ranked together.
BLOCK = 1_000

#: Relative gap to the target at which a tilt is good enough, and the most steps towards it.
PRECISION = 1e-9
MAX_STEPS = 60

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Runs of anything but blanks; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def numbered(keys: DataFrame, order: str) -> DataFrame:
    """``keys`` with ``position``, counted from 0 in the order of a column, NULL last, without one task for all."""
    sliced = materialize(keys.orderBy(F.col(order).asc_nulls_last()).withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33)
    before, offsets = 0, {}
    for r in sorted(sliced.groupBy(part.alias("part")).count().collect()):
        offsets[r.part], before = before, before + r["count"]
    if not offsets:
        return sliced.withColumn("position", F.col("_at")).drop("_at")
    offset = F.element_at(F.create_map(*[F.lit(x).cast("long") for pair in offsets.items() for x in pair]), part)
    return sliced.withColumn("position", F.col("_at").bitwiseAND((1 << 33) - 1) + offset).drop("_at")


def shared_targets(sources: DataFrame, weights: Sequence[float], most: float = MOST_COPIES) -> DataFrame:
    """Adds ``target``: all words shared by ``weight``, none above ``most`` times its source's words.

    ``sources`` needs ``position`` and ``source_size``.  What a source can't take is shared again among the
    others until none is above.  Each round is one aggregation; a source that is full stays full.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("position") % len(weights) + 1).cast("int"))
    sources = sources.withColumn("_weight", weight)
    limit, size, level = F.col("source_size") * float(most), F.col("source_size"), 0.0
    while True:
        full = F.col("_weight") * F.lit(level) >= limit
        r = sources.agg(F.sum(size).alias("all"), F.sum(F.when(full, limit)).alias("full"),
                        F.sum(F.when(~full, F.col("_weight"))).alias("open")).first()
        higher = ((r["all"] or 0) - (r["full"] or 0.0)) / r["open"] if r["open"] else level
        if higher <= level:
            return sources.withColumn("target", F.least(limit, F.col("_weight") * F.lit(level))).drop("_weight")
        level = higher


def balanced_tilts(groups: DataFrame, sources: DataFrame, most: float = MOST_COPIES) -> DataFrame:
    """Each source's ``tilt``, so that its groups' rates give its target.

    ``groups`` holds ``source_id``, ``size`` and ``docs``; ``sources`` ``source_id``, ``docs``, ``source_size`` and ``target``.
    """
    ceiling = math.log(most)
    unit = F.col("source_size") / F.col("source_docs")  # sizes are measured in their source's mean
    full = F.col("target") >= F.col("source_size") * float(most) * (1 - PRECISION)
    state = materialize(sources.filter("source_size > 0").select(
        "source_id", "target", unit.alias("unit"), F.lit(0.0).alias("tilt"), F.lit(-math.inf).alias("low"),
        F.lit(math.inf).alias("high"), full.alias("done"), full.alias("full")))
    for _ in range(MAX_STEPS):
        if state.filter("not done").isEmpty():
            break
        # An exhausted interval keeps its last tilt; a full source takes every document ``most`` times.
        x = F.col("size") / F.col("unit")
        power = F.col("tilt") * x
        rate = F.exp(F.least(power, F.lit(ceiling)))
        taken = groups.join(broadcast_if_small(state.filter("not done")), "source_id").groupBy("source_id").agg(
            F.sum(F.col("docs") * F.col("size") * rate).alias("taken"),
            F.sum(F.when(power < ceiling, F.col("docs") * F.col("size") * rate * x).otherwise(0.0)).alias("slope"))
        gap = F.col("taken") - F.col("target")
        low, high = F.when(gap < 0, F.col("tilt")).otherwise(F.col("low")), F.when(gap > 0, F.col("tilt")).otherwise(F.col("high"))
        step = F.col("tilt") - F.try_divide(gap, F.col("slope"))
        bounded = state.join(taken, "source_id", "left").withColumns({"low": F.when(F.col("done"), F.col("low")).otherwise(low),
                                                                     "high": F.when(F.col("done"), F.col("high")).otherwise(high),
                                                                     "_step": step, "_near": F.abs(gap) <= F.col("target") * PRECISION})
        middle = (F.when(F.col("low") == -math.inf, F.col("high") * 2 - 1).when(F.col("high") == math.inf, F.col("low") * 2 + 1)
                  .otherwise((F.col("low") + F.col("high")) / 2))
        inside = F.col("_step").isNotNull() & (F.col("_step") > F.col("low")) & (F.col("_step") < F.col("high"))
        done = F.col("done") | F.coalesce("_near", F.lit(True))
        state = materialize(bounded.select(
            "source_id", "target", "unit", F.when(done, F.col("tilt")).when(inside, F.col("_step")).otherwise(middle).alias("tilt"),
            "low", "high", done.alias("done"), "full"))
    return state.select("source_id", "unit", "tilt", "full")


def _whole_copies(groups: pd.DataFrame) -> pd.DataFrame:
    """Whole copies for each size of one source, the rounding errors carried from large sizes to small."""
    groups = groups.sort_values("size", ascending=False)
    copies, left = np.zeros(len(groups), np.int64), 0.0
    for k, (size, docs, rate, most) in enumerate(groups[["size", "docs", "rate", "most"]].itertuples(index=False)):
        wanted = docs * rate * size + left
        copies[k] = min(max(math.floor(wanted / size + 0.5), 0), docs * most)
        left = wanted - float(copies[k]) * size
    return groups.assign(copies=copies)[["source_id", "size", "docs", "copies"]]


def mix_sources(docs: DataFrame, weights: Sequence[float], most: int = MOST_COPIES, source: str = "source",
                size: str = "size", key: str = "doc_id") -> DataFrame:
    """Each row as ``row``, beside ``size``, ``source_size``, ``target`` and ``copies``, how often the mix takes it.

    ``docs`` holds the words of each document as ``size``; texts aren't needed and are better left out, as rows are
    shuffled once.  Weights go to the sources in code-point order and repeat.
    """
    sized = materialize(docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        F.col(source).alias("source"), F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))).alias("order"),
        F.col(key).cast("string").alias("key")))
    groups = materialize(sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("docs")))
    by_source = groups.groupBy("source").agg(F.sum(F.col("docs") * F.col("size")).alias("source_size"),
                                             F.sum(F.when(F.col("size") > 0, F.col("docs"))).alias("source_docs"))
    sources = materialize(shared_targets(numbered(by_source, "source"), weights, most).withColumnRenamed("position", "source_id"))
    known = broadcast_if_small(sources.select(F.col("source").alias("_source"), "source_id", "source_size", "target"))
    same_source = F.col("source").eqNullSafe(F.col("_source"))
    groups = materialize(groups.filter("size > 0").join(known, same_source).select("source_id", "size", "docs"))
    tilts = broadcast_if_small(balanced_tilts(groups, sources, most))
    tilted = F.exp(F.least(F.col("tilt") * F.col("size") / F.col("unit"), F.lit(math.log(most))))
    rates = groups.join(tilts, "source_id").select(
        "source_id", "size", "docs", F.when(F.col("full"), float(most)).otherwise(tilted).alias("rate"), F.lit(most).alias("most"))
    copies = materialize(rates.groupBy("source_id").applyInPandas(
        _whole_copies, "source_id long, size long, docs long, copies long"))
    rows = sized.join(known, same_source).drop("source", "_source")
    out = ["row", "size", "source_size", "target", "copies"]
    return (_dealt(rows.filter("size > 0"), copies).select(*out)
            .unionByName(rows.filter("size = 0").withColumn("copies", F.lit(0).cast("long")).select(*out)))


def _dealt(rows: DataFrame, copies: DataFrame) -> DataFrame:
    """Give each group's copies to its documents: all get as many, and the first by checksum one more.

    A large group is cut into blocks of checksums; its few blocks' counts tell where each block's ranks begin.
    """
    group = ["source_id", "size"]
    rows = rows.join(broadcast_if_small(copies), group).withColumn(
        "block", F.floor(F.col("order") * F.ceil(F.col("docs") / BLOCK) / (1 << 32)))
    earlier = Window.partitionBy(*group).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    begins = rows.filter(F.col("docs") > BLOCK).groupBy(*group, "block").agg(F.count(F.lit(1)).alias("here")).select(
        *group, "block", F.coalesce(F.sum("here").over(earlier), F.lit(0)).alias("before"))
    rank = F.row_number().over(Window.partitionBy(*group, "block").orderBy("order", "key"))
    ranked = rows.withColumn("rank", rank).join(broadcast_if_small(materialize(begins)), [*group, "block"], "left")
    extra = F.col("rank") + F.coalesce("before", F.lit(0)) <= F.col("copies") % F.col("docs")
    return ranked.withColumn("copies", F.floor(F.col("copies") / F.col("docs")) + extra.cast("long"))
