"""Mixes of sources: targets, balance and whole copies."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from barlake.llm import source_mixing

SIZES = "doc_id long, source string, size long, copies string"


def _mix(spark, sizes: dict, weights=(5, 2, 1)):
    """Mixes documents given as sizes by source; rows by source."""
    rows = [(s, n) for s, ns in sizes.items() for n in ns]
    table = spark.createDataFrame([(i, s, n, "mine") for i, (s, n) in enumerate(rows)], SIZES).repartition(4)
    out: dict = {s: [] for s in sizes}
    for r in source_mixing.mix_sources(table, weights).collect():
        assert r.row.copies == "mine" and r.size == (r.row.size or 0)
        out[r.row.source].append(r)
    assert {s: len(v) for s, v in out.items()} == {s: len(v) for s, v in sizes.items()}
    return out


def test_sources_meet_their_targets(spark):
    sizes = {s: [1 + (k * k * prime) % 199 for k in range(count)]
             for s, prime, count in (("a", 7, 400), ("b", 11, 300), ("B", 13, 2500), (None, 17, 200))}
    mixed = _mix(spark, sizes)
    total = sum(map(sum, sizes.values()))
    # By code point B comes first, NULL last; weights 5, 2, 1, 5, and nothing above three times a source's words.
    for s, rows in mixed.items():
        assert {r.source_size for r in rows} == {sum(sizes[s])}
        target, taken = rows[0].target, sum(r.size * r.copies for r in rows)
        assert target <= 3 * sum(sizes[s]) * (1 + 1e-12)
        assert abs(taken - target) <= max(1, min(sizes[s]))
        assert all(0 <= r.copies <= 3 for r in rows)
    assert sum(rows[0].target for rows in mixed.values()) == pytest.approx(total)
    full = {s for s in sizes if mixed[s][0].target == pytest.approx(3 * sum(sizes[s]))}
    level = {s: mixed[s][0].target / w for s, w in (("B", 5), ("a", 2), ("b", 1), (None, 5)) if s not in full}
    assert full and len({round(x, 6) for x in level.values()}) == 1
    again = _mix(spark, sizes)
    assert {s: sorted((r.row.doc_id, r.copies) for r in v) for s, v in again.items()} == \
        {s: sorted((r.row.doc_id, r.copies) for r in v) for s, v in mixed.items()}


def test_tilts_minimise_the_dual(spark):
    """Rates are exp(tilt * size / mean) below the ceiling and give the target."""
    sizes = [1, 5, 20, 20, 300, 4000]
    groups = spark.createDataFrame([(k, n, 10) for k in range(4) for n in sizes], "source_id long, size long, docs long")
    total = 10 * sum(sizes)
    targets = [0.01 * total, 0.6 * total, 2.9 * total, 3.0 * total]
    sources = spark.createDataFrame([(k, total, 10 * len(sizes), t) for k, t in enumerate(targets)],
                                    "source_id long, source_size long, source_docs long, target double")
    for r in source_mixing.balanced_tilts(groups, sources).collect():
        rates = [3 if r.full else math.exp(min(r.tilt * n / r.unit, math.log(3))) for n in sizes]
        assert sum(10 * n * x for n, x in zip(sizes, rates, strict=True)) == pytest.approx(targets[r.source_id], rel=1e-8)


def test_large_groups_are_dealt_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(source_mixing, "BLOCK", 50)
    mixed = _mix(spark, {"a": [7] * 1000, "b": [7] * 1000}, weights=(1, 2))
    for s, share in (("a", 2 / 3), ("b", 4 / 3)):
        assert sum(r.copies for r in mixed[s]) == round(1000 * share)
        assert len({r.copies for r in mixed[s]}) == 2


def test_odd_tables(spark):
    assert _mix(spark, {}) == {}
    nothing = _mix(spark, {"a": [0, None], "b": [0]})
    assert all(r.copies == 0 and r.target == 0 for rows in nothing.values() for r in rows)
    one = _mix(spark, {"a": [9]})["a"][0]
    assert (one.copies, one.target) == (1, 9)
    words = spark.createDataFrame([("a b c\n\td ",), ("",), (None,), ("x " * 300_000,)], "text string")
    assert [r[0] for r in words.select(source_mixing.word_count(F.col("text"))).collect()] == [3, 0, 0, 300_000]
