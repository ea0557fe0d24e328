"""Indicators against a brute-force computation over small built series."""

from __future__ import annotations

import datetime as dt
import math
import statistics

import pytest

from barlake.operators.indicators import filled_close_return, gold_metrics
from barlake.schemas import BAR_SCHEMA

START = dt.date(2024, 1, 1)


def _bars(spark, closes, ticker="TST"):
    rows = [(ticker, START + dt.timedelta(days=i), c, c, c, c, 100, dt.datetime(2024, 1, 1), "manual", None)
            for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, BAR_SCHEMA)


def _round(x, n):
    return None if x is None else round(x * 10 ** n) / 10 ** n + 0.0


def _expected(closes):
    """Row-by-row indicators: windows of rows, NULL while incomplete or missing."""
    out = []
    rets = []
    for i, c in enumerate(closes):
        w7, w30 = closes[max(0, i - 6): i + 1], closes[max(0, i - 29): i + 1]
        ma7 = _round(sum(w7) / 7, 4) if len(w7) == 7 and None not in w7 else None
        ma30 = _round(sum(w30) / 30, 4) if len(w30) == 30 and None not in w30 else None
        prev = closes[i - 1] if i else None
        ret = _round(c / prev - 1, 6) if c is not None and prev not in (None, 0) else None
        rets.append(ret)
        r30 = rets[max(0, i - 29): i + 1]
        vol = _round(statistics.stdev(r30), 6) if len(r30) == 30 and None not in r30 else None
        deltas = [None if j == 0 or closes[j] is None or closes[j - 1] is None else closes[j] - closes[j - 1]
                  for j in range(max(0, i - 13), i + 1)]
        rsi = None
        if len(deltas) == 14:
            g = sum(d for d in deltas if d is not None and d > 0) / 14
            loss = sum(-d for d in deltas if d is not None and d < 0) / 14
            rsi = _round(100 - 100 / (1 + g / loss), 2) if loss > 0 else (100.0 if g > 0 else None)
        out.append((ma7, ma30, ret, vol, rsi))
    return out


@pytest.mark.parametrize("closes", [
    [10 + (i % 7) * 0.37 - (i % 3) * 0.11 for i in range(60)],
    [5.0] * 40,                                   # flat: RSI undefined
    [1.0 + i for i in range(35)],                 # only gains: RSI 100
    [3.0, 0.0, 4.0] + [2.0 + i * 0.5 for i in range(40)],  # a zero close
    [2.0, None, 3.0] + [1.5 + (i % 4) for i in range(40)],  # a missing close
])
def test_gold_metrics_match_brute_force(spark, closes):
    got = gold_metrics(_bars(spark, closes)).orderBy("date").select(
        "ma7", "ma30", "daily_return", "volatility_30", "rsi14").collect()
    want = _expected(closes)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (g, w)


def test_every_row_and_column_kept(spark):
    bars = _bars(spark, [1.0, 2.0, 3.0]).unionByName(_bars(spark, [4.0, 5.0], ticker="0815"))
    out = gold_metrics(bars)
    assert out.count() == 5
    assert out.columns[:10] == bars.columns
    assert {r.ticker for r in out.collect()} == {"TST", "0815"}


def test_missing_close_is_carried_forward(spark):
    rows = filled_close_return(_bars(spark, [2.0, None, 4.0])).orderBy("date").collect()
    assert [r.filled_close for r in rows] == [2.0, 2.0, 4.0]
    assert [r.daily_return for r in rows] == [None, 0.0, 1.0]
