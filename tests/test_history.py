"""Bars through time, on built rows: versions, comparison of layers, corrections, adjusted prices and roll-ups."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barlake.operators import market, raw_history, readjust
from barlake.operators.indicators import gold_metrics
from barlake.plans.history_queries import correct_stored
from barlake.schemas import BAR_COLUMNS, GOLD_COLUMNS, PROVIDER_SCHEMA, RAW_SCHEMA
from barlake.sources.lake import Lake
from tests.test_lake_jobs import DAY0, _history, _raw, _rows

UTC = dt.timezone.utc
TICKERS = "ticker string, exchange_tz string, in_universe boolean"


def _provider(spark, rows):
    """Provider rows (ticker, day, close, adjusted close) stamped at midnight in New York."""
    built = [(t, dt.datetime(d.year, d.month, d.day, 5, tzinfo=UTC), c, c, c, c, 10.0, a) for t, d, c, a in rows]
    return spark.createDataFrame(built, PROVIDER_SCHEMA)


def test_versions_cover_all_time_once(spark):
    raw = spark.createDataFrame([
        _raw("AAA", DAY0, 1.0, landed="2024-03-01T21:00:00Z"), _raw("AAA", DAY0, 1.0, landed="2024-03-01T21:00:00+00:00"),
        _raw("AAA", DAY0, 2.0, landed="2024-03-01T21:00:00.000Z"),  # the same instant, a greater record
        _raw("AAA", DAY0, 0.5, landed="2024-03-04T08:00:00Z"), _raw("BBB", DAY0, 7.0, landed="2024-03-02T21:00:00Z")], RAW_SCHEMA)
    versions = raw_history.raw_versions(raw)
    found = {(r.ticker, r.version): r for r in versions.collect()}
    assert {k: (r.landings, r.close) for k, r in found.items()} == {("AAA", 1): (3, "2.0"), ("AAA", 2): (1, "0.5"), ("BBB", 1): (1, "7.0")}
    assert found["AAA", 1].valid_to == found["AAA", 2].valid_from and found["AAA", 2].valid_to is None

    def at(*when):
        return {r.ticker: r.close for r in raw_history.raw_as_of(versions, dt.datetime(*when, tzinfo=UTC)).collect()}

    assert at(2024, 3, 1, 20) == {}
    assert at(2024, 3, 1, 21) == {"AAA": "2.0"}
    assert at(2024, 3, 3) == {"AAA": "2.0", "BBB": "7.0"}
    assert at(2024, 3, 4, 8) == {"AAA": "0.5", "BBB": "7.0"}


def test_reconciliation_tells_where_layers_differ(spark):
    stored = _history(spark, "AAA", 3, start=DAY0)  # closes 10, 11, 12, volume 100
    day = [DAY0 + dt.timedelta(days=i) for i in range(4)]
    raw = spark.createDataFrame([
        _raw("AAA", day[0], 10.0), _raw("AAA", day[1], 99.0), _raw("AAA", day[1], 11.0, volume="7", landed="2024-03-09T00:00:00Z"),
        _raw("AAA", day[3], 5.0), _raw("AAA", day[2], 12.0, volume=None)], RAW_SCHEMA)
    found = {r.date: r for r in raw_history.reconcile(stored, raw).collect()}
    assert [found[d].status for d in day] == ["same", "differs", "only_silver", "only_raw"]
    assert [found[d].changed for d in day] == [[], ["volume"], [], []]
    assert [found[d].versions for d in day] == [1, 2, 0, 1]
    assert (found[day[2]].file_key, found[day[2]].raw_close, found[day[3]].silver_close) == (None, None, None)


def test_corrections_reach_thirty_rows_and_end(spark, scratch):
    stored = _history(spark, "AAA", 60, start=DAY0)
    day = DAY0 + dt.timedelta(days=20)
    raw = spark.createDataFrame([
        _raw("AAA", day, 500.0, landed="2024-05-01T00:00:00Z"),          # later than the stored row: a correction
        _raw("AAA", DAY0, 500.0, landed="2023-12-31T00:00:00Z"),         # earlier: the stored row stays
        _raw("BBB", DAY0, 3.0)], RAW_SCHEMA)                             # not stored: as raw has it, before and after
    lake = Lake(spark, f"{scratch}/lake")
    found = sorted(correct_stored(lake, stored, raw).collect(), key=lambda r: r.date)
    assert [r.date for r in found] == [day + dt.timedelta(days=i) for i in range(31)]
    assert [r.corrected for r in found] == [True] + [False] * 30
    assert (found[0].old_close, found[0].new_close, found[0].file_key) == (30.0, 500.0, _raw("AAA", day, 1)[0])
    assert all(r.old_ma30 != r.new_ma30 for r in found[9:30])
    assert lake.silver().count() == 61
    assert _rows(lake.gold()) == _rows(gold_metrics(lake.silver()))
    assert correct_stored(lake, lake.silver(), raw).count() == 0


def test_later_dividends_change_all_earlier_prices_once(spark):
    stored = _history(spark, "AAA", 40, start=DAY0).unionByName(_history(spark, "BBB", 40, start=DAY0))
    tickers = spark.createDataFrame([(t, "America/New_York", True) for t in ("AAA", "BBB")], TICKERS)
    year = dt.timedelta(days=400)
    provider = _provider(spark, [
        ("AAA", DAY0 + dt.timedelta(days=10), 20.0, 15.0), ("AAA", DAY0 + year, 8.0, 4.0), ("AAA", DAY0 + 2 * year, 8.0, 8.0),
        ("AAA", DAY0 + dt.timedelta(days=5), 0.0, 1.0), ("AAA", DAY0 + dt.timedelta(days=6), float("nan"), 1.0),  # unusable
        ("BBB", DAY0 + year, 9.0, None)])
    factors = readjust.adjustment_factors(provider, tickers)
    found = {(r.ticker, (r.date - DAY0).days): r for r in readjust.readjust(stored, factors).collect()}
    assert len(found) == 80
    assert [found["AAA", k].factor for k in (0, 10, 11, 39)] == [0.75, 0.75, 0.5, 0.5]
    assert found["AAA", 11].close == 21.0 / 2 and found["AAA", 11].volume == 100
    assert {found["BBB", k].factor for k in range(40)} == {1.0}
    assert {found["BBB", k].close - k for k in range(40)} == {10.0}


def _closes(spark, ticker, closes, start=DAY0):
    days = _history(spark, ticker, len(closes), start=start)
    prices = F.element_at(F.array(*[F.lit(c).cast("double") for c in closes]), (F.datediff("date", F.lit(start)) + 1))
    return days.withColumn("close", prices)


def test_monthly_bars_skip_empty_months(spark):
    start = dt.date(2024, 1, 30)  # 30 and 31 January, 1 February; then two days in May
    history = _closes(spark, "AAA", [10, 12, None], start).unionByName(_closes(spark, "AAA", [15, 30], dt.date(2024, 5, 1)))
    found = sorted(market.monthly_bars(history).collect(), key=lambda r: r.month)
    assert [(r.month.month, r.days, r.close, r.volume) for r in found] == [(1, 2, 12.0, 200), (2, 1, None, 100), (5, 2, 30.0, 200)]
    assert [r.monthly_return for r in found] == [None, None, None]
    whole = market.monthly_bars(history.filter(F.month("date") != 2)).collect()
    # With the row without a close gone, May follows January: 30 / 12 - 1, and its returns are 15 / 12 - 1 and 1.
    may = max(whole, key=lambda r: r.month)
    assert (may.monthly_return, may.volatility) == (1.5, pytest.approx(0.75 / 2**0.5, abs=1e-6))


def test_beta_needs_movement(spark):
    index = _closes(spark, "IDX", [100, 110, 99, 99])
    double = _closes(spark, "AAA", [100, 120, 96, 96])
    flat = _closes(spark, "FLT", [5, 5, 5, 5])
    short = _closes(spark, "ONE", [5, 6])
    found = {r.ticker: r for r in market.index_beta(index.unionByName(double).unionByName(flat).unionByName(short)).collect()}
    assert {t: r.days for t, r in found.items()} == {"IDX": 3, "AAA": 3, "FLT": 3, "ONE": 1}
    assert (found["AAA"].beta, found["AAA"].correlation) == (pytest.approx(2), pytest.approx(1))
    assert (found["IDX"].beta, found["IDX"].correlation) == (pytest.approx(1), pytest.approx(1))
    assert (found["FLT"].beta, found["FLT"].correlation) == (0.0, None)
    assert (found["ONE"].beta, found["ONE"].correlation) == (None, None)
    assert market.index_beta(double).count() == 0


def test_trades_last_as_long_as_the_short_average_is_higher(spark):
    closes = [10.0] * 30 + [20.0, 21.0, 22.0] + [1.0] * 8 + [500.0]
    found = sorted(market.crossover_trades(_closes(spark, "AAA", closes)).collect(), key=lambda r: r.entry_date)
    days = [(r.entry_date - DAY0).days for r in found]
    assert days == [30, 41] and found[1].exit_date is None and found[1].trade_return is None
    held = found[0].rows_held
    assert (found[0].entry_close, found[0].exit_close) == (20.0, 1.0)
    assert (found[0].exit_date - DAY0).days == 30 + held and found[0].trade_return == pytest.approx(1 / 20 - 1)
    assert market.crossover_trades(_closes(spark, "AAA", [10.0] * 50)).count() == 0  # equal averages are not higher


def test_columns(spark):
    stored = _history(spark, "AAA", 3)
    assert gold_metrics(stored).columns == GOLD_COLUMNS
    assert raw_history.completed(stored, raw_history.raw_bars(spark.createDataFrame([], RAW_SCHEMA))).columns == [*BAR_COLUMNS, "file_key"]
