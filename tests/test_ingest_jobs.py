"""Catching up, backfilling, quality reports and lakes filed by ticker, on built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barlake.operators.indicators import gold_metrics
from barlake.plans import lake_jobs
from barlake.plans.raw_queries import report_quality
from barlake.schemas import PROVIDER_SCHEMA, RAW_SCHEMA
from barlake.sources.lake import Lake
from tests.test_lake_jobs import _history, _raw, _rows

MONDAY = dt.date(2024, 3, 4)
TICKERS = "ticker string, exchange_tz string, in_universe boolean"


def _days(*numbers):
    return [MONDAY + dt.timedelta(days=n) for n in numbers]


def _provider(spark, rows):
    """Provider rows (ticker, day, close, volume, adjusted close) stamped at midnight in Tokyo, the day before in UTC."""
    built = [(t, dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc) - dt.timedelta(hours=9), c, c, c, c, v, a)
             for t, d, c, v, a in rows]
    return spark.createDataFrame(built, PROVIDER_SCHEMA)


@pytest.fixture
def tickers(spark):
    return spark.createDataFrame([(t, "Asia/Tokyo", u) for t, u in (("AAA", True), ("0815", True), ("OFF", False))], TICKERS)


def test_catching_up_lands_only_what_is_missing(spark, scratch, tickers):
    day = _days(0, 1, 2)
    provider = _provider(spark, [("AAA", day[0], 50.0, 5.0, None), ("AAA", day[1], 51.0, 5.0, None), ("0815", day[1], 7.0, None, None),
                                 ("0815", day[2], 8.0, 5.0, None), ("OFF", day[1], 1.0, 1.0, None)])
    raw = spark.createDataFrame([_raw("AAA", day[0], 49.0), _raw("BBB", day[0], 3.0), _raw("BBB", day[1], 3.0, volume="abc")], RAW_SCHEMA)
    lake, stored = Lake(spark, f"{scratch}/lake"), _history(spark, "AAA", 35, MONDAY - dt.timedelta(days=60))
    gold = lake_jobs.catch_up(lake, tickers, provider, raw, stored, day[1])
    assert {r.ticker for r in gold.select("ticker").collect()} == {"AAA"} and gold.count() == 37
    assert [r.close for r in gold.filter(F.col("date") >= MONDAY).orderBy("date").collect()] == [49.0, 51.0]
    assert [r.file_key for r in lake.raw().collect()] == [_raw("AAA", day[1], 1)[0]]
    assert [(r.ticker, r.status) for r in spark.read.parquet(lake.layer("extracts")).filter("status = 'error'").collect()] in (
        [("0815", "error")], [(815, "error")])
    assert [r.volume for r in lake.quarantine().collect()] == ["abc"]
    assert _rows(lake.gold()) == _rows(gold_metrics(lake.silver())) and lake.silver().filter("ticker = 'BBB'").count() == 1
    before = _rows(lake.gold())
    assert lake_jobs.catch_up(lake, tickers, provider, raw, stored, day[1]).count() == 0
    assert _rows(lake.gold()) == before and lake.raw().count() == 1


def test_a_failed_catch_up_finds_its_gaps_again(spark, scratch, tickers, monkeypatch):
    day = _days(0)
    provider = _provider(spark, [("AAA", day[0], 50.0, 5.0, None)])
    raw, stored = spark.createDataFrame([], RAW_SCHEMA), _history(spark, "AAA", 5)
    lake = Lake(spark, f"{scratch}/lake")
    with monkeypatch.context() as broken:
        broken.setattr(Lake, "replace_gold", lambda *_: (_ for _ in ()).throw(OSError("storage is away")))
        with pytest.raises(OSError):
            lake_jobs.catch_up(lake, tickers, provider, raw, stored, day[0])
    assert lake_jobs.catch_up(lake, tickers, provider, raw, stored, day[0]).count() == 6


def test_backfill_reports_every_weekday(spark, scratch, tickers):
    day = _days(0, 1, 2, 3, 4, 7)
    # Tuesday to Thursday are closed, so Tuesday's run finds Friday's bar, as do those after it.
    provider = _provider(spark, [("AAA", day[0], 1.0, 5.0, None), ("AAA", day[4], 2.0, 5.0, None), ("0815", day[4], 3.0, None, None)])
    raw = spark.createDataFrame([_raw("AAA", day[0], 1.0)], RAW_SCHEMA)
    lake = Lake(spark, f"{scratch}/lake")
    for new in (1, 0):  # the second time, raw has the key
        found = sorted(lake_jobs.backfill_ingest(lake, tickers, provider, raw, day[0], day[5]).collect())
        assert [r.date for r in found] == day
        assert [(r.records, r.errors, r.no_data) for r in found] == [(1, 1, 0)] * 5 + [(0, 0, 2)]
        assert [r.new_keys for r in found] == [0, new, 0, 0, 0, 0]
        runs = spark.read.parquet(lake.layer("ingest_runs"))
        assert runs.count() == 6 and runs.filter(F.col("date") == day[1]).first()["keys"] == [_raw("AAA", day[4], 1)[0]]
        errors = spark.read.parquet(lake.layer("extracts")).filter("status = 'error'")
        assert errors.count() == 5 and "no volume" in errors.first().error
    assert lake.raw().count() == 2


def test_ties_between_provider_rows(spark, tickers):
    """A row with a volume wins, then one with an adjusted close."""
    provider = _provider(spark, [("AAA", MONDAY, 5.0, None, 4.0), ("AAA", MONDAY, 10.0, 5.0, None), ("AAA", MONDAY, 10.0, 5.0, 8.0)])
    found = {r.ticker: r for r in lake_jobs.extract_day(tickers, provider, MONDAY).collect()}
    assert (found["AAA"].close, found["AAA"].status, found["0815"].status) == (8.0, "ok", "no_data")


def test_a_ticker_is_read_and_replaced_alone(spark, scratch):
    names = ["AAA", "aaa", "0815", "NA", " AAA", "QRS.B"]
    stored = _history(spark, names[0], 80, dt.date(2023, 11, 20))
    for name in names[1:]:
        stored = stored.unionByName(_history(spark, name, 80, dt.date(2023, 11, 20)))
    lake = Lake(spark, f"{scratch}/lake", by_ticker=True)
    lake_jobs.seed(lake, stored)
    assert _rows(lake.gold()) == _rows(gold_metrics(stored))
    files = F.input_file_name()
    for name in names:
        one = lake.gold().filter(F.col("ticker") == name)
        assert one.count() == 80 and one.select(files).distinct().count() == 2
    plan = lake.gold().filter(F.col("ticker") == "0815")._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(ticker" in plan

    others = {r[0] for r in lake.gold().filter("ticker <> 'AAA'").select(files).distinct().collect()}
    lake_jobs.transform_day(lake, spark.createDataFrame([_raw("AAA", dt.date(2024, 3, 4), 5.0)], RAW_SCHEMA), dt.date(2024, 3, 4))
    assert lake.gold().filter("ticker = 'AAA'").count() == 81
    assert {r[0] for r in lake.gold().filter("ticker <> 'AAA'").select(files).distinct().collect()} == others
    lake.replace_tickers(_history(spark, "AAA", 3, dt.date(2024, 1, 2)))  # nothing of 2023 is left
    assert lake.silver().filter("ticker = 'AAA'").count() == 3 and lake.silver().count() == 403


def test_quality_counts_are_kept_and_strict_mode_fails(spark, scratch):
    raw = spark.createDataFrame([_raw("AAA", MONDAY, 0.0, volume="0"), _raw("BBB", MONDAY, 0.0), _raw("CCC", MONDAY, 1.0),
                                 _raw("DDD", MONDAY, 1.0, volume="abc")], RAW_SCHEMA)
    lake = Lake(spark, f"{scratch}/lake")
    assert report_quality(lake, raw).count() == 4
    assert lake.counts("quality") == {"unparseable": 1, "close_positive": 2, "volume_positive": 1, "high_ge_low": 0}
    with pytest.raises(ValueError, match="ticker 'AAA'"):
        report_quality(lake, raw, strict=True)
    good = raw.filter("ticker = 'CCC'")
    assert report_quality(Lake(spark, f"{scratch}/good"), good, strict=True).count() == 0
