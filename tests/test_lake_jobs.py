"""Lake jobs over small built raw records: idempotence, failures, late bars."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barlake.operators.bronze import typed_days
from barlake.operators.indicators import gold_metrics
from barlake.plans import lake_jobs, lake_queries
from barlake.schemas import BAR_SCHEMA, GOLD_COLUMNS, RAW_SCHEMA
from barlake.sources.lake import Lake

DAY0 = dt.date(2024, 3, 1)


def _key(ticker, day):
    return f"raw/stocks/year={day:%Y}/month={day:%m}/day={day:%d}/{ticker}.json"


def _raw(ticker, day, close, landed="2024-03-02T21:00:00Z", volume="100", date_text=None):
    text = str(close) if close is not None else None
    return (_key(ticker, day), ticker, date_text or f"{day:%Y-%m-%d}", text, text, text, text, volume, landed,
            "provider_a", "1.0.0")


def _history(spark, ticker, days, start=DAY0 - dt.timedelta(days=60)):
    rows = [(ticker, start + dt.timedelta(days=i), 10.0 + i, 10.0 + i, 10.0 + i, 10.0 + i, 100,
             dt.datetime(2024, 1, 1), "provider_a", "1.0.0") for i in range(days)]
    return spark.createDataFrame(rows, BAR_SCHEMA)


def _lake(spark, scratch, stored):
    lake = Lake(spark, f"{scratch}/lake")
    lake_jobs.seed(lake, stored)
    return lake


def _rows(df, cols=GOLD_COLUMNS):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_transform_day_merges_and_is_idempotent(spark, scratch):
    stored = _history(spark, "AAA", 40).unionByName(_history(spark, "BBB", 40))
    lake = _lake(spark, scratch, stored)
    raw = spark.createDataFrame([
        _raw("AAA", DAY0, 55.5),
        _raw("AAA", DAY0, 56.5, landed="2024-03-03T08:00:00+00:00"),  # a later write of the same key wins
        _raw("aaa", DAY0, 1.0),                                       # tickers are exact text
        _raw("AAA", DAY0 + dt.timedelta(days=1), 99.0),               # another day: not in the batch
    ], RAW_SCHEMA)
    first = lake_jobs.transform_day(lake, raw, DAY0)
    assert first.records == 2
    gold = _rows(first.gold)
    assert {g[0] for g in gold} == {"AAA", "aaa"}
    aaa = [g for g in gold if g[0] == "AAA" and g[1] == DAY0][0]
    assert aaa[5] == 56.5
    again = lake_jobs.transform_day(lake, raw, DAY0)
    assert _rows(again.gold) == gold
    everything = lake.gold().select(*GOLD_COLUMNS)
    assert _rows(everything) == _rows(gold_metrics(lake.silver()))
    assert everything.filter(F.col("ticker") == "BBB").count() == 40


def test_bad_batch_fails_and_writes_nothing(spark, scratch):
    lake = _lake(spark, scratch, _history(spark, "AAA", 10))
    raw = spark.createDataFrame([_raw("AAA", DAY0, 1.0), _raw("BBB", DAY0, 2.0, volume=None)], RAW_SCHEMA)
    with pytest.raises(lake_jobs.BatchFailed):
        lake_jobs.transform_day(lake, raw, DAY0)
    assert lake.bronze().count() == 0
    assert lake.silver().count() == 10


def test_empty_day_writes_nothing(spark, scratch):
    lake = _lake(spark, scratch, _history(spark, "AAA", 10))
    result = lake_jobs.transform_day(lake, spark.createDataFrame([], RAW_SCHEMA), DAY0)
    assert result.records == 0 and result.gold.count() == 0
    assert lake.bronze().count() == 0


def test_stored_rows_win(spark, scratch):
    stored = _history(spark, "AAA", 5, start=DAY0)
    lake = _lake(spark, scratch, stored)
    raw = spark.createDataFrame([_raw("AAA", DAY0, 123.0)], RAW_SCHEMA)
    lake_jobs.transform_day(lake, raw, DAY0)
    assert lake.silver().filter(F.col("date") == DAY0).first().close == 10.0


def test_replay_skips_bad_days_and_a_late_bar_recomputes_later_rows(spark, scratch):
    stored = _history(spark, "AAA", 40)
    days = [DAY0 + dt.timedelta(days=i) for i in range(4)]
    raw = spark.createDataFrame(
        [_raw("AAA", d, 50.0 + i) for i, d in enumerate(days) if i != 1]
        + [_raw("CCC", days[2], 7.0)], RAW_SCHEMA)
    lake = _lake(spark, scratch, stored)
    result = lake_jobs.replay_days(lake, raw, days[0], days[3])
    assert [d for d, _ in result.failed] == []
    bad = raw.filter(F.col("ticker") != "CCC").unionByName(spark.createDataFrame(
        [_raw("ZZZ", days[2], 1.0, date_text="nope")], RAW_SCHEMA))
    lake2 = _lake(spark, f"{scratch}/second", stored)
    result2 = lake_jobs.replay_days(lake2, bad, days[0], days[3])
    assert [d for d, _ in result2.failed] == [days[2]]
    late = spark.createDataFrame([_raw("AAA", days[1], 51.0)], RAW_SCHEMA)
    lake_jobs.transform_day(lake2, late, days[1])
    assert _rows(lake2.gold()) == _rows(gold_metrics(lake2.silver()))
    assert lake2.silver().filter(F.col("ticker") == "AAA").count() == 43


def test_rebuild_equals_full_recompute(spark, scratch):
    stored = _history(spark, "AAA", 35)
    raw = spark.createDataFrame([_raw("AAA", DAY0, 1.5), _raw("0815", DAY0, 2.5)], RAW_SCHEMA)
    lake = Lake(spark, f"{scratch}/lake")
    result = lake_jobs.rebuild(lake, raw, stored)
    assert _rows(result.gold) == _rows(gold_metrics(lake.silver()))
    assert lake.silver().count() == 37
    assert "0815" in {r.ticker for r in result.gold.collect()}


def test_second_rebuild_takes_corrections_up(spark, scratch):
    lake = Lake(spark, f"{scratch}/lake")
    stored = _history(spark, "AAA", 35)
    raw = [_raw("AAA", DAY0, 50.0), _raw("BBB", DAY0, 5.0)]
    lake_jobs.rebuild(lake, spark.createDataFrame(raw, RAW_SCHEMA), stored)
    again = [_raw("AAA", DAY0, 77.0, landed="2024-03-09T21:00:00Z")]  # BBB's bar is gone
    lake_jobs.rebuild(lake, spark.createDataFrame(again, RAW_SCHEMA), stored)
    assert _rows(lake.gold()) == _rows(gold_metrics(lake.silver()))
    assert [r.close for r in lake.gold().filter(F.col("date") == DAY0).collect()] == [77.0]


def test_gold_table_shows_later_runs(spark, scratch):
    lake = _lake(spark, scratch, _history(spark, "AAA", 35))
    lake_queries.register_gold(lake, "gold_for_test")
    before = spark.table("gold_for_test").count()
    lake_jobs.transform_day(lake, spark.createDataFrame([_raw("AAA", DAY0, 50.0)], RAW_SCHEMA), DAY0)
    assert spark.table("gold_for_test").columns == GOLD_COLUMNS
    for other in ("notes.csv", "year=2024/notes.csv"):  # files of other kinds don't matter
        with open(f"{scratch}/lake/gold/{other}", "w") as f:
            f.write("not,a,table")
    assert spark.sql("SELECT * FROM gold_for_test").count() == before + 1


def _shuffles(df):
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "simple")
    return plan.count("Exchange hashpartitioning")


def test_many_days_are_typed_with_one_shuffle(spark):
    bad = _raw("BBB", DAY0, 2.0, volume=None)
    rows = [_raw("AAA", DAY0, 1.0), _raw("AAA", DAY0, 3.0, landed="2024-03-05T00:00:00Z"), bad,
            _raw("AAA", DAY0 + dt.timedelta(days=1), 9.0, date_text=f"{DAY0}")]
    days = typed_days(spark.createDataFrame(rows, RAW_SCHEMA))
    assert _shuffles(days) == 1
    got = sorted((r.folder_date, r.ticker, r.close, r.ok, r.landed and tuple(r.landed)) for r in days.collect())
    assert got == [(DAY0, "AAA", 3.0, True, None), (DAY0, "BBB", 2.0, False, bad),
                   (DAY0 + dt.timedelta(days=1), "AAA", 9.0, True, None)]
