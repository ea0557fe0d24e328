"""Streams: split arrivals and restarts give the batch result."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barlake.operators.alarms import error_alarm
from barlake.operators.indicators import gold_metrics
from barlake.schemas import BAR_SCHEMA, GOLD_COLUMNS, RAW_SCHEMA, RUN_EVENT_SCHEMA
from barlake.sources.lake import Lake
from barlake.streaming.alarm_stream import AlarmStore, start_alarm_stream
from barlake.streaming.raw_stream import start_lake, start_raw_stream
from tests.test_lake_jobs import _history, _raw

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def _event(i, job, ts, value, received):
    return (i, job, "Errors", ts, value, received)


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_alarm_stream_counts_late_and_resent_events_once(spark, scratch):
    events = [
        _event(1, "ingestion", T0, 1.0, T0),
        _event(2, "ingestion", T0 + dt.timedelta(minutes=1), 0.5, T0),
        _event(3, "transformation", T0, 0.0, T0),
        _event(4, "ingestion", T0 + dt.timedelta(minutes=1), 0.5, T0 + dt.timedelta(days=1)),  # re-sent copy
        _event(5, "transformation", T0 + dt.timedelta(seconds=30), 1.0, T0 + dt.timedelta(days=2)),  # late
        _event(6, "billing", T0, None, T0),
    ]
    df = spark.createDataFrame(events, RUN_EVENT_SCHEMA)
    store = AlarmStore(spark, f"{scratch}/store")
    landing, checkpoint = f"{scratch}/landing", f"{scratch}/checkpoint"
    for part in ([1, 2, 3], [4], [5, 6]):
        df.filter(F.col("event_id").isin(part)).write.mode("append").parquet(landing)
        _run(start_alarm_stream(spark, store, landing, checkpoint))
    _run(start_alarm_stream(spark, store, landing, checkpoint))  # restart with nothing new
    got = sorted(tuple(r) for r in store.alarms().collect())
    want = sorted(tuple(r) for r in error_alarm(df).collect())
    assert got == want
    assert [(r[0], r[3]) for r in got] == [("ingestion", 1.5), ("transformation", 1.0)]


def test_raw_stream_matches_batch_and_late_bar_updates_gold(spark, scratch):
    day0 = dt.date(2024, 3, 1)
    day = [day0 + dt.timedelta(days=i) for i in range(3)]
    lake = Lake(spark, f"{scratch}/lake")
    start_lake(lake, _history(spark, "AAA", 35))
    landing, checkpoint = f"{scratch}/landing", f"{scratch}/checkpoint"
    chunks = [
        [_raw("AAA", day[0], 40.0), _raw("AAA", day[2], 42.0)],
        [_raw("AAA", day[1], 41.0), _raw("BBB", day[1], None, volume=None)],   # late bar and a bad record
        [_raw("AAA", day[0], 45.0, landed="2024-03-05T00:00:00Z")],            # a correction of a new bar
    ]
    for rows in chunks:
        spark.createDataFrame(rows, RAW_SCHEMA).write.mode("append").parquet(landing)
        _run(start_raw_stream(spark, lake, landing, checkpoint))
    silver = lake.silver()
    assert silver.filter(F.col("ticker") == "AAA").count() == 38
    assert silver.filter((F.col("ticker") == "AAA") & (F.col("date") == day[0])).first().close == 45.0
    assert silver.filter(F.col("ticker") == "BBB").count() == 0
    assert lake.quarantine().count() == 1
    gold = sorted(tuple(r) for r in lake.gold().select(*GOLD_COLUMNS).collect())
    assert gold == sorted(tuple(r) for r in gold_metrics(silver).select(*GOLD_COLUMNS).collect())


def _stream(spark, lake, folder, chunks):
    for chunk in chunks:
        spark.createDataFrame(chunk, RAW_SCHEMA).write.mode("append").parquet(f"{folder}-landing")
        _run(start_raw_stream(spark, lake, f"{folder}-landing", f"{folder}-checkpoint"))


def test_a_correction_can_empty_a_year(spark, scratch):
    new_year = dt.date(2025, 1, 2)
    rows = [_raw("AAA", dt.date(2024, 3, 1), 40.0), _raw("AAA", new_year, 41.0),
            _raw("AAA", new_year, 41.0, landed="2025-03-06T00:00:00Z", volume="abc")]  # the year's only bar no longer types
    for name, chunks in (("one", [rows]), ("many", [rows[:2], rows[2:]])):
        lake = Lake(spark, f"{scratch}/{name}")
        start_lake(lake, _history(spark, "AAA", 35))
        _stream(spark, lake, f"{scratch}/{name}", chunks)
        assert lake.silver().count() == lake.gold().count() == 36
        assert lake.silver().filter(F.year("date") == 2025).count() == 0
        assert [r.volume for r in lake.quarantine().collect()] == ["abc"]


def test_a_lake_by_ticker_rewrites_only_touched_tickers(spark, scratch):
    day, new_year = dt.date(2024, 3, 1), dt.date(2025, 1, 2)
    lake = Lake(spark, f"{scratch}/lake", by_ticker=True)
    start_lake(lake, _history(spark, "AAA", 35).unionByName(_history(spark, "0815", 35)))
    files = lambda layer, ticker: {r[0] for r in spark.read.parquet(lake.layer(layer)).select(
        F.input_file_name()).distinct().collect() if f"ticker={ticker}/" in r[0]}
    before = {(layer, t): files(layer, t) for layer in ("silver", "gold") for t in ("AAA", "0815")}
    _stream(spark, lake, f"{scratch}/lake", [
        [_raw("AAA", day, 40.0), _raw("AAA", new_year, 41.0), _raw("BBB", new_year, 7.0)],
        [_raw("AAA", new_year, 41.0, landed="2025-03-06T00:00:00Z", volume="abc")]])  # AAA's only bar of the year no longer types
    silver = lake.silver()
    assert {r.ticker: r["count"] for r in silver.groupBy("ticker").count().collect()} == {"AAA": 36, "0815": 35, "BBB": 1}
    assert sorted(map(str, lake.gold().select(*GOLD_COLUMNS).collect())) == sorted(
        map(str, gold_metrics(silver).select(*GOLD_COLUMNS).collect()))
    for layer in ("silver", "gold"):
        assert files(layer, "0815") == before[layer, "0815"] != set()
        assert files(layer, "AAA") != before[layer, "AAA"]


def test_a_late_bar_leaves_gold_beyond_its_reach_alone(spark, scratch):
    """Indicators look back on 30 rows, so the years after these keep their files."""
    first = dt.date(2022, 11, 1)
    lake = Lake(spark, f"{scratch}/lake")
    start_lake(lake, spark.createDataFrame(
        [("AAA", first + dt.timedelta(days=7 * i), 9.0, 9.0, 9.0, 10.0 + i * i % 7, 5, None, "p", "1") for i in range(120) if i != 15],
        BAR_SCHEMA))
    files = lambda: {r[0] for r in spark.read.parquet(lake.layer("gold")).select(F.input_file_name()).distinct().collect()}
    of_year = lambda found, year: {f for f in found if f"year={year}/" in f}
    before = files()
    _stream(spark, lake, f"{scratch}/lake", [[_raw("AAA", first + dt.timedelta(days=7 * 15), 40.0)]])
    after = files()
    assert [of_year(after, y) == of_year(before, y) != set() for y in (2022, 2023, 2024, 2025)] == [True, False, True, True]
    assert lake.gold().count() == 120
    assert sorted(map(str, lake.gold().select(*GOLD_COLUMNS).collect())) == sorted(
        map(str, gold_metrics(lake.silver()).select(*GOLD_COLUMNS).collect()))


def test_a_repeated_batch_catches_gold_up(spark, scratch, monkeypatch):
    """The failed attempt has taken the bar out of bronze and silver; the next one still takes it out of gold."""
    day = dt.date(2024, 3, 1)
    lake = Lake(spark, f"{scratch}/lake")
    start_lake(lake, _history(spark, "AAA", 35))
    _stream(spark, lake, f"{scratch}/lake", [[_raw("AAA", day, 40.0), _raw("BBB", day, 7.0)]])
    correction = [_raw("AAA", day, 40.0, landed="2024-03-09T00:00:00Z", volume=None)]
    with monkeypatch.context() as broken:
        broken.setattr(Lake, "replace_gold", lambda *_: (_ for _ in ()).throw(OSError("storage is away")))
        with pytest.raises(Exception, match="storage is away"):
            _stream(spark, lake, f"{scratch}/lake", [correction])
    assert (lake.silver().count(), lake.gold().count()) == (36, 37)
    _run(start_raw_stream(spark, lake, f"{scratch}/lake-landing", f"{scratch}/lake-checkpoint"))
    assert sorted(map(str, lake.gold().select(*GOLD_COLUMNS).collect())) == sorted(
        map(str, gold_metrics(lake.silver()).select(*GOLD_COLUMNS).collect()))


def test_result_does_not_depend_on_batches(spark, scratch):
    day = [dt.date(2024, 3, 1) + dt.timedelta(days=i) for i in range(3)]
    rows = [_raw("AAA", day[0], 40.0), _raw("AAA", day[1], 41.0), _raw("BBB", day[1], 9.0),
            # The day's only record is replaced by one that doesn't type.
            _raw("AAA", day[0], 45.0, landed="2024-03-06T00:00:00Z", volume=None), _raw("AAA", day[2], 43.0)]
    results = []
    for name, cuts in (("one", [rows]), ("many", [rows[:3], rows[3:4], rows[4:]])):
        lake = Lake(spark, f"{scratch}/{name}")
        start_lake(lake, _history(spark, "AAA", 35))
        for chunk in cuts:
            spark.createDataFrame(chunk, RAW_SCHEMA).write.mode("append").parquet(f"{scratch}/{name}-landing")
            _run(start_raw_stream(spark, lake, f"{scratch}/{name}-landing", f"{scratch}/{name}-checkpoint"))
        results.append([sorted(map(str, df.collect())) for df in (lake.silver(), lake.gold().select(*GOLD_COLUMNS))])
    assert results[0] == results[1]
    assert len(results[0][0]) == len(results[0][1]) == 38
