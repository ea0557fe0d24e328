"""Lake queries over the small input tables with explicit days that hold data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from barlake.operators.indicators import gold_metrics
from barlake.plans import inputs, lake_queries
from barlake.plans.gold_queries import gold_sql
from barlake.plans.raw_queries import DAY_BATCH_SQL, MERGE_HISTORY_SQL
from barlake.schemas import BAR_COLUMNS, GOLD_COLUMNS
from tests.compare import duckdb_frame, mismatches

LAST_BAR_DAY = dt.date(2027, 1, 7)


def test_transform_day_on_the_latest_raw_day(spark, small):
    day = inputs.latest_raw_day(spark, small)
    got = lake_queries.transform_day(spark, small, day).toPandas()
    want = duckdb_frame(small, f"""
        SELECT * FROM ({gold_sql(MERGE_HISTORY_SQL)}) WHERE ticker IN (SELECT ticker FROM ({DAY_BATCH_SQL}))""")
    assert len(got) > 0
    assert mismatches(got, want) == []


def test_daily_run_lands_and_transforms_the_bars_it_extracted(spark, small):
    extracted = lake_queries.ingest_day(spark, small, LAST_BAR_DAY).collect()
    ok = [r for r in extracted if r.status == "ok"]
    assert ok and all(r.date == LAST_BAR_DAY for r in ok)
    assert {r.status for r in extracted} <= {"ok", "no_data", "error"}
    gold = lake_queries.daily_run(spark, small, LAST_BAR_DAY)
    assert {r.ticker for r in gold.select("ticker").distinct().collect()} == {r.ticker for r in ok}
    landed = gold.filter(F.col("date") == LAST_BAR_DAY).count()
    assert landed == len(ok)
    rows = sorted(tuple(r) for r in gold.select(*GOLD_COLUMNS).collect())
    recomputed = gold_metrics(gold.select(*BAR_COLUMNS))
    assert rows == sorted(tuple(r) for r in recomputed.select(*GOLD_COLUMNS).collect())


def test_extract_snapshot_round_trips(spark, small, scratch):
    snapshot = lake_queries.export_extract_json(spark, small, LAST_BAR_DAY, out=scratch)
    ok = lake_queries.ingest_day(spark, small, LAST_BAR_DAY).filter(F.col("status") == "ok").select(*BAR_COLUMNS)
    assert sorted(map(tuple, snapshot.collect())) == sorted(map(tuple, ok.collect()))


def test_default_days_without_data_write_nothing(spark, small):
    assert lake_queries.transform_day(spark, small).count() == 0
    assert lake_queries.daily_run(spark, small).count() == 0
    summary = lake_queries.skip_empty_batch(spark, small, dt.date(2027, 1, 8)).collect()
    assert [(r.records, r.status) for r in summary] == [(0, "empty")]


def test_export_query_result_takes_any_statement(spark, small, scratch):
    out = lake_queries.export_query_result(
        spark, small, "SELECT ticker, count(*) AS n FROM gold_stocks GROUP BY ticker", out=scratch)
    counts = {r.ticker: r.n for r in out.collect()}
    assert counts == {r.ticker: r["count"] for r in inputs.silver(spark, small).groupBy("ticker").count().collect()}


def test_a_days_run_files_the_lake_by_year(spark, small):
    """The number of files must not grow with the tickers."""
    files = lake_queries.transform_latest_day(spark, small).inputFiles()
    assert files and not any("ticker=" in f for f in files)
