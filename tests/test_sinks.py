"""Sinks round-trip odd values exactly."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from barlake.schemas import BAR_SCHEMA, RAW_SCHEMA
from barlake.sources.lake import Lake, read_csv_gz, write_csv_gz

ODD_TEXT = ['a,b', ' say "hi"  ', 'Zürich Ærø', '', None, 'line\nbreak']


def _bars(spark):
    rows = [(t, dt.date(2024, 1, 2 + i), 1.5, 2.0, None, 1.25, 10 + i, dt.datetime(2024, 1, 2, 21, 0, 0, 123456),
             src, None)
            for i, (t, src) in enumerate(zip(["0815", "NA", "QRS.B", "abcd", "IDX", "ÉTF"], ODD_TEXT))]
    return spark.createDataFrame(rows, BAR_SCHEMA)


def test_csv_gz_round_trips_and_replaces(spark, scratch):
    bars = _bars(spark)
    path = f"{scratch}/csv"
    write_csv_gz(bars.limit(2), path)
    write_csv_gz(bars, path)
    back = read_csv_gz(spark, path, BAR_SCHEMA)
    want = [r.asDict() for r in bars.collect()]
    assert sorted([r.asDict() for r in back.collect()], key=lambda d: d["ticker"]) == sorted(
        want, key=lambda d: d["ticker"])
    assert spark.read.csv(path, header=True, multiLine=True, escape='"').count() == 6  # any reader of the folder sees one version
    with_duckdb = duckdb.sql(
        f"SELECT ticker, source FROM read_csv('{path}/*.csv.gz', header=true, all_varchar=true, quote='\"', "
        "escape='\"')").fetchall()
    assert sorted(with_duckdb, key=lambda r: r[0]) == sorted(
        [(r.ticker, r.source if r.source != "" else None) for r in bars.collect()], key=lambda r: r[0])


def test_an_unfinished_write_hides_nothing(spark, scratch):
    path = f"{scratch}/csv"
    write_csv_gz(_bars(spark), path)
    with pytest.raises(Exception, match="too late"):
        write_csv_gz(_bars(spark).select(F.raise_error(F.lit("too late")).cast("string").alias("x")), path)
    assert read_csv_gz(spark, path, BAR_SCHEMA).count() == 6


def test_raw_landing_keeps_text_and_latest_write(spark, scratch):
    lake = Lake(spark, f"{scratch}/lake")
    key = "raw/stocks/year=2024/month=01/day=02/0815.json"
    other = "raw/stocks/year=2024/month=01/day=03/0815.json"
    first = [(key, "0815", "2024-01-02", "1.0", "1.0", "1.0", "1.0", "12.7", "2024-01-02T21:00:00Z", "manual", None),
             (other, "0815", "2024-01-03", "NaN", "1", "1", "abc", None, "2024-01-03T21:00:00Z", "provider_a", "1.0.0")]
    lake.land_raw(spark.createDataFrame(first, RAW_SCHEMA))
    later = [(key, "0815", "2024-01-02", "2.0", "2.0", "2.0", "2.0", "5", "2024-01-04T08:00:00+00:00", "manual", None)]
    written = lake.land_raw(spark.createDataFrame(later, RAW_SCHEMA))
    assert [r.file_key for r in written.collect()] == [key]
    back = {r.file_key: r for r in lake.raw().collect()}
    assert back[key].close == "2.0" and back[key].ticker == "0815"
    assert back[other].close == "abc" and back[other].volume is None
