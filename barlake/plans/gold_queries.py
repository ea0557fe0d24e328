"""Queries over stored silver and the gold table derived from it.

Each function takes a session and the folder holding the input tables and
returns a DataFrame.  The ``*_SQL`` constants state the same results in
plain SQL over the input tables (DuckDB dialect); the tests compare the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions.dates import partition_parts as date_parts
from barlake.functions.keys import GOLD_PREFIX, SILVER_PREFIX, bronze_key, history_key, raw_key
from barlake.operators import indicators, reports
from barlake.operators.dedup import latest_snapshot_rows, stored_silver
from barlake.plans import inputs
from barlake.schemas import BAR_COLUMNS, BAR_SCHEMA
from barlake.sources.tables import table

DEFAULT_DAY = "2026-04-02"

# Instants keep all six fraction digits and their offset in JSON text.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

# Stored silver: one row per (ticker, date), the smallest snapshot_year winning.
STORED_SILVER_SQL = """
SELECT ticker, date, open, high, low, close, volume, ingested_at, source, extractor_version
FROM (SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY snapshot_year) AS rn
      FROM silver_bars)
WHERE rn = 1
"""

# Gold: a history plus the five indicators, computed per ticker by row.
def gold_sql(history_sql: str) -> str:
    """Gold over the bars ``history_sql`` returns (one row per ticker and date)."""
    return f"""
WITH s AS ({history_sql}),
b AS (SELECT *, CASE WHEN isnan(close) THEN NULL ELSE close END AS c,
             CAST(round_even(CASE WHEN isnan(close) THEN NULL ELSE close END * 1e8, 0) AS BIGINT) AS cu
      FROM s),
d AS (
  SELECT *,
    count(c) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS n7,
    sum(cu) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS s7,
    count(c) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS n30,
    sum(cu) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS s30,
    lag(c) OVER (PARTITION BY ticker ORDER BY date) AS pc,
    count(*) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS n14
  FROM b),
r AS (
  SELECT *,
    round_even((c / CASE WHEN pc <> 0 THEN pc END - 1) * 1e6, 0) / 1e6 + 0.0 AS ret,
    CASE WHEN c - pc > 0 THEN c - pc ELSE 0.0 END AS gain,
    CASE WHEN c - pc < 0 THEN pc - c ELSE 0.0 END AS loss
  FROM d),
m AS (
  SELECT *,
    count(ret) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS nr,
    stddev_samp(ret) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS sd,
    avg(gain) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS g,
    avg(loss) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS l
  FROM r)
SELECT ticker, date, open, high, low, close, volume, ingested_at, source, extractor_version,
  CASE WHEN n7 = 7 THEN round_even(s7 / 7e8 * 1e4, 0) / 1e4 + 0.0 END AS ma7,
  CASE WHEN n30 = 30 THEN round_even(s30 / 3e9 * 1e4, 0) / 1e4 + 0.0 END AS ma30,
  ret AS daily_return,
  CASE WHEN nr = 30 THEN round_even(sd * 1e6, 0) / 1e6 + 0.0 END AS volatility_30,
  CASE WHEN n14 < 14 THEN NULL
       WHEN l > 0 THEN round_even((100 - 100 / (1 + g / l)) * 100, 0) / 100 + 0.0
       WHEN g > 0 THEN 100.0 END AS rsi14
FROM m
"""


GOLD_METRICS_SQL = gold_sql(STORED_SILVER_SQL)

# Per-ticker deltas and the 14-row mean gain and loss, unrounded.
DELTAS_SQL = f"""
WITH s AS ({STORED_SILVER_SQL}),
d AS (SELECT ticker, date, close - lag(close) OVER (PARTITION BY ticker ORDER BY date) AS delta,
             count(*) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS n14
      FROM s)
SELECT ticker, date, delta,
  CASE WHEN n14 = 14 THEN avg(CASE WHEN delta > 0 THEN delta ELSE 0.0 END)
       OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS avg_gain14,
  CASE WHEN n14 = 14 THEN avg(CASE WHEN delta < 0 THEN -delta ELSE 0.0 END)
       OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS avg_loss14
FROM d
"""

MA7_SQL = f"SELECT ticker, date, close, ma7 FROM ({GOLD_METRICS_SQL})"
MA30_SQL = f"SELECT ticker, date, close, ma30 FROM ({GOLD_METRICS_SQL})"
DAILY_RETURN_SQL = f"SELECT ticker, date, close, daily_return FROM ({GOLD_METRICS_SQL})"
VOLATILITY_30_SQL = f"SELECT ticker, date, daily_return, volatility_30 FROM ({GOLD_METRICS_SQL})"
RSI14_SQL = f"SELECT ticker, date, rsi14 FROM ({GOLD_METRICS_SQL})"
PRICE_DELTA_SQL = f"SELECT ticker, date, delta FROM ({DELTAS_SQL})"
AVG_GAIN14_SQL = f"SELECT ticker, date, avg_gain14 FROM ({DELTAS_SQL})"
AVG_LOSS14_SQL = f"SELECT ticker, date, avg_loss14 FROM ({DELTAS_SQL})"

# Returns where a missing close is carried forward.
DAILY_RETURN_FFILL_SQL = f"""
WITH s AS ({STORED_SILVER_SQL}),
f AS (SELECT ticker, date,
        last_value(CASE WHEN isnan(close) THEN NULL ELSE close END IGNORE NULLS)
          OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled_close
      FROM s),
p AS (SELECT *, lag(filled_close) OVER (PARTITION BY ticker ORDER BY date) AS prev FROM f)
SELECT ticker, date, filled_close,
  round_even((filled_close / CASE WHEN prev <> 0 THEN prev END - 1) * 1e6, 0) / 1e6 + 0.0 AS daily_return
FROM p
"""

PRICES_AND_METRICS_SQL = (
    f"SELECT ticker, date, close, ma7, ma30, rsi14 FROM ({GOLD_METRICS_SQL}) ORDER BY ticker, date")
CLOSE_LEADERBOARD_SQL = (
    f"SELECT ticker, close FROM ({GOLD_METRICS_SQL}) WHERE date = DATE '{DEFAULT_DAY}' "
    "ORDER BY close DESC NULLS LAST, ticker")
DAYS_PER_TICKER_SQL = (
    "SELECT ticker, count(DISTINCT date) AS dias FROM silver_bars GROUP BY ticker ORDER BY ticker")
FILTER_DATE_SQL = f"SELECT * FROM ({GOLD_METRICS_SQL}) WHERE date = DATE '{DEFAULT_DAY}'"
PROJECT_COLUMNS_SQL = f"SELECT ticker, date, close FROM ({GOLD_METRICS_SQL})"
REGISTER_GOLD_TABLE_SQL = GOLD_METRICS_SQL
SORT_SERIES_SQL = f"SELECT * FROM ({STORED_SILVER_SQL}) ORDER BY ticker, date"
FIRST_RECORD_SQL = """
SELECT ticker, date, open, high, low, close, volume, ingested_at, source, extractor_version
FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date, snapshot_year) AS rn FROM silver_bars)
WHERE rn = 1
"""
DEDUP_HISTORY_SQL = """
SELECT ticker, date, open, high, low, close, volume, ingested_at, source, extractor_version, snapshot_year
FROM (SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY snapshot_year) AS rn FROM silver_bars)
WHERE rn = 1
"""
SCAN_SILVER_HISTORY_SQL = f"SELECT * FROM ({STORED_SILVER_SQL}) ORDER BY ticker, date"
JSON_ROUNDTRIP_SQL = STORED_SILVER_SQL
PARTITION_PARTS_SQL = """
SELECT DISTINCT date, CAST(year(date) AS INTEGER) AS year, strftime(date, '%m') AS month,
       strftime(date, '%d') AS day
FROM silver_bars
"""
LAYER_KEYS_SQL = """
SELECT DISTINCT ticker, date,
  'raw/stocks/' || strftime(date, 'year=%Y/month=%m/day=%d/') || ticker || '.json' AS raw_key,
  'bronze/stocks/' || strftime(date, 'year=%Y/month=%m/day=%d/') || 'data.csv.gz' AS bronze_key,
  'silver/stocks/ticker=' || ticker || strftime(date, '/year=%Y/') || 'data.csv.gz' AS silver_key,
  'gold/stocks/ticker=' || ticker || strftime(date, '/year=%Y/') || 'data.csv.gz' AS gold_key
FROM silver_bars
"""


def gold_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Stored silver with the five indicators appended."""
    return inputs.gold(spark, folder)


def _indicator(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return gold_metrics(spark, folder).select("ticker", "date", *columns)


def ma7(spark: SparkSession, folder: str) -> DataFrame:
    return _indicator(spark, folder, "close", "ma7")


def ma30(spark: SparkSession, folder: str) -> DataFrame:
    return _indicator(spark, folder, "close", "ma30")


def daily_return(spark: SparkSession, folder: str) -> DataFrame:
    return _indicator(spark, folder, "close", "daily_return")


def volatility_30(spark: SparkSession, folder: str) -> DataFrame:
    return _indicator(spark, folder, "daily_return", "volatility_30")


def rsi14(spark: SparkSession, folder: str) -> DataFrame:
    return _indicator(spark, folder, "rsi14")


def _deltas(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.with_deltas(inputs.silver(spark, folder))


def price_delta(spark: SparkSession, folder: str) -> DataFrame:
    return _deltas(spark, folder).select("ticker", "date", "delta")


def avg_gain14(spark: SparkSession, folder: str) -> DataFrame:
    return _deltas(spark, folder).select("ticker", "date", "avg_gain14")


def avg_loss14(spark: SparkSession, folder: str) -> DataFrame:
    return _deltas(spark, folder).select("ticker", "date", "avg_loss14")


def daily_return_ffill(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.filled_close_return(inputs.silver(spark, folder)).select(
        "ticker", "date", "filled_close", "daily_return")


def conditional_arith(spark: SparkSession, folder: str) -> DataFrame:
    """The indicator rules' conditional pieces, side by side per row.

    Gain and loss replace the other sign by 0, the loss negates the delta,
    and the return divides without raising on a zero or missing close.
    """
    staged = indicators.with_deltas(inputs.silver(spark, folder))
    d = F.col("delta")
    return staged.select(
        "ticker", "date", "delta",
        F.when(d > 0, d).otherwise(F.lit(0.0)).alias("gain"),
        F.when(d < 0, -d).otherwise(F.lit(0.0)).alias("loss"),
        indicators.daily_return().alias("daily_return"),
        indicators.rsi(F.col("avg_gain14"), F.col("avg_loss14")).alias("rsi14"),
    )


def prices_and_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return reports.prices_and_metrics(gold_metrics(spark, folder))


def close_leaderboard(spark: SparkSession, folder: str, day: str = DEFAULT_DAY) -> DataFrame:
    return reports.close_leaderboard(gold_metrics(spark, folder), day)


def days_per_ticker(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per ticker of gold; only the key columns are needed, so the
    count runs on stored silver without computing indicators."""
    return reports.days_per_ticker(inputs.silver(spark, folder))


def filter_ticker(spark: SparkSession, folder: str, ticker: str = "IDX") -> DataFrame:
    """One ticker's gold rows.  The filter sits above the windows, so the
    indicators still see the ticker's full history; Catalyst pushes a filter
    on the window's partition key below it, into the scan."""
    return reports.select_ticker(gold_metrics(spark, folder), ticker)


def filter_date(spark: SparkSession, folder: str, day: str = DEFAULT_DAY) -> DataFrame:
    return reports.on_date(gold_metrics(spark, folder), day)


def project_columns(spark: SparkSession, folder: str,
                    columns: Sequence[str] = ("ticker", "date", "close")) -> DataFrame:
    return reports.project(gold_metrics(spark, folder), columns)


def sort_series(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sort_series(inputs.silver(spark, folder))


def first_record(spark: SparkSession, folder: str) -> DataFrame:
    return reports.first_record(table(spark, folder, "silver_bars"))


def dedup_history(spark: SparkSession, folder: str) -> DataFrame:
    return latest_snapshot_rows(table(spark, folder, "silver_bars")).select(*BAR_COLUMNS, "snapshot_year")


def scan_silver_history(spark: SparkSession, folder: str, tickers: Sequence[str] | None = None) -> DataFrame:
    """Stored history of ``tickers`` (default all), ordered by ticker and date."""
    raw = table(spark, folder, "silver_bars")
    if tickers is not None:
        raw = raw.filter(F.col("ticker").isin(list(tickers)))
    return stored_silver(raw).orderBy("ticker", "date")


def partition_parts(spark: SparkSession, folder: str) -> DataFrame:
    dates = table(spark, folder, "silver_bars").select("date").distinct()
    y, m, d = date_parts(F.col("date"))
    return dates.select("date", y.alias("year"), m.alias("month"), d.alias("day"))


def layer_keys(spark: SparkSession, folder: str) -> DataFrame:
    bars = table(spark, folder, "silver_bars").select("ticker", "date").distinct()
    t, d = F.col("ticker"), F.col("date")
    return bars.select(
        "ticker", "date",
        raw_key(t, d).alias("raw_key"),
        bronze_key(d).alias("bronze_key"),
        history_key(SILVER_PREFIX, t, d).alias("silver_key"),
        history_key(GOLD_PREFIX, t, d).alias("gold_key"),
    )


def json_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored bar serialised to JSON text and parsed back with the bar schema."""
    bars = inputs.silver(spark, folder)
    text = bars.select(F.to_json(F.struct(*BAR_COLUMNS), JSON_OPTIONS).alias("json"))
    return text.select(F.from_json("json", BAR_SCHEMA, JSON_OPTIONS).alias("r")).select("r.*")
