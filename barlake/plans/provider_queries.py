"""Queries over the provider's history, the universe and extraction requests.

The run date defaults to the day after the provider's latest bar, which is
when a daily run would look for new bars; extraction for a single day
defaults to that latest bar's day.  The ``*_SQL`` constants state the same
results in SQL over the input tables (DuckDB dialect, UTC session).
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions import rounding
from barlake.functions.dates import iso_date_text, local_date, utc_iso_text
from barlake.operators import extract
from barlake.operators.reports import ingest_summary as summarize_ingest
from barlake.sources import provider as provider_source
from barlake.sources.tables import table

# The run date is the day after the provider's latest local bar date.
_RUN_DATE_SQL = """(SELECT max(CAST(timezone(t.exchange_tz, p.ts) AS DATE)) + 1
  FROM provider_bars p JOIN tickers t USING (ticker))"""
_LOCAL = "CAST(timezone(t.exchange_tz, p.ts) AS DATE)"


def _rounded4(col: str) -> str:
    return f"CASE WHEN isnan({col}) THEN NULL ELSE CAST(printf('%.4f', {col}) AS DOUBLE) END"


def _metric(col: str, n: int) -> str:
    return f"CASE WHEN isnan({col}) THEN NULL ELSE round_even({col} * 1e{n}, 0) / 1e{n} + 0.0 END"


NORMALIZE_BAR_SQL = f"""
SELECT p.ticker, {_LOCAL} AS date, {_rounded4('p.open')} AS open, {_rounded4('p.high')} AS high,
  {_rounded4('p.low')} AS low, {_rounded4('p.close')} AS close, CAST(trunc(p.volume) AS BIGINT) AS volume
FROM provider_bars p JOIN tickers t USING (ticker)
"""
ROUND_PRICE_SQL = f"""
SELECT ticker, ts, {_rounded4('open')} AS open, {_rounded4('high')} AS high, {_rounded4('low')} AS low,
  {_rounded4('close')} AS close
FROM provider_bars
"""
ROUND_METRIC_SQL = f"""
SELECT ticker, ts, {_metric('close', 2)} AS r2, {_metric('close', 4)} AS r4, {_metric('close', 6)} AS r6
FROM provider_bars
"""
FORMAT_DATES_SQL = f"""
SELECT DISTINCT p.ticker, p.ts, {_LOCAL} AS local_date, strftime({_LOCAL}, '%Y-%m-%d') AS date_text,
  strftime(p.ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') AS ts_text
FROM provider_bars p JOIN tickers t USING (ticker)
"""
ADJUST_PRICES_SQL = """
SELECT ticker, ts,
  CASE WHEN adj_close IS NULL THEN open WHEN isnan(close) OR close = 0 THEN NULL
       ELSE open * (adj_close / close) END AS open,
  CASE WHEN adj_close IS NULL THEN high WHEN isnan(close) OR close = 0 THEN NULL
       ELSE high * (adj_close / close) END AS high,
  CASE WHEN adj_close IS NULL THEN low WHEN isnan(close) OR close = 0 THEN NULL
       ELSE low * (adj_close / close) END AS low,
  CASE WHEN adj_close IS NULL THEN close WHEN isnan(close) OR close = 0 THEN NULL ELSE adj_close END AS close,
  volume
FROM provider_bars
"""
FILTER_DATE_RANGE_SQL = f"""
SELECT p.ticker, p.ts, {_LOCAL} AS date, p.open, p.high, p.low, p.close, p.volume, p.adj_close
FROM provider_bars p JOIN tickers t USING (ticker)
WHERE {_LOCAL} >= {_RUN_DATE_SQL} - 7 AND {_LOCAL} < {_RUN_DATE_SQL} - 2
"""
SOURCE_PRICE_HISTORY_SQL = f"""
SELECT DISTINCT p.ticker, p.ts, {_LOCAL} AS date, p.open, p.high, p.low, p.close, p.volume, p.adj_close
FROM provider_bars p JOIN tickers t USING (ticker)
WHERE t.in_universe AND {_LOCAL} >= {_RUN_DATE_SQL} - 30 AND {_LOCAL} < {_RUN_DATE_SQL}
"""
FILTER_UNIVERSE_SQL = """
SELECT * FROM requests WHERE ticker IN (SELECT ticker FROM tickers WHERE in_universe)
"""
DATE_OFFSETS_SQL = f"""
SELECT request_id, coalesce(target_date, {_RUN_DATE_SQL}) AS target,
  coalesce(target_date, {_RUN_DATE_SQL}) + 5 AS window_end, {_RUN_DATE_SQL} - 1 AS replay_default
FROM requests
"""
_CANDIDATES_SQL = f"""
SELECT DISTINCT p.*, {_LOCAL} AS date FROM provider_bars p JOIN tickers t USING (ticker)
"""
ASOF_NEXT_BAR_SQL = f"""
WITH r AS (SELECT request_id, ticker, coalesce(target_date, {_RUN_DATE_SQL}) AS target FROM requests),
c AS ({_CANDIDATES_SQL}),
m AS (SELECT r.request_id, r.ticker, r.target, c.date, c.close,
        row_number() OVER (PARTITION BY r.request_id ORDER BY c.date, c.ts, c.volume IS NULL OR isnan(c.volume), c.adj_close IS NULL,
                           c.open, c.high, c.low, c.close, c.volume, c.adj_close) AS rn
      FROM r JOIN c ON c.ticker = r.ticker AND c.date >= r.target AND c.date < r.target + 5)
SELECT request_id, ticker, target AS target_date, date AS bar_date, close FROM m WHERE rn = 1
"""
_ADJUSTED = {
    p: f"CASE WHEN adj_close IS NULL THEN {p} WHEN isnan(close) OR close = 0 THEN NULL "
       f"ELSE {p} * (adj_close / close) END" for p in ("open", "high", "low")
}
_ADJUSTED["close"] = "CASE WHEN adj_close IS NULL THEN close WHEN isnan(close) OR close = 0 THEN NULL ELSE adj_close END"
EXTRACT_BATCH_SQL = f"""
WITH r AS (SELECT request_id, ticker, coalesce(target_date, {_RUN_DATE_SQL}) AS target FROM requests),
c AS ({_CANDIDATES_SQL}),
m AS (SELECT r.request_id, c.*,
        row_number() OVER (PARTITION BY r.request_id ORDER BY c.date, c.ts, c.volume IS NULL OR isnan(c.volume), c.adj_close IS NULL,
                           c.open, c.high, c.low, c.close, c.volume, c.adj_close) AS rn
      FROM r JOIN c ON c.ticker = r.ticker AND c.date >= r.target AND c.date < r.target + 5),
b AS (SELECT request_id, date, {', '.join(f'{v} AS {k}' for k, v in _ADJUSTED.items())},
        CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume FROM m WHERE rn = 1),
s AS (SELECT r.request_id, r.target, r.ticker, b.*,
        CASE WHEN b.request_id IS NULL THEN 'no_data' WHEN b.volume IS NULL THEN 'error' ELSE 'ok' END AS status
      FROM r LEFT JOIN b ON b.request_id = r.request_id)
SELECT request_id, target AS target_date, status,
  CASE WHEN status = 'error' THEN 'no volume in the provider bar of ' || ticker || ' on ' || CAST(date AS VARCHAR)
  END AS error, ticker,
  CASE WHEN status = 'ok' THEN date END AS date,
  CASE WHEN status = 'ok' THEN {_rounded4('open')} END AS open,
  CASE WHEN status = 'ok' THEN {_rounded4('high')} END AS high,
  CASE WHEN status = 'ok' THEN {_rounded4('low')} END AS low,
  CASE WHEN status = 'ok' THEN {_rounded4('close')} END AS close,
  CASE WHEN status = 'ok' THEN CAST(trunc(volume) AS BIGINT) END AS volume,
  CASE WHEN status = 'ok' THEN CAST({_RUN_DATE_SQL} AS TIMESTAMPTZ) + INTERVAL 21 HOUR END AS ingested_at,
  CASE WHEN status = 'ok' THEN 'provider_a' END AS source,
  CASE WHEN status = 'ok' THEN '1.0.0' END AS extractor_version
FROM s
"""


def run_date(spark: SparkSession, folder: str) -> date:
    """The day after the provider's latest local bar date (one scalar)."""
    return provider_source.latest_local_date(*_inputs(spark, folder)) + timedelta(days=1)


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return table(spark, folder, "provider_bars"), table(spark, folder, "tickers")


def normalize_bar(spark: SparkSession, folder: str) -> DataFrame:
    return extract.normalize_bar(*_inputs(spark, folder))


def stamp_lineage(spark: SparkSession, folder: str, clock: datetime | None = None,
                  source: str = extract.DEFAULT_SOURCE, version: str = extract.DEFAULT_VERSION) -> DataFrame:
    clock = clock or extract.default_clock(run_date(spark, folder))
    return extract.stamped(normalize_bar(spark, folder), clock, source, version)


def round_price(spark: SparkSession, folder: str) -> DataFrame:
    bars = table(spark, folder, "provider_bars")
    return bars.select("ticker", "ts", *[rounding.round_price(F.col(p)).alias(p) for p in extract.PRICES])


def round_metric(spark: SparkSession, folder: str) -> DataFrame:
    close = F.col("close")
    return table(spark, folder, "provider_bars").select(
        "ticker", "ts", *[rounding.round_metric(close, n).alias(f"r{n}") for n in (2, 4, 6)])


def format_dates(spark: SparkSession, folder: str) -> DataFrame:
    provider, tickers = _inputs(spark, folder)
    zones = tickers.select("ticker", "exchange_tz")
    pairs = provider.select("ticker", "ts").distinct().join(zones, "ticker")
    day = local_date(F.col("ts"), F.col("exchange_tz"))
    return pairs.select("ticker", "ts", day.alias("local_date"), iso_date_text(day).alias("date_text"),
                        utc_iso_text(spark, F.col("ts")).alias("ts_text"))


def adjust_prices(spark: SparkSession, folder: str) -> DataFrame:
    bars = extract.adjust_prices(table(spark, folder, "provider_bars"))
    return bars.select("ticker", "ts", *extract.PRICES, "volume")


def filter_date_range(spark: SparkSession, folder: str, target: date | None = None) -> DataFrame:
    """Provider bars of listed tickers in [target, target + 5 days).

    ``target`` defaults to a week before the run date.
    """
    target = target or run_date(spark, folder) - timedelta(days=7)
    provider, tickers = _inputs(spark, folder)
    near = provider_source.near_days(provider, target, target + timedelta(days=extract.HORIZON_DAYS))
    rows = extract.in_window(provider_source.with_local_date(near, tickers), target)
    return rows.select("ticker", "ts", "date", "open", "high", "low", "close", "volume", "adj_close")


def source_price_history(spark: SparkSession, folder: str, start: date | None = None,
                         end: date | None = None, symbols=None) -> DataFrame:
    """Universe bars of the 30 days before the run date unless a range is given."""
    end = end or run_date(spark, folder)
    start = start or end - timedelta(days=30)
    return provider_source.price_history(*_inputs(spark, folder), start, end, symbols)


def filter_universe(spark: SparkSession, folder: str) -> DataFrame:
    return extract.universe_requests(table(spark, folder, "requests"), table(spark, folder, "tickers"))


def date_offsets(spark: SparkSession, folder: str, run: date | None = None) -> DataFrame:
    return extract.request_days(table(spark, folder, "requests"), run or run_date(spark, folder))


def asof_next_bar(spark: SparkSession, folder: str, run: date | None = None) -> DataFrame:
    provider, tickers = _inputs(spark, folder)
    return extract.asof_next_bar(table(spark, folder, "requests"), provider, tickers,
                                 run or run_date(spark, folder))


def extract_batch(spark: SparkSession, folder: str, run: date | None = None,
                  clock: datetime | None = None, source: str = extract.DEFAULT_SOURCE,
                  version: str = extract.DEFAULT_VERSION) -> DataFrame:
    provider, tickers = _inputs(spark, folder)
    run = run or run_date(spark, folder)
    return extract.extract_batch(table(spark, folder, "requests"), provider, tickers, run,
                                 clock or extract.default_clock(run), source, version)


def extracted_day(spark: SparkSession, folder: str, target: date | None = None,
                  clock: datetime | None = None, source: str = extract.DEFAULT_SOURCE,
                  version: str = extract.DEFAULT_VERSION) -> tuple[date, DataFrame]:
    """One target day's extraction for the universe (default: the run date)."""
    run = run_date(spark, folder)
    target = target or run
    provider, tickers = _inputs(spark, folder)
    return target, extract.extract_day(tickers, provider, target, clock or extract.default_clock(run),
                                       source, version)


def ingest_summary(spark: SparkSession, folder: str, target: date | None = None, clock: datetime | None = None,
                   source: str = extract.DEFAULT_SOURCE, version: str = extract.DEFAULT_VERSION) -> DataFrame:
    """Counts and raw keys of one target day's extraction."""
    target, rows = extracted_day(spark, folder, target, clock, source, version)
    return summarize_ingest(target, rows)

