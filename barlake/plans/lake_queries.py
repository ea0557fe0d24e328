"""Queries that run the lake's jobs and sinks and read back what they wrote.

Each query builds a fresh lake in a new folder under the session's shared
checkpoint root, seeds it from the stored history where the job needs one,
runs the job over the input tables and returns the written layer as read
back from storage.  Parameters default to the daily schedule: the run date
is the day after the provider's latest bar, a transformation takes the day
before it; the sinks of one day default to the latest day folder in raw.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions.keys import folder_prefix
from barlake.operators.dedup import current_raw
from barlake.operators.extract import DEFAULT_SOURCE, DEFAULT_VERSION, default_clock, extract_day
from barlake.plans import inputs, lake_jobs
from barlake.plans.gold_queries import GOLD_METRICS_SQL, PRICES_AND_METRICS_SQL, STORED_SILVER_SQL, gold_sql
from barlake.plans.raw_queries import (_BAR_LIST, CURRENT_RAW_SQL, DAY_BATCH_SQL, MERGE_HISTORY_SQL,
                                       TYPED_RAW_SQL)
from barlake.plans.provider_queries import _ADJUSTED, _RUN_DATE_SQL, _rounded4, run_date
from barlake.operators.reports import filed_history
from barlake.schemas import BAR_COLUMNS, BAR_SCHEMA, GOLD_COLUMNS, GOLD_SCHEMA, RAW_SCHEMA
from barlake.session import work_folder
from barlake.sources.lake import Lake, read_csv_gz, replace_files, write_csv_gz
from barlake.sources.provider import latest_local_date
from barlake.sources.tables import table

GOLD_TABLE = "gold_stocks"

# Instants in JSON keep six fraction digits and their offset.
INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# The first of the three reporting statements over the catalog table.
PRICES_AND_METRICS_TEXT = (
    f"SELECT ticker, date, close, ma7, ma30, rsi14 FROM {GOLD_TABLE} ORDER BY ticker, date")


# The statements below give the same results in SQL over the input tables
# (DuckDB dialect, UTC session) for the default parameters.

# Silver after every accepted folder day: a day with a record that does not
# type is skipped; among new pairs the smallest key wins, and keys sort by
# their folder day first.
REBUILT_SILVER_SQL = f"""
WITH t AS (SELECT *, regexp_extract(file_key, 'year=([0-9]{{4}})/month=([0-9]{{2}})/day=([0-9]{{2}})/') AS folder
           FROM ({TYPED_RAW_SQL})),
good AS (SELECT * FROM t WHERE folder <> '' AND folder NOT IN (SELECT folder FROM t WHERE NOT ok)),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY file_key) AS rn
                          FROM good) WHERE rn = 1),
s AS ({STORED_SILVER_SQL})
SELECT * FROM s
UNION ALL
SELECT {_BAR_LIST} FROM firsts f
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.ticker = f.ticker AND s.date = f.date)
"""
REBUILD_LAKE_SQL = gold_sql(REBUILT_SILVER_SQL)
SINK_GOLD_SQL = gold_sql(MERGE_HISTORY_SQL)
SINK_SILVER_SQL = MERGE_HISTORY_SQL
SINK_BRONZE_SQL = f"SELECT {_BAR_LIST} FROM ({DAY_BATCH_SQL})"
SINK_RAW_JSON_SQL = CURRENT_RAW_SQL
SINK_CSV_GZ_SQL = STORED_SILVER_SQL
REGISTER_GOLD_TABLE_SQL = GOLD_METRICS_SQL
EXPORT_QUERY_RESULT_SQL = PRICES_AND_METRICS_SQL
SKIP_EMPTY_BATCH_SQL = f"""
SELECT CAST(regexp_replace(max(regexp_extract(file_key, '^raw/stocks/year=[0-9]{{4}}/month=[0-9]{{2}}/day=[0-9]{{2}}/')),
                          '^raw/stocks/year=([0-9]+)/month=([0-9]+)/day=([0-9]+)/$', '\\1-\\2-\\3') AS DATE) AS date,
       (SELECT count(*) FROM ({DAY_BATCH_SQL})) AS records, 'ok' AS status
FROM raw_bars
"""


_PROVIDER_SQL = f"""
SELECT *, raw_key_day(ticker, date) AS file_key
FROM (SELECT p.*, CAST(timezone(t.exchange_tz, p.ts) AS DATE) AS date, row_number() OVER (
        PARTITION BY p.ticker, CAST(timezone(t.exchange_tz, p.ts) AS DATE)
        ORDER BY p.ts, p.volume IS NULL OR isnan(p.volume), p.adj_close IS NULL, p.open, p.high, p.low, p.close, p.volume, p.adj_close) AS rn
      FROM provider_bars p JOIN tickers t USING (ticker) WHERE t.in_universe)
WHERE rn = 1
""".replace("raw_key_day(ticker, date)", "strftime(date, 'raw/stocks/year=%Y/month=%m/day=%d/') || ticker || '.json'")
_LANDED_SQL = f"""
SELECT file_key, ticker, date, {', '.join(f"{_rounded4('(' + sql + ')')} AS {c}" for c, sql in _ADJUSTED.items())},
  CAST(trunc(volume) AS BIGINT) AS volume, CAST({_RUN_DATE_SQL} AS TIMESTAMPTZ) + INTERVAL 21 HOUR AS ingested_at,
  'provider_a' AS source, '1.0.0' AS extractor_version
FROM ({_PROVIDER_SQL})
WHERE date <= {_RUN_DATE_SQL} AND volume IS NOT NULL AND NOT isnan(volume) AND file_key NOT IN (SELECT file_key FROM raw_bars)
"""
CATCH_UP_LAKE_SQL = f"""
SELECT * FROM ({gold_sql(f"""
  WITH s AS ({STORED_SILVER_SQL}),
  b AS (SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY file_key) AS rn
        FROM (SELECT file_key, {_BAR_LIST} FROM ({TYPED_RAW_SQL}) WHERE ok UNION ALL SELECT file_key, {_BAR_LIST} FROM ({_LANDED_SQL})))
  SELECT * FROM s UNION ALL
  SELECT {_BAR_LIST} FROM b WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM s WHERE s.ticker = b.ticker AND s.date = b.date)""")})
WHERE ticker IN (SELECT ticker FROM ({_LANDED_SQL}))
"""
BACKFILL_INGEST_SQL = f"""
WITH d AS (SELECT CAST(unnest(generate_series(DATE '2026-09-01', {_RUN_DATE_SQL}, INTERVAL 1 DAY)) AS DATE) AS date),
w AS (SELECT date FROM d WHERE isodow(date) < 6),
u AS (SELECT ticker FROM tickers WHERE in_universe),
c AS (SELECT w.date AS run, u.ticker, p.file_key, p.volume, row_number() OVER (PARTITION BY w.date, u.ticker ORDER BY p.date) AS rn
      FROM w CROSS JOIN u LEFT JOIN ({_PROVIDER_SQL}) p ON p.ticker = u.ticker AND p.date >= w.date AND p.date < w.date + 5),
s AS (SELECT *, CASE WHEN file_key IS NULL THEN 'no_data' WHEN volume IS NULL OR isnan(volume) THEN 'error' ELSE 'ok' END AS status
      FROM c WHERE rn = 1),
k AS (SELECT *, status = 'ok' AND run = min(run) FILTER (WHERE status = 'ok') OVER (PARTITION BY file_key)
             AND file_key NOT IN (SELECT file_key FROM raw_bars) AS fresh FROM s)
SELECT run AS date, count(*) FILTER (WHERE status = 'ok') AS records, count(*) FILTER (WHERE status = 'error') AS errors,
  count(*) FILTER (WHERE status = 'no_data') AS no_data, count(*) FILTER (WHERE fresh) AS new_keys
FROM k GROUP BY run
"""
_FILED_SQL = """
SELECT '{layer}' AS layer, ticker, CAST(year(date) AS INTEGER) AS year, count(*) AS bars, min(date) AS first_date, max(date) AS last_date,
  count(close) AS closes, {averages} AS ma30s
FROM ({rows}) GROUP BY ALL
"""
TICKER_LAKE_SQL = (_FILED_SQL.format(layer="silver", averages="CAST(NULL AS BIGINT)", rows=STORED_SILVER_SQL)
                   + "UNION ALL" + _FILED_SQL.format(layer="gold", averages="count(ma30)", rows=GOLD_METRICS_SQL))


def _lake(spark: SparkSession, name: str, by_ticker: bool = False) -> Lake:
    return Lake(spark, work_folder(spark, name), by_ticker)


def _seeded(spark: SparkSession, folder: str, name: str, by_ticker: bool = False) -> Lake:
    lake = _lake(spark, name, by_ticker)
    lake_jobs.seed(lake, inputs.silver(spark, folder))
    return lake


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "raw_bars")


def _yesterday(spark: SparkSession, folder: str) -> date:
    return run_date(spark, folder) - timedelta(days=1)


def _day(spark: SparkSession, folder: str, day: date | None) -> date:
    """``day``, or the latest day folder that holds raw records."""
    return day or inputs.latest_raw_day(spark, folder)


# -- jobs ---------------------------------------------------------------------

def _no_gold(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], GOLD_SCHEMA)


def transform_day(spark: SparkSession, folder: str, day: date | None = None) -> DataFrame:
    """Gold of the tickers one raw day touches, after bronze, silver and gold are written.

    A day without raw records writes nothing, so the lake is not even set up.
    """
    day = day or _yesterday(spark, folder)
    raw = _raw(spark, folder)
    if lake_jobs.raw_in_days(raw, day, day).isEmpty():
        return _no_gold(spark)
    lake = _seeded(spark, folder, "transform-day")
    return lake_jobs.transform_day(lake, raw, day).gold


def transform_latest_day(spark: SparkSession, folder: str) -> DataFrame:
    """``transform_day`` for the latest day that holds raw records."""
    return transform_day(spark, folder, inputs.latest_raw_day(spark, folder))


def replay_days(spark: SparkSession, folder: str, first: date | None = None,
                last: date | None = None) -> DataFrame:
    """Gold of the tickers touched by any accepted day of [first, last]."""
    day = _yesterday(spark, folder)
    first, last = first or day, last or first or day
    raw = _raw(spark, folder)
    if lake_jobs.raw_in_days(raw, first, last).isEmpty():
        return _no_gold(spark)
    lake = _seeded(spark, folder, "replay-days")
    return lake_jobs.replay_days(lake, raw, first, last).gold


def rebuild_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Gold of every ticker after rebuilding from all of raw and the stored history."""
    lake = _lake(spark, "rebuild-lake")
    return lake_jobs.rebuild(lake, _raw(spark, folder), inputs.silver(spark, folder)).gold


def _ingest_args(spark, folder, target, clock):
    run = run_date(spark, folder)
    return (table(spark, folder, "tickers"), table(spark, folder, "provider_bars"), target or run,
            clock or default_clock(run))


def ingest_day(spark: SparkSession, folder: str, target: date | None = None, clock: datetime | None = None,
               source: str = DEFAULT_SOURCE, version: str = DEFAULT_VERSION) -> DataFrame:
    """Per universe ticker, the extracted bar and its status; ok bars landed as raw."""
    tickers, provider, target, clock = _ingest_args(spark, folder, target, clock)
    lake = _lake(spark, "ingest-day")
    return lake_jobs.ingest_day(lake, tickers, provider, target, clock, source, version).extracted


def daily_run(spark: SparkSession, folder: str, target: date | None = None, clock: datetime | None = None,
              source: str = DEFAULT_SOURCE, version: str = DEFAULT_VERSION) -> DataFrame:
    """Gold of the tickers that landed a bar in today's ingestion."""
    tickers, provider, target, clock = _ingest_args(spark, folder, target, clock)
    lake = _lake(spark, "daily-run")
    ingest = lake_jobs.ingest_day(lake, tickers, provider, target, clock, source, version)
    if ingest.written == 0:
        return _no_gold(spark)
    lake_jobs.seed(lake, inputs.silver(spark, folder))
    return lake_jobs.transform_landed(lake, _raw(spark, folder), ingest).gold


def ingest_latest_day(spark: SparkSession, folder: str) -> DataFrame:
    """``ingest_day`` for the latest day on which the provider has a bar of a configured ticker."""
    tickers, provider = table(spark, folder, "tickers"), table(spark, folder, "provider_bars")
    return ingest_day(spark, folder, latest_local_date(provider, tickers.filter(F.col("in_universe"))))


def catch_up_lake(spark: SparkSession, folder: str, last: date | None = None) -> DataFrame:
    """Gold of the tickers for which raw lacked a provider bar, after all gaps up to ``last`` are closed."""
    tickers, provider, last, clock = _ingest_args(spark, folder, last, None)
    lake = _lake(spark, "catch-up")
    return lake_jobs.catch_up(lake, tickers, provider, _raw(spark, folder), inputs.silver(spark, folder), last, clock)


def backfill_ingest(spark: SparkSession, folder: str, first: date = date(2026, 9, 1), last: date | None = None) -> DataFrame:
    """One report for every weekday of a range (to the run date by default) whose bars are fetched into raw."""
    tickers, provider, last, clock = _ingest_args(spark, folder, last, None)
    return lake_jobs.backfill_ingest(_lake(spark, "backfill"), tickers, provider, _raw(spark, folder), first, last, clock)


def ticker_lake(spark: SparkSession, folder: str) -> DataFrame:
    """What silver and gold hold for each ticker and year, once filed that way."""
    lake = _seeded(spark, folder, "by-ticker", by_ticker=True)
    return filed_history("silver", lake.silver()).unionByName(filed_history("gold", lake.gold()))


def export_extract_json(spark: SparkSession, folder: str, target: date | None = None, clock: datetime | None = None,
                        source: str = DEFAULT_SOURCE, version: str = DEFAULT_VERSION,
                        out: str | None = None) -> DataFrame:
    """One extraction run's ok records as a JSON snapshot under ``extract_YYYYMMDD``."""
    tickers, provider, target, clock = _ingest_args(spark, folder, target, clock)
    extracted = extract_day(tickers, provider, target, clock, source, version)
    folder = f"{out or work_folder(spark, 'snapshots')}/extract_{target:%Y%m%d}"
    ok = extracted.filter(F.col("status") == "ok").select(*BAR_COLUMNS)
    replace_files(spark, folder, ok.write.option("timestampFormat", INSTANT_FORMAT).json)
    return (spark.read.schema(BAR_SCHEMA).option("timestampFormat", INSTANT_FORMAT)
            .option("pathGlobFilter", "*.json").json(folder))


# -- sinks --------------------------------------------------------------------

def _day_batch(spark: SparkSession, folder: str, day: date) -> DataFrame:
    current = current_raw(_raw(spark, folder).filter(F.col("file_key").startswith(folder_prefix(day))))
    batches, failed = lake_jobs.day_batches(current)
    bad = failed.first()
    if bad is not None:
        raise lake_jobs.BatchFailed(f"batch of {day} rejected: {bad['reason']} in {bad['file_key']}")
    return batches


def skip_empty_batch(spark: SparkSession, folder: str, day: date | None = None) -> DataFrame:
    """Date, record count and status of one day's bronze write; an empty day writes nothing."""
    day = _day(spark, folder, day)
    lake = _lake(spark, "bronze-day")
    batch = _day_batch(spark, folder, day)
    records = batch.count()
    if records:
        lake.replace_bronze(batch)
    return spark.createDataFrame([(day, records, "ok" if records else "empty")],
                                 "date date, records bigint, status string")


def sink_bronze(spark: SparkSession, folder: str, day: date | None = None) -> DataFrame:
    """The bronze layer read back after writing one day's batch."""
    day = _day(spark, folder, day)
    lake = _lake(spark, "bronze")
    batch = _day_batch(spark, folder, day)
    if not batch.isEmpty():
        lake.replace_bronze(batch)
    return lake.bronze().select(*BAR_COLUMNS)


def sink_silver(spark: SparkSession, folder: str, day: date | None = None) -> DataFrame:
    """Silver read back after merging one day's batch into the stored history."""
    day = _day(spark, folder, day)
    lake = _lake(spark, "silver")
    lake.replace_silver(inputs.silver(spark, folder))
    lake_jobs.insert_new(lake, _day_batch(spark, folder, day))
    return lake.silver()


def sink_gold(spark: SparkSession, folder: str, day: date | None = None) -> DataFrame:
    """The whole gold layer read back after one day's refresh."""
    lake = _seeded(spark, folder, "gold")
    lake_jobs.transform_day(lake, _raw(spark, folder), _day(spark, folder, day))
    return lake.gold().select(*GOLD_COLUMNS)


def sink_raw_json(spark: SparkSession, folder: str) -> DataFrame:
    """The raw layer read back after landing every raw record."""
    lake = _lake(spark, "raw")
    lake.land_raw(_raw(spark, folder))
    return lake.raw().select(*RAW_SCHEMA.fieldNames())


def sink_csv_gz(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stored history written twice as gzip CSV (the second write replacing the first), read back."""
    path = out or work_folder(spark, "csv")
    stored = inputs.silver(spark, folder)
    write_csv_gz(stored, path)
    write_csv_gz(stored, path)
    return read_csv_gz(spark, path, BAR_SCHEMA)


# -- catalog ------------------------------------------------------------------

def register_gold(lake: Lake, name: str = GOLD_TABLE) -> DataFrame:
    """Define ``name`` once over the lake's gold layer, as a catalog view of its 15 typed columns.

    The view names a pattern, not files, so every query reads what the latest
    run has stored, and files of other kinds are passed over.
    """
    columns = ", ".join(GOLD_COLUMNS)
    lake.spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM parquet.`{lake.layer('gold')}/year=*/*.parquet` "
                   "WHERE date IS NOT NULL")
    return lake.spark.table(name)


def register_gold_table(spark: SparkSession, folder: str) -> DataFrame:
    lake = _seeded(spark, folder, "catalog")
    return register_gold(lake)


def lasting_gold_table(spark: SparkSession, folder: str, day: date | None = None) -> DataFrame:
    """The gold table, defined before a day's run and read by its name after it."""
    lake = _seeded(spark, folder, "lasting-catalog")
    register_gold(lake)
    lake_jobs.transform_day(lake, _raw(spark, folder), _day(spark, folder, day))
    return spark.table(GOLD_TABLE)


def export_query_result(spark: SparkSession, folder: str, sql: str = PRICES_AND_METRICS_TEXT,
                        out: str | None = None) -> DataFrame:
    """Run ``sql`` over the gold table and store the result as CSV files with a header."""
    register_gold_table(spark, folder)
    result = spark.sql(sql)
    path = out or work_folder(spark, "export")
    write_csv_gz(result, path)
    return read_csv_gz(spark, path, result.schema)
