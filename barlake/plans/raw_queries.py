"""Queries over landed raw records: typing, checks, batches and merges.

A day's batch is the current raw records filed under that day's folder,
typed as bronze and reduced to one row per (ticker, date) with the smallest
``file_key``.  The ``*_SQL`` constants state the same results in SQL over
the input tables (DuckDB dialect) for the default parameters.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions import casting
from barlake.functions.keys import folder_date, is_data_file
from barlake.operators import merge, quality, reports
from barlake.operators.bronze import bronze_cast as typed_bronze
from barlake.operators.bronze import day_batch
from barlake.plans import inputs
from barlake.plans.gold_queries import STORED_SILVER_SQL
from barlake.schemas import BAR_COLUMNS, RAW_SCHEMA
from barlake.session import work_folder
from barlake.sources.lake import Lake
from barlake.sources.tables import table

# A day's queries default to the latest day folder that holds raw records.
_LATEST_FOLDER_SQL = (
    "(SELECT max(regexp_extract(file_key, '^raw/stocks/year=[0-9]{4}/month=[0-9]{2}/day=[0-9]{2}/')) "
    "FROM raw_bars)")
_IN_LATEST_FOLDER = f"starts_with(file_key, {_LATEST_FOLDER_SQL})"

_RAW_TEXT = [f.name for f in RAW_SCHEMA.fields]


# Current raw: per file_key, the landing with the latest ingested_at.
CURRENT_RAW_SQL = """
SELECT file_key, ticker, date, open, high, low, close, volume, ingested_at, source, extractor_version
FROM (SELECT *, row_number() OVER (
        PARTITION BY file_key
        ORDER BY CAST(ingested_at AS TIMESTAMPTZ) DESC, ticker DESC NULLS LAST, date DESC NULLS LAST,
                 open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST,
                 volume DESC NULLS LAST, ingested_at DESC, source DESC NULLS LAST,
                 extractor_version DESC NULLS LAST) AS rn
      FROM raw_bars)
WHERE rn = 1
"""

# Each current record typed on its own, with a flag for records that do not type.
TYPED_RAW_SQL = f"""
SELECT file_key, ticker,
  CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date,
  CASE WHEN isnan(TRY_CAST(open AS DOUBLE)) THEN NULL ELSE TRY_CAST(open AS DOUBLE) END AS open,
  CASE WHEN isnan(TRY_CAST(high AS DOUBLE)) THEN NULL ELSE TRY_CAST(high AS DOUBLE) END AS high,
  CASE WHEN isnan(TRY_CAST(low AS DOUBLE)) THEN NULL ELSE TRY_CAST(low AS DOUBLE) END AS low,
  CASE WHEN isnan(TRY_CAST(close AS DOUBLE)) THEN NULL ELSE TRY_CAST(close AS DOUBLE) END AS close,
  CAST(trunc(TRY_CAST(volume AS DOUBLE)) AS BIGINT) AS volume,
  TRY_CAST(ingested_at AS TIMESTAMPTZ) AS ingested_at, source, extractor_version,
  date AS date_text,
  (try_strptime(date, '%Y-%m-%d') IS NOT NULL AND TRY_CAST(volume AS DOUBLE) IS NOT NULL
   AND TRY_CAST(ingested_at AS TIMESTAMPTZ) IS NOT NULL
   AND (open IS NULL OR TRY_CAST(open AS DOUBLE) IS NOT NULL)
   AND (high IS NULL OR TRY_CAST(high AS DOUBLE) IS NOT NULL)
   AND (low IS NULL OR TRY_CAST(low AS DOUBLE) IS NOT NULL)
   AND (close IS NULL OR TRY_CAST(close AS DOUBLE) IS NOT NULL)) AS ok
FROM ({CURRENT_RAW_SQL})
"""

_BAR_LIST = "ticker, date, open, high, low, close, volume, ingested_at, source, extractor_version"


def _batch_sql(where: str) -> str:
    return f"""
SELECT {_BAR_LIST}, file_key
FROM (SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY file_key) AS rn
      FROM ({TYPED_RAW_SQL}) WHERE {where})
WHERE rn = 1
"""


DAY_BATCH_SQL = _batch_sql(_IN_LATEST_FOLDER)
BRONZE_CAST_SQL = f"SELECT {_BAR_LIST} FROM ({_batch_sql('TRUE')})"
DEDUP_BARS_SQL = f"SELECT {_BAR_LIST}, file_key FROM ({_batch_sql('TRUE')})"
CAST_NUMERIC_SQL = f"""
SELECT file_key, close_num, volume_num,
  (close IS NULL OR close_num IS NOT NULL OR close = 'NaN') AND volume_num IS NOT NULL AS ok
FROM (SELECT file_key, close,
        CASE WHEN isnan(TRY_CAST(close AS DOUBLE)) THEN NULL ELSE TRY_CAST(close AS DOUBLE) END AS close_num,
        CAST(trunc(TRY_CAST(volume AS DOUBLE)) AS BIGINT) AS volume_num
      FROM ({CURRENT_RAW_SQL}))
"""
PARSE_DATES_SQL = f"""
SELECT file_key, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS bar_date,
       TRY_CAST(ingested_at AS TIMESTAMPTZ) AS ingested_ts
FROM ({CURRENT_RAW_SQL})
"""
SUFFIX_FILTER_SQL = "SELECT DISTINCT file_key FROM raw_bars WHERE suffix(file_key, '.json')"
_CHECK_COLUMNS = "file_key, ticker, date, open, high, low, close, volume"
CHECK_CLOSE_POSITIVE_SQL = (
    f"SELECT {_CHECK_COLUMNS} FROM ({TYPED_RAW_SQL}) WHERE ok AND NOT coalesce(close > 0, FALSE)")
CHECK_VOLUME_POSITIVE_SQL = (
    f"SELECT {_CHECK_COLUMNS} FROM ({TYPED_RAW_SQL}) WHERE ok AND NOT coalesce(volume > 0, FALSE)")
CHECK_HIGH_GE_LOW_SQL = (
    f"SELECT {_CHECK_COLUMNS} FROM ({TYPED_RAW_SQL}) WHERE ok AND NOT coalesce(high >= low, FALSE)")
QUALITY_REPORT_SQL = f"""
SELECT file_key, ticker, date_text AS date, 'unparseable' AS rule FROM ({TYPED_RAW_SQL}) WHERE NOT ok
UNION ALL SELECT file_key, ticker, date_text, 'close_positive' FROM ({TYPED_RAW_SQL})
  WHERE ok AND NOT coalesce(close > 0, FALSE)
UNION ALL SELECT file_key, ticker, date_text, 'volume_positive' FROM ({TYPED_RAW_SQL})
  WHERE ok AND NOT coalesce(volume > 0, FALSE)
UNION ALL SELECT file_key, ticker, date_text, 'high_ge_low' FROM ({TYPED_RAW_SQL})
  WHERE ok AND NOT coalesce(high >= low, FALSE)
"""
_BROKEN_SQL = {"unparseable": "NOT ok", "close_positive": "ok AND (close > 0) IS NOT TRUE",
               "volume_positive": "ok AND (volume > 0) IS NOT TRUE", "high_ge_low": "ok AND (high >= low) IS NOT TRUE"}
_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT month, source, '{rule}' AS rule, count(*) {'' if rule == 'unparseable' else 'FILTER (WHERE ok)'} AS checked, "
    f"count(*) FILTER (WHERE {broken}) AS violations FROM t GROUP BY month, source" for rule, broken in _BROKEN_SQL.items())
QUALITY_BY_MONTH_SQL = f"""
WITH t AS (SELECT *, CAST(regexp_replace(file_key, '.*year=([0-9]+)/month=([0-9]+)/.*', '\\1-\\2-01') AS DATE) AS month
           FROM ({TYPED_RAW_SQL}))
SELECT *, violations / CASE WHEN checked > 0 THEN checked END AS share FROM ({_COUNTS_SQL})
"""
LANDING_COVERAGE_SQL = """
WITH f AS (SELECT file_key, min(CAST(ingested_at AS TIMESTAMPTZ)) AS arrival FROM raw_bars GROUP BY file_key),
d AS (SELECT CAST(unnest(generate_series(DATE '2019-01-01', DATE '2027-12-31', INTERVAL 1 DAY)) AS DATE) AS date),
p AS (SELECT t.exchange, d.date, t.ticker, f.arrival
      FROM d JOIN tickers t ON t.listed_on <= d.date AND (t.delisted_on IS NULL OR t.delisted_on > d.date)
      LEFT JOIN f ON f.file_key = strftime(d.date, 'raw/stocks/year=%Y/month=%m/day=%d/') || t.ticker || '.json')
SELECT exchange, date, count(*) AS expected, count(arrival) AS landed,
  coalesce(list(ticker ORDER BY ticker) FILTER (WHERE arrival IS NULL), []) AS missing,
  count(*) FILTER (WHERE CAST(arrival AT TIME ZONE 'UTC' AS DATE) = date) AS on_time, max(arrival) AS last_arrival
FROM p GROUP BY exchange, date HAVING count(arrival) > 0
"""
SCAN_RAW_DAY_SQL = (
    f"SELECT * FROM ({CURRENT_RAW_SQL}) WHERE {_IN_LATEST_FOLDER} AND suffix(file_key, '.json')")
DISTINCT_TICKERS_SQL = f"SELECT ticker, count(*) AS n_rows FROM ({DAY_BATCH_SQL}) GROUP BY ticker"
MERGE_HISTORY_SQL = f"""
WITH s AS ({STORED_SILVER_SQL}), b AS ({DAY_BATCH_SQL})
SELECT * FROM s
UNION ALL
SELECT {_BAR_LIST} FROM b WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.ticker = b.ticker AND s.date = b.date)
"""
MERGE_HISTORY_NEW_WINS_SQL = f"""
WITH s AS ({STORED_SILVER_SQL}), b AS ({DAY_BATCH_SQL})
SELECT * FROM s WHERE NOT EXISTS (SELECT 1 FROM b WHERE s.ticker = b.ticker AND s.date = b.date)
UNION ALL
SELECT {_BAR_LIST} FROM b
"""
TOUCHED_HISTORY_SQL = f"""
WITH s AS ({STORED_SILVER_SQL}), b AS ({DAY_BATCH_SQL})
SELECT * FROM s WHERE ticker IN (SELECT ticker FROM b)
"""
UNION_BY_NAME_SQL = f"""
SELECT {_BAR_LIST}, snapshot_year FROM silver_bars
UNION ALL
SELECT {_BAR_LIST}, CAST(NULL AS INTEGER) FROM ({DAY_BATCH_SQL})
"""
TRANSFORM_SUMMARY_SQL = f"""
WITH s AS ({STORED_SILVER_SQL}), b AS ({DAY_BATCH_SQL})
SELECT CAST(regexp_replace({_LATEST_FOLDER_SQL}, '^raw/stocks/year=([0-9]+)/month=([0-9]+)/day=([0-9]+)/$',
                          '\\1-\\2-\\3') AS DATE) AS date,
  (SELECT count(*) FROM ({CURRENT_RAW_SQL}) WHERE {_IN_LATEST_FOLDER}) AS raw_rows,
  (SELECT count(*) FROM b) AS records,
  (SELECT count(DISTINCT ticker) FROM b) AS tickers,
  (SELECT count(*) FROM b WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.ticker = b.ticker AND s.date = b.date))
    AS new_rows
"""


def resolve_day(spark: SparkSession, folder: str, day: date | None) -> date:
    """``day``, or the latest day folder holding raw records."""
    return day if day is not None else inputs.latest_raw_day(spark, folder)


def batch(spark: SparkSession, folder: str, day: date | None = None) -> DataFrame:
    """The typed, deduplicated batch of one folder day (keeps ``file_key``)."""
    return day_batch(inputs.current(spark, folder, resolve_day(spark, folder, day)))


def bronze_cast(spark: SparkSession, folder: str) -> DataFrame:
    """All current raw records typed as bronze, one row per (ticker, date)."""
    return typed_bronze(inputs.current(spark, folder))


def dedup_bars(spark: SparkSession, folder: str) -> DataFrame:
    return typed_bronze(inputs.current(spark, folder), keep_file_key=True)


def cast_numeric(spark: SparkSession, folder: str) -> DataFrame:
    close, volume = F.col("close"), F.col("volume")
    return inputs.current(spark, folder).select(
        "file_key",
        casting.text_to_double(close).alias("close_num"),
        casting.text_to_long(volume).alias("volume_num"),
        (casting.text_double_ok(close) & casting.text_long_ok(volume)).alias("ok"),
    )


def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.current(spark, folder).select(
        "file_key",
        casting.text_to_date(F.col("date")).alias("bar_date"),
        casting.text_to_timestamp(F.col("ingested_at")).alias("ingested_ts"),
    )


def suffix_filter(spark: SparkSession, folder: str) -> DataFrame:
    keys = table(spark, folder, "raw_bars").select("file_key")
    return keys.filter(is_data_file(F.col("file_key"))).distinct()


def check_close_positive(spark: SparkSession, folder: str) -> DataFrame:
    return quality.rule_violations(inputs.current(spark, folder), "close_positive")


def check_volume_positive(spark: SparkSession, folder: str) -> DataFrame:
    return quality.rule_violations(inputs.current(spark, folder), "volume_positive")


def check_high_ge_low(spark: SparkSession, folder: str) -> DataFrame:
    return quality.rule_violations(inputs.current(spark, folder), "high_ge_low")


def quality_report(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Each violation of a quality rule, stored with the number of violations of each rule.

    With ``strict``, any violation fails the job after the report is stored.
    """
    lake = Lake(spark, work_folder(spark, "quality"))
    return report_quality(lake, inputs.current(spark, folder), strict)


def report_quality(lake: Lake, current: DataFrame, strict: bool = False) -> DataFrame:
    """Store the quality report of ``current`` raw in ``lake``; rules are counted while it is written."""
    report = lake.replace_report("quality", quality.quality_report(current), folder_date(F.col("file_key")), count_by="rule",
                                 counted=quality.ALL_RULES)
    return quality.enforce(report) if strict else report


def quality_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """How many records of each month and source break each quality rule."""
    return quality.quality_by_month(inputs.current(spark, folder))


def landing_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the tickers listed on an exchange reached raw on each trading day."""
    return quality.landing_coverage(table(spark, folder, "raw_bars"), table(spark, folder, "tickers"))


def scan_raw_day(spark: SparkSession, folder: str, day: date | None = None) -> DataFrame:
    rows = inputs.current(spark, folder, resolve_day(spark, folder, day))
    return rows.filter(is_data_file(F.col("file_key"))).select(*_RAW_TEXT)


def distinct_tickers(spark: SparkSession, folder: str, day: date | None = None) -> DataFrame:
    return reports.distinct_tickers(batch(spark, folder, day))


def merge_history(spark: SparkSession, folder: str, day: date | None = None) -> DataFrame:
    return merge.merge_history(inputs.silver(spark, folder), batch(spark, folder, day))


def merge_history_new_wins(spark: SparkSession, folder: str, day: date | None = None) -> DataFrame:
    return merge.merge_history_new_wins(inputs.silver(spark, folder), batch(spark, folder, day))


def touched_history(spark: SparkSession, folder: str, day: date | None = None) -> DataFrame:
    return merge.touched_history(inputs.silver(spark, folder), batch(spark, folder, day)).select(*BAR_COLUMNS)


def union_by_name(spark: SparkSession, folder: str, day: date | None = None) -> DataFrame:
    stored = table(spark, folder, "silver_bars").select(*BAR_COLUMNS, "snapshot_year")
    return merge.union_by_name(stored, batch(spark, folder, day).select(*BAR_COLUMNS))


def transform_summary(spark: SparkSession, folder: str, day: date | None = None) -> DataFrame:
    day = resolve_day(spark, folder, day)
    current = inputs.current(spark, folder, day)
    return reports.transform_summary(day, current, day_batch(current), inputs.silver(spark, folder))
