"""Queries that follow bars through time: versions of raw, differences between layers, corrections, adjusted prices.

The ``*_SQL`` constants state the same results in SQL over the input tables
(DuckDB dialect, UTC session).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from barlake.functions.keys import folder_date
from barlake.operators import market, raw_history, readjust
from barlake.operators.bronze import rejected_records
from barlake.operators.dedup import current_raw
from barlake.operators.indicators import gold_metrics
from barlake.plans import inputs
from barlake.plans.gold_queries import STORED_SILVER_SQL, gold_sql
from barlake.plans.raw_queries import _BAR_LIST, TYPED_RAW_SQL
from barlake.schemas import BAR_COLUMNS, INDICATOR_COLUMNS
from barlake.session import work_folder
from barlake.sources.lake import Lake, materialize
from barlake.sources.tables import table

# The bar raw holds for each pair: of the current records that type, the one with the smallest key.
RAW_BARS_SQL = f"""
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY file_key) AS rn FROM ({TYPED_RAW_SQL}) WHERE ok)
WHERE rn = 1
"""
# Stored history and the bars of raw that it lacks.
COMPLETED_SILVER_SQL = f"""
WITH s AS ({STORED_SILVER_SQL}), b AS ({RAW_BARS_SQL})
SELECT * FROM s
UNION ALL
SELECT {_BAR_LIST} FROM b WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.ticker = b.ticker AND s.date = b.date)
"""
RAW_VERSIONS_SQL = """
WITH v AS (
  SELECT *, CAST(ingested_at AS TIMESTAMPTZ) AS landed FROM raw_bars),
r AS (
  SELECT *, count(*) OVER (PARTITION BY file_key, landed) AS landings,
    row_number() OVER (PARTITION BY file_key, landed ORDER BY ticker DESC NULLS LAST, date DESC NULLS LAST, open DESC NULLS LAST,
      high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST, ingested_at DESC,
      source DESC NULLS LAST, extractor_version DESC NULLS LAST) AS rn
  FROM v)
SELECT file_key, CAST(row_number() OVER w AS INTEGER) AS version, landed AS valid_from, lead(landed) OVER w AS valid_to, landings,
  ticker, date, open, high, low, close, volume, source, extractor_version
FROM r WHERE rn = 1
WINDOW w AS (PARTITION BY file_key ORDER BY landed)
"""
_CHANGED_SQL = "list_filter([" + ", ".join(
    f"CASE WHEN s.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in raw_history.COMPARED) + "], lambda x: x IS NOT NULL)"
RECONCILE_LAYERS_SQL = f"""
WITH s AS ({STORED_SILVER_SQL}), b AS ({RAW_BARS_SQL}),
n AS (SELECT file_key, count(DISTINCT CAST(ingested_at AS TIMESTAMPTZ)) AS versions FROM raw_bars GROUP BY file_key),
j AS (SELECT coalesce(s.ticker, b.ticker) AS ticker, coalesce(s.date, b.date) AS date, s.close AS silver_close, b.close AS raw_close,
        b.file_key, CASE WHEN s.ticker IS NULL THEN 'only_raw' WHEN b.ticker IS NULL THEN 'only_silver' END AS alone,
        CASE WHEN s.ticker IS NULL OR b.ticker IS NULL THEN [] ELSE {_CHANGED_SQL} END AS changed
      FROM s FULL JOIN b ON s.ticker = b.ticker AND s.date = b.date)
SELECT ticker, date, coalesce(alone, CASE WHEN len(changed) > 0 THEN 'differs' ELSE 'same' END) AS status, changed, silver_close,
  raw_close, file_key, coalesce(versions, 0) AS versions
FROM j LEFT JOIN n USING (file_key)
"""
_PRICE_SQL = "CASE WHEN isnan({c} * factor) THEN NULL ELSE CAST(printf('%.4f', {c} * factor) AS DOUBLE) END AS {c}"
_READJUSTED_SQL = f"""
WITH f AS (SELECT ticker, date, arg_min(adj_close / close, ts) AS factor
           FROM (SELECT p.*, CAST(timezone(t.exchange_tz, p.ts) AS DATE) AS date FROM provider_bars p JOIN tickers t USING (ticker))
           WHERE adj_close IS NOT NULL AND NOT isnan(close) AND close <> 0 GROUP BY ticker, date),
a AS (SELECT s.*, coalesce(f.factor, 1.0) AS factor
      FROM ({COMPLETED_SILVER_SQL}) s ASOF LEFT JOIN f ON s.ticker = f.ticker AND s.date <= f.date)
SELECT ticker, date, {', '.join(_PRICE_SQL.format(c=c) for c in ('open', 'high', 'low', 'close'))}, volume, ingested_at, source,
  extractor_version, factor
FROM a
"""
READJUST_HISTORY_SQL = f"""
SELECT {', '.join('g.' + c for c in BAR_COLUMNS)}, a.factor, {', '.join('g.' + c for c in INDICATOR_COLUMNS)}
FROM ({gold_sql(_READJUSTED_SQL)}) g JOIN ({_READJUSTED_SQL}) a ON a.ticker = g.ticker AND a.date = g.date
"""
_CORRECTED_SQL = f"""
SELECT {', '.join(f'CASE WHEN b.ingested_at > s.ingested_at THEN b.{c} ELSE s.{c} END AS {c}' if c not in ('ticker', 'date') else f's.{c}'
                  for c in BAR_COLUMNS)}
FROM ({COMPLETED_SILVER_SQL}) s JOIN ({STORED_SILVER_SQL}) h ON h.ticker = s.ticker AND h.date = s.date
LEFT JOIN ({RAW_BARS_SQL}) b ON b.ticker = s.ticker AND b.date = s.date
UNION ALL
SELECT {_BAR_LIST} FROM ({COMPLETED_SILVER_SQL}) s
WHERE NOT EXISTS (SELECT 1 FROM ({STORED_SILVER_SQL}) h WHERE h.ticker = s.ticker AND h.date = s.date)
"""
_REPORTED = ["close", *INDICATOR_COLUMNS]
CORRECT_HISTORY_SQL = f"""
WITH o AS ({gold_sql(COMPLETED_SILVER_SQL)}), n AS ({gold_sql(_CORRECTED_SQL)}), b AS ({RAW_BARS_SQL}),
j AS (SELECT o.ticker, o.date, ({' OR '.join(f'o.{c} IS DISTINCT FROM n.{c}' for c in raw_history.COMPARED)}) AS corrected, b.file_key,
        o.close IS DISTINCT FROM n.close AS moved, {', '.join(f'o.{c} AS old_{c}, n.{c} AS new_{c}' for c in _REPORTED)}
      FROM o JOIN n ON o.ticker = n.ticker AND o.date = n.date LEFT JOIN b ON b.ticker = o.ticker AND b.date = o.date),
k AS (SELECT *, bool_or(moved) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS reached FROM j)
SELECT ticker, date, corrected, CASE WHEN corrected THEN file_key END AS file_key, {', '.join(f'old_{c}, new_{c}' for c in _REPORTED)}
FROM k WHERE corrected OR reached
"""
_RETURNS_SQL = gold_sql(STORED_SILVER_SQL)
INDEX_BETA_SQL = f"""
WITH g AS (SELECT ticker, date, daily_return AS r FROM ({_RETURNS_SQL}) WHERE daily_return IS NOT NULL),
p AS (SELECT g.ticker, CAST(year(g.date) AS INTEGER) AS year, g.r, i.r AS m FROM g JOIN g i ON i.date = g.date AND i.ticker = 'IDX')
SELECT ticker, year, count(*) AS days, CASE WHEN min(m) < max(m) THEN covar_pop(r, m) / var_pop(m) END AS beta,
  CASE WHEN min(m) < max(m) AND min(r) < max(r) THEN corr(r, m) END AS correlation
FROM p GROUP BY ticker, year
"""
MONTHLY_BARS_SQL = f"""
WITH m AS (SELECT ticker, CAST(date_trunc('month', date) AS DATE) AS month, first(open ORDER BY date) AS open, max(high) AS high,
  min(low) AS low, last(close ORDER BY date) FILTER (WHERE close IS NOT NULL) AS close, CAST(sum(volume) AS BIGINT) AS volume,
  count(*) AS days, CASE WHEN count(daily_return) > 1 THEN round_even(stddev_samp(daily_return) * 1e6, 0) / 1e6 END AS volatility
  FROM ({_RETURNS_SQL}) GROUP BY ALL),
p AS (SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY month) AS before FROM m)
SELECT ticker, month, open, high, low, close, volume, days,
  round_even((close / CASE WHEN before <> 0 THEN before END - 1) * 1e6, 0) / 1e6 + 0.0 AS monthly_return, volatility
FROM p
"""
CROSSOVER_TRADES_SQL = f"""
WITH a AS (SELECT ticker, date, close, count(close) OVER l = 30 AND sum(CAST(close * 1e4 AS HUGEINT)) OVER k * 30
             > sum(CAST(close * 1e4 AS HUGEINT)) OVER l * 7 AS up
           FROM ({STORED_SILVER_SQL})
           WINDOW k AS (PARTITION BY ticker ORDER BY date ROWS 6 PRECEDING), l AS (PARTITION BY ticker ORDER BY date ROWS 29 PRECEDING)),
n AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) - row_number() OVER (PARTITION BY ticker, up ORDER BY date) AS run
      FROM (SELECT ticker, date, close, coalesce(up, false) AS up FROM a)),
t AS (SELECT ticker, min(date) AS entry_date, first(close ORDER BY date) AS entry_close, max(date) AS until, count(*) AS rows_held
      FROM n WHERE up GROUP BY ticker, run),
x AS (SELECT t.*, e.date AS exit_date, e.close AS exit_close
      FROM t ASOF LEFT JOIN (SELECT * FROM a WHERE close IS NOT NULL) e ON t.ticker = e.ticker AND t.until < e.date)
SELECT ticker, entry_date, entry_close, exit_date, exit_close, rows_held,
  exit_close / CASE WHEN entry_close <> 0 THEN entry_close END - 1 AS trade_return
FROM x
"""


def raw_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each raw file with its period of validity."""
    return raw_history.raw_versions(table(spark, folder, "raw_bars"))


def reconcile_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored or raw bar with the fields in which the two layers disagree.

    The result, its count by status and the raw records that don't type are kept in a lake.
    """
    raw = table(spark, folder, "raw_bars")
    lake = Lake(spark, work_folder(spark, "reconciliation"))
    found = lake.replace_report("reconciliation", raw_history.reconcile(inputs.silver(spark, folder), raw),
                                count_by="status", counted=raw_history.STATUSES)
    lake.replace_report("rejected", rejected_records(current_raw(raw)), folder_date(F.col("file_key")))
    return found


def readjust_history(spark: SparkSession, folder: str) -> DataFrame:
    """All stored bars with prices adjusted for what came after them, and indicators over those prices.

    The adjusted bars are a layer of their own: silver keeps its prices, so nothing is adjusted twice.
    """
    bars = raw_history.raw_bars(table(spark, folder, "raw_bars"))
    history = raw_history.completed(inputs.silver(spark, folder), bars).select(*BAR_COLUMNS)
    factors = readjust.adjustment_factors(table(spark, folder, "provider_bars"), table(spark, folder, "tickers"))
    adjusted = gold_metrics(readjust.readjust(history, factors))
    lake = Lake(spark, work_folder(spark, "readjusted"))
    return lake.replace_report("adjusted", adjusted.select(*BAR_COLUMNS, "factor", *INDICATOR_COLUMNS))


def correct_history(spark: SparkSession, folder: str) -> DataFrame:
    """The gold rows that corrections from raw reach, before and after; corrected silver and gold are written."""
    lake = Lake(spark, work_folder(spark, "corrected"))
    return correct_stored(lake, inputs.silver(spark, folder), table(spark, folder, "raw_bars"))


def correct_stored(lake: Lake, stored: DataFrame, raw: DataFrame) -> DataFrame:
    """Bring later corrections from ``raw`` into ``stored``, write silver and gold, and report what changed.

    A row's indicators use at most its 30 previous rows, so no other row can change.
    Running it again over the silver that it wrote finds nothing.
    """
    both = materialize(raw_history.corrected_history(stored, raw_history.raw_bars(raw)))
    rest = [c for c in BAR_COLUMNS if c not in raw_history.KEY]
    rows = both.select("*", F.col("old.close").alias("close"))
    for side, then in (("old", "new"), ("new", None)):
        rows = gold_metrics(rows).withColumnsRenamed({c: f"{side}_{c}" for c in _REPORTED})
        if then:
            rows = rows.withColumn("close", F.col(f"{then}.close"))
    moved = ~F.col("old_close").eqNullSafe(F.col("new_close"))
    before = Window.partitionBy("ticker").orderBy("date").rowsBetween(-30, -1)
    rows = materialize(rows.withColumn("reached", F.coalesce(F.bool_or(moved).over(before), F.lit(False))))
    if not both.filter("corrected").isEmpty():
        lake.replace_silver(rows.select(*raw_history.KEY, *[F.col(f"new.{c}").alias(c) for c in rest]))
        lake.replace_gold(rows.select(*raw_history.KEY, *[F.col(f"new.{c}").alias(c) for c in rest],
                                      *[F.col(f"new_{c}").alias(c) for c in INDICATOR_COLUMNS]))
    pairs = [f"{side}_{c}" for c in _REPORTED for side in ("old", "new")]
    return rows.filter(F.col("corrected") | F.col("reached")).select(*raw_history.KEY, "corrected", "file_key", *pairs)


def index_beta(spark: SparkSession, folder: str, index: str = "IDX") -> DataFrame:
    """How closely each ticker followed the index, by year."""
    return market.index_beta(inputs.silver(spark, folder), index)


def monthly_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly bars of every ticker, kept apart from daily gold."""
    lake = Lake(spark, work_folder(spark, "monthly"))
    return lake.replace_report("monthly", market.monthly_bars(inputs.silver(spark, folder)), date="month")


def crossover_trades(spark: SparkSession, folder: str) -> DataFrame:
    """The trades of a strategy that follows gold's moving averages."""
    return market.crossover_trades(inputs.silver(spark, folder))
