"""Reports over gold and over batches: the three SQL queries and run summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.schemas import BAR_COLUMNS


def prices_and_metrics(gold: DataFrame) -> DataFrame:
    """Ticker, date, close and three indicators, ordered by ticker and date."""
    return gold.select("ticker", "date", "close", "ma7", "ma30", "rsi14").orderBy("ticker", "date")


def on_date(gold: DataFrame, day: str) -> DataFrame:
    """Gold rows dated ``day``; with a ``year`` partition column it is pruned too."""
    d = F.lit(day).cast("date")
    rows = gold.filter(F.col("date") == d)
    if "year" in gold.columns:
        rows = rows.filter(F.col("year") == F.year(d))
    return rows


def close_leaderboard(gold: DataFrame, day: str) -> DataFrame:
    """Closes on one date, highest first, missing closes last.  No limit."""
    return on_date(gold, day).select("ticker", "close").orderBy(F.desc_nulls_last("close"), "ticker")


def days_per_ticker(gold: DataFrame) -> DataFrame:
    """Distinct dates per ticker as ``dias``, ordered by ticker."""
    return (gold.groupBy("ticker").agg(F.count_distinct("date").alias("dias"))
            .orderBy("ticker"))


def select_ticker(gold: DataFrame, ticker: str) -> DataFrame:
    return gold.filter(F.col("ticker") == F.lit(ticker))


def project(gold: DataFrame, columns: Sequence[str] = ("ticker", "date", "close")) -> DataFrame:
    return gold.select(*columns)


def sort_series(history: DataFrame) -> DataFrame:
    """Every ticker's history ordered by ticker, then date.

    Range partitioning on (ticker, date) sorts in parallel without
    sending everything through one task.
    """
    return history.select(*BAR_COLUMNS).orderBy("ticker", "date")


def first_record(silver: DataFrame) -> DataFrame:
    """Each ticker's earliest stored bar (smallest snapshot year on a tie).

    ``min`` of a struct led by the date combines on the map side, so the
    shuffle carries at most one row per ticker per input partition.
    """
    order = ["date"] + (["snapshot_year"] if "snapshot_year" in silver.columns else [])
    rest = [c for c in BAR_COLUMNS if c not in ("ticker", "date")]
    first = silver.groupBy("ticker").agg(F.min(F.struct(*order, *rest)).alias("_r"))
    return first.select("ticker", *[F.col("_r." + c).alias(c) for c in BAR_COLUMNS if c != "ticker"])


def distinct_tickers(batch: DataFrame) -> DataFrame:
    return batch.groupBy("ticker").agg(F.count(F.lit(1)).alias("n_rows"))


def transform_summary(day, current_day: DataFrame, batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Raw files, batch rows, batch tickers and rows new to silver for one day.

    All four counts come from one aggregate over a tagged union, so the
    inputs are scanned once.
    """
    new = batch.join(stored.select("ticker", "date"), ["ticker", "date"], "left_anti")
    tagged = (current_day.select(F.lit("raw").alias("_k"), F.lit(None).cast("string").alias("ticker"))
              .unionByName(batch.select(F.lit("batch").alias("_k"), "ticker"))
              .unionByName(new.select(F.lit("new").alias("_k"), F.lit(None).cast("string").alias("ticker"))))
    return tagged.agg(
        F.count_if(F.col("_k") == "raw").cast("bigint").alias("raw_rows"),
        F.count_if(F.col("_k") == "batch").cast("bigint").alias("records"),
        F.count_distinct(F.when(F.col("_k") == "batch", F.col("ticker"))).cast("bigint").alias("tickers"),
        F.count_if(F.col("_k") == "new").cast("bigint").alias("new_rows"),
    ).select(F.lit(str(day)).cast("date").alias("date"), "*")


def ingest_summary(day, extracted: DataFrame) -> DataFrame:
    """Date, ok/error/no_data counts and the sorted raw keys written."""
    from barlake.functions.keys import raw_key

    ok = F.col("status") == "ok"
    return extracted.agg(
        F.count_if(ok).cast("bigint").alias("records"),
        F.count_if(F.col("status") == "error").cast("bigint").alias("errors"),
        F.count_if(F.col("status") == "no_data").cast("bigint").alias("no_data"),
        F.sort_array(F.collect_set(F.when(ok, raw_key(F.col("ticker"), F.col("date"))))).alias("keys"),
    ).select(F.lit(str(day)).cast("date").alias("date"), "records", "errors", "no_data", "keys")


def filed_history(layer: str, rows: DataFrame) -> DataFrame:
    """What a layer holds for each ticker and year: bars, their dates, and how many have a close and a 30-row average."""
    averages = F.count("ma30") if "ma30" in rows.columns else F.lit(None).cast("long")
    return rows.groupBy("ticker", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("bars"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count("close").alias("closes"), averages.alias("ma30s")).select(F.lit(layer).alias("layer"), "*")
