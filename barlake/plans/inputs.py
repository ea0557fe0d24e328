"""The layers the queries start from, derived from a folder of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions.keys import folder_prefix
from barlake.operators.dedup import current_raw, stored_silver
from barlake.operators.indicators import gold_metrics
from barlake.sources.tables import table


def raw_landings(spark: SparkSession, folder: str, day: date | None = None) -> DataFrame:
    """Landed raw records; for one day, only keys filed under its folder.

    ``startswith`` on the key is pushed down to the Parquet scan.
    """
    raw = table(spark, folder, "raw_bars")
    if day is not None:
        raw = raw.filter(F.col("file_key").startswith(folder_prefix(day)))
    return raw


def latest_raw_day(spark: SparkSession, folder: str) -> date | None:
    """The latest day folder that holds landed raw records (one scalar)."""
    from barlake.functions.keys import folder_date

    row = table(spark, folder, "raw_bars").agg(F.max(folder_date(F.col("file_key")))).first()
    return row[0] if row else None


def current(spark: SparkSession, folder: str, day: date | None = None) -> DataFrame:
    """Current raw: per key, the latest landing."""
    return current_raw(raw_landings(spark, folder, day))


def silver(spark: SparkSession, folder: str) -> DataFrame:
    """Stored silver: one row per (ticker, date), the earliest snapshot winning."""
    return stored_silver(table(spark, folder, "silver_bars"))


def gold(spark: SparkSession, folder: str) -> DataFrame:
    """Gold over stored silver."""
    return gold_metrics(silver(spark, folder))
