"""Logical keys of each layer and the folder parts encoded in raw keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barlake.functions.dates import partition_parts

RAW_PREFIX = "raw/stocks"
BRONZE_PREFIX = "bronze/stocks"
SILVER_PREFIX = "silver/stocks"
GOLD_PREFIX = "gold/stocks"

_FOLDER = r"year=(\d{4})/month=(\d{2})/day=(\d{2})/"


def day_folder(d: Column) -> Column:
    """``year=YYYY/month=MM/day=DD`` for a DATE."""
    y, m, dd = partition_parts(d)
    return F.format_string("year=%04d/month=%s/day=%s", y, m, dd)


def raw_key(ticker: Column, d: Column) -> Column:
    return F.concat(F.lit(RAW_PREFIX + "/"), day_folder(d), F.lit("/"), ticker, F.lit(".json"))


def bronze_key(d: Column) -> Column:
    return F.concat(F.lit(BRONZE_PREFIX + "/"), day_folder(d), F.lit("/data.csv.gz"))


def history_key(prefix: str, ticker: Column, d: Column) -> Column:
    return F.format_string(prefix + "/ticker=%s/year=%04d/data.csv.gz", ticker, F.year(d))


def folder_date(file_key: Column) -> Column:
    """The day a raw key is filed under, as a DATE (NULL if it has none)."""
    folder = F.regexp_extract(file_key, _FOLDER, 0)
    return F.try_to_date(folder, "'year='yyyy'/month='MM'/day='dd'/'")


def folder_prefix(day) -> str:
    """Key prefix of one raw day folder, usable as a pushed-down filter."""
    return f"{RAW_PREFIX}/year={day.year:04d}/month={day.month:02d}/day={day.day:02d}/"


def is_data_file(key: Column, suffix: str = ".json") -> Column:
    """Case-sensitive suffix test that keeps data files and drops placeholders."""
    return key.endswith(suffix)
