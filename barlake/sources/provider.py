"""The market-data provider's daily history as a source of typed bars.

The provider keeps one row per trading day and ticker, stamped at local
midnight of the listing's exchange (in UTC).  Reading it attaches each bar's
own local date, which needs the listing's time zone from the universe table.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.dates import local_date
from barlake.session import broadcast_if_small

PROVIDER_COLUMNS = ["ticker", "ts", "open", "high", "low", "close", "volume", "adj_close"]


def near_days(provider: DataFrame, first: date | str, last: date | str) -> DataFrame:
    """Provider rows whose local date can lie in [first, last].

    Local midnight is at most 14 hours off UTC.  The bounds are constants on
    ``ts``, so the scan skips the rest; the exact date is left to the caller.
    """
    def bound(day: date | str, days: int) -> Column:
        return F.lit(f"{date.fromisoformat(str(day)) + timedelta(days=days):%Y-%m-%dT00:00:00Z}").cast("timestamp")

    return provider.filter((F.col("ts") >= bound(first, -1)) & (F.col("ts") < bound(last, 2)))


def latest_local_date(provider: DataFrame, tickers: DataFrame) -> date | None:
    """The latest local date of any bar; only each ticker's latest instant meets its time zone."""
    latest = provider.groupBy("ticker").agg(F.max("ts").alias("ts"))
    return with_local_date(latest, tickers).agg(F.max("date")).first()[0]


def with_local_date(provider: DataFrame, tickers: DataFrame) -> DataFrame:
    """Provider rows of listed tickers with ``date``, their exchange-local day.

    Rows of tickers absent from the universe table are dropped.  The universe
    is broadcast only when its size estimate is small.
    """
    zones = broadcast_if_small(tickers.select("ticker", "exchange_tz"))
    joined = provider.join(zones, "ticker", "inner")
    return joined.withColumn("date", local_date(F.col("ts"), F.col("exchange_tz"))).drop("exchange_tz")


def price_history(provider: DataFrame, tickers: DataFrame, start: date | str, end: date | str,
                  symbols: Iterable[str] | None = None) -> DataFrame:
    """Bars with local date in [start, end) for ``symbols`` (default: universe).

    Exact repeated provider rows count once.  Prices stay as provided.
    """
    universe = tickers if symbols is not None else tickers.filter(F.col("in_universe"))
    if symbols is not None:
        universe = universe.filter(F.col("ticker").isin(list(symbols)))
    rows = with_local_date(near_days(provider, start, end).select(*PROVIDER_COLUMNS).distinct(), universe)
    window = (F.col("date") >= F.lit(str(start)).cast("date")) & (F.col("date") < F.lit(str(end)).cast("date"))
    return rows.filter(window).select("ticker", "ts", "date", "open", "high", "low", "close", "volume", "adj_close")
