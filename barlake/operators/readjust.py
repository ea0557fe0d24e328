"""Adjusting stored prices for dividends and splits that came after them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.rounding import round_price
from barlake.operators.extract import PRICES
from barlake.sources.provider import with_local_date


def adjustment_factors(provider: DataFrame, tickers: DataFrame) -> DataFrame:
    """One ``factor`` (adjusted close / close) per ticker and local date that has a usable provider row."""
    usable = F.col("adj_close").isNotNull() & ~F.isnan("close") & (F.col("close") != 0)
    rows = with_local_date(provider.filter(usable), tickers)
    first = F.min(F.struct("ts", (F.col("adj_close") / F.col("close")).alias("factor")))
    return rows.groupBy("ticker", "date").agg(first.alias("_f")).select("ticker", "date", "_f.factor")


def readjust(history: DataFrame, factors: DataFrame) -> DataFrame:
    """``history`` with its prices times the ``factor`` of the ticker's next usable provider row, 1 without one.

    The next row can be years ahead, so there is no window of candidate dates
    to join on.  Both sides are stacked instead, and one window per ticker runs
    from the latest date back, carrying the last factor seen.
    """
    stacked = history.withColumns({"_factor": F.lit(None).cast("double"), "_stored": F.lit(True)}).unionByName(
        factors.select("ticker", "date", F.col("factor").alias("_factor"), F.lit(False).alias("_stored")), allowMissingColumns=True)
    back = Window.partitionBy("ticker").orderBy(F.desc("date"), "_stored").rowsBetween(Window.unboundedPreceding, 0)
    carried = F.coalesce(F.last("_factor", ignorenulls=True).over(back), F.lit(1.0))
    rows = stacked.withColumn("factor", carried).filter("_stored").drop("_factor", "_stored")
    return rows.withColumns({p: round_price(F.col(p) * F.col("factor")) for p in PRICES})
