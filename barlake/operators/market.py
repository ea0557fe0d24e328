"""Aggregates over gold: monthly bars, ties to the index, and a backtest of the moving averages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.rounding import nan_to_null, round_metric
from barlake.operators.indicators import by_ticker, daily_return, simple_return
from barlake.session import broadcast_if_small


def monthly_bars(history: DataFrame) -> DataFrame:
    """Daily bars rolled up to calendar months, with return and volatility.

    Daily returns run over the whole history, so a month's first one uses the
    last close of the month before.  The monthly return skips months without
    bars.  All steps share the exchange on ``ticker``.
    """
    daily = history.withColumns({"_return": daily_return(), "month": F.trunc("date", "month"), "close": nan_to_null(F.col("close"))})
    months = daily.groupBy("ticker", "month").agg(
        F.min_by("open", "date").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", F.when(F.col("close").isNotNull(), F.col("date"))).alias("close"),
        F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("days"),
        F.when(F.count("_return") > 1, round_metric(F.stddev_samp("_return"), 6)).alias("volatility"))
    before = F.lag("close").over(Window.partitionBy("ticker").orderBy("month"))
    return months.select("ticker", "month", "open", "high", "low", "close", "volume", "days",
                         simple_return(F.col("close"), before).alias("monthly_return"), "volatility")


def index_beta(history: DataFrame, index: str = "IDX") -> DataFrame:
    """How each ticker's daily returns follow the index's, by calendar year.

    The index has one return a trading day, so it is small next to the history
    and joined by date.  A side whose returns are all equal has no beta or correlation.
    """
    returns = history.select("ticker", "date", daily_return().alias("own")).filter(F.col("own").isNotNull())
    market = broadcast_if_small(history.filter(F.col("ticker") == index).select("date", daily_return().alias("market"))
                                .filter(F.col("market").isNotNull()))
    moves = {side: F.min(side) < F.max(side) for side in ("own", "market")}
    return returns.join(market, "date").groupBy("ticker", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("days"),
        F.when(moves["market"], F.try_divide(F.covar_pop("own", "market"), F.var_pop("market"))).alias("beta"),
        F.when(moves["market"] & moves["own"], F.try_divide(
            F.covar_pop("own", "market"), F.stddev_pop("own") * F.stddev_pop("market"))).alias("correlation"))


def crossover_trades(history: DataFrame, short: int = 7, long: int = 30) -> DataFrame:
    """Trades that hold a ticker while its short moving average is above its long one.

    Closes are summed as whole units of 1e-8, so equal averages compare as equal.
    A trade is an unbroken run of such rows; it ends at the next row with a
    close, or is still open.  All windows share one exchange.
    """
    rows = by_ticker()
    close = nan_to_null(F.col("close"))
    units = F.rint(close * F.lit(1e8)).cast("long")
    last = {n: rows.rowsBetween(-(n - 1), 0) for n in (short, long)}
    higher = F.sum(units).over(last[short]) * long > F.sum(units).over(last[long]) * short
    up = (F.count(close).over(last[long]) == long) & higher
    staged = history.select("ticker", "date", close.alias("close"), up.alias("up"))
    later = Window.partitionBy("ticker").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    priced = F.when(F.col("close").isNotNull() & ~F.col("up"), F.struct("date", "close"))
    staged = staged.withColumns({"exit": F.last(priced, ignorenulls=True).over(later),
                                 "begins": (F.col("up") & ~F.coalesce(F.lag("up").over(rows), F.lit(False))).cast("int")})
    trades = (staged.withColumn("trade", F.sum("begins").over(rows.rowsBetween(Window.unboundedPreceding, 0))).filter("up")
              .groupBy("ticker", "trade").agg(F.min(F.struct("date", "close")).alias("entry"), F.count(F.lit(1)).alias("rows_held"),
                                              F.min("exit").alias("exit")))
    return trades.select(
        "ticker", F.col("entry.date").alias("entry_date"), F.col("entry.close").alias("entry_close"),
        F.col("exit.date").alias("exit_date"), F.col("exit.close").alias("exit_close"), "rows_held",
        (F.try_divide(F.col("exit.close"), F.col("entry.close")) - 1).alias("trade_return"))
