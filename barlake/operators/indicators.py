"""Per-ticker indicators over date-ordered history, with window functions.

Frames count rows, not calendar days, and gaps are not filled.  A frame that
is incomplete or holds a missing value gives NULL, which the ``count``
guards enforce (Spark would otherwise average a partial frame).  All windows
share one partitioning and ordering, so the plan has a single exchange on
``ticker`` and a single sort.  A ticker holds at most one row per trading day,
so a window partition is bounded by the calendar, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.rounding import nan_to_null, round_metric


def by_ticker():
    """Each ticker's rows in date order (built on use: a window needs a session)."""
    return Window.partitionBy("ticker").orderBy("date")


# How many rows before its own an indicator depends on: 30 returns need the close before the first of them.
LOOK_BACK = 30

# Prices are summed as integers of 1e-8 units, so a moving average does not
# depend on summation order or on how Spark evaluates the frame.
_PRICE_UNITS = 100_000_000


def _frame(n: int):
    return by_ticker().rowsBetween(-(n - 1), 0)


def _close() -> Column:
    return nan_to_null(F.col("close"))


def moving_average(n: int, digits: int = 4) -> Column:
    """Mean close of the row and the n-1 before it; NULL unless all n exist."""
    units = F.rint(_close() * F.lit(float(_PRICE_UNITS))).cast("bigint")
    frame = _frame(n)
    mean = F.sum(units).over(frame).cast("double") / F.lit(float(n * _PRICE_UNITS))
    return F.when(F.count(_close()).over(frame) == n, round_metric(mean, digits))


def previous_close() -> Column:
    return F.lag(_close()).over(by_ticker())


def price_delta() -> Column:
    """Close minus the previous row's close; NULL on row 1 or a missing close."""
    return _close() - previous_close()


def simple_return(close: Column, prev: Column, digits: int = 6) -> Column:
    """close / prev - 1, rounded; NULL when either is missing or prev is 0."""
    return round_metric(F.try_divide(close, F.when(prev != 0, prev)) - F.lit(1.0), digits)


def daily_return(digits: int = 6) -> Column:
    return simple_return(_close(), previous_close(), digits)


def volatility(returns: Column, n: int = 30, digits: int = 6) -> Column:
    """Sample standard deviation of the last n returns; NULL unless all n exist."""
    frame = _frame(n)
    return F.when(F.count(returns).over(frame) == n,
                  round_metric(F.stddev_samp(returns).over(frame), digits))


def mean_gain(delta: Column, n: int = 14) -> Column:
    """Mean of positive deltas over n rows; other or missing deltas count 0."""
    frame = _frame(n)
    gain = F.when(delta > 0, delta).otherwise(F.lit(0.0))
    return F.when(F.count(F.lit(1)).over(frame) == n, F.avg(gain).over(frame))


def mean_loss(delta: Column, n: int = 14) -> Column:
    """Mean size of negative deltas over n rows; other or missing deltas count 0."""
    frame = _frame(n)
    loss = F.when(delta < 0, -delta).otherwise(F.lit(0.0))
    return F.when(F.count(F.lit(1)).over(frame) == n, F.avg(loss).over(frame))


def rsi(gain: Column, loss: Column, digits: int = 2) -> Column:
    """Relative Strength Index from simple means, without smoothing.

    100 - 100 / (1 + G/L) when L > 0; 100 when only gains; NULL when flat.
    """
    value = (F.when(loss > 0, F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + gain / loss))
             .when(gain > 0, F.lit(100.0)))
    return round_metric(value, digits)


def with_deltas(history: DataFrame, rsi_period: int = 14) -> DataFrame:
    """Adds ``delta``, ``avg_gain14`` and ``avg_loss14`` (unrounded)."""
    staged = history.withColumn("delta", price_delta())
    return staged.withColumns({
        f"avg_gain{rsi_period}": mean_gain(F.col("delta"), rsi_period),
        f"avg_loss{rsi_period}": mean_loss(F.col("delta"), rsi_period),
    })


def gold_metrics(history: DataFrame, short: int = 7, long: int = 30,
                 vol_period: int = 30, rsi_period: int = 14) -> DataFrame:
    """Append ma7, ma30, daily_return, volatility_30 and rsi14 to every row.

    ``history`` holds one row per (ticker, date); every input row and column
    is kept.  Results depend only on the row's own ticker.
    """
    staged = history.withColumns({
        "ma7": moving_average(short),
        "ma30": moving_average(long),
        "daily_return": daily_return(),
        "_delta": price_delta(),
    })
    staged = staged.withColumns({
        "volatility_30": volatility(F.col("daily_return"), vol_period),
        "_gain": mean_gain(F.col("_delta"), rsi_period),
        "_loss": mean_loss(F.col("_delta"), rsi_period),
    })
    return staged.withColumn("rsi14", rsi(F.col("_gain"), F.col("_loss"))).drop("_delta", "_gain", "_loss")


def filled_close_return(history: DataFrame, digits: int = 6) -> DataFrame:
    """Daily return where a missing close is carried forward from the last one."""
    carried = F.last(_close(), ignorenulls=True).over(
        by_ticker().rowsBetween(Window.unboundedPreceding, 0))
    staged = history.withColumn("filled_close", carried)
    prev = F.lag("filled_close").over(by_ticker())
    return staged.withColumn("daily_return", simple_return(F.col("filled_close"), prev, digits))
