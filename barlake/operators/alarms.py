"""Alarm conditions over job metrics as tumbling-window aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.dates import utc_date

COPY_KEY = ["job", "metric", "ts", "value"]


def metric_rows(events: DataFrame, metric: str) -> DataFrame:
    """Non-NULL values of one metric, re-sent copies counted once."""
    return events.filter((F.col("metric") == metric) & F.col("value").isNotNull()).select(*COPY_KEY).distinct()


def error_alarm(events: DataFrame, seconds: int = 300, threshold: float = 1.0) -> DataFrame:
    """Per job, epoch-aligned windows whose summed errors reach ``threshold``."""
    return window_sums(metric_rows(events, "Errors"), seconds).filter(F.col("errors") >= threshold)


def window_start(ts: Column, seconds: int = 300) -> Column:
    """Start of the epoch-aligned tumbling window holding ``ts``."""
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(step)).cast("bigint") * F.lit(step))


def window_sums(errors: DataFrame, seconds: int = 300) -> DataFrame:
    """Summed ``value`` per job and window.

    The window start is computed from the instant, so the result does not
    depend on the session time zone; the sum combines map-side.
    """
    start = window_start(F.col("ts"), seconds)
    sums = errors.groupBy("job", start.alias("window_start")).agg(F.sum("value").alias("errors"))
    return sums.select("job", "window_start",
                       (F.col("window_start") + F.expr(f"INTERVAL {seconds} SECONDS")).alias("window_end"),
                       "errors")


def daily_max_alarm(events: DataFrame, threshold: float = 10.0, metric: str = "EstimatedCharges") -> DataFrame:
    """Per job and UTC day, the maximum gauge value when strictly above ``threshold``."""
    gauge = events.filter((F.col("metric") == metric) & F.col("value").isNotNull())
    daily = gauge.groupBy("job", utc_date(F.col("ts")).alias("day")).agg(F.max("value").alias("max_value"))
    return daily.filter(F.col("max_value") > threshold)
