"""Quality rules on landed bars.

Checks report; they never drop rows from the lake.  A rule holds only when
its comparison is true, so NULL and NaN (typed as NULL) violate it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.casting import text_to_timestamp
from barlake.functions.dates import utc_date
from barlake.functions.keys import folder_date, raw_key
from barlake.operators.bronze import type_records
from barlake.session import broadcast_if_small

# Each rule's condition on a typed bar; a record violates it unless it holds.
RULES: dict[str, Callable[[], Column]] = {
    "close_positive": lambda: F.col("close") > 0,
    "volume_positive": lambda: F.col("volume") > 0,
    "high_ge_low": lambda: F.col("high") >= F.col("low"),
}
UNPARSEABLE = "unparseable"
ALL_RULES = (UNPARSEABLE, *RULES)
VIOLATION_COLUMNS = ["file_key", "ticker", "date", "open", "high", "low", "close", "volume"]


def violates(rule: str) -> Column:
    return ~F.coalesce(RULES[rule](), F.lit(False))


def rule_violations(current: DataFrame, rule: str) -> DataFrame:
    """Cleanly typed records that break ``rule``."""
    typed = type_records(current).filter("ok")
    return typed.filter(violates(rule)).select(*VIOLATION_COLUMNS)


def quality_report(current: DataFrame) -> DataFrame:
    """One row per (record, rule) violated; records that do not type get
    the rule 'unparseable'."""
    typed = type_records(current)
    flags = F.array(
        F.when(~F.col("ok"), F.lit(UNPARSEABLE)),
        *[F.when(F.col("ok") & violates(name), F.lit(name)) for name in RULES],
    )
    return typed.select(
        "file_key", "ticker", F.col("date_text").alias("date"),
        F.explode(F.array_compact(flags)).alias("rule"))


def quality_by_month(current: DataFrame) -> DataFrame:
    """Records checked and violations by month of the key's folder, source and rule, unbroken rules included."""
    typed = type_records(current)
    ok = F.col("ok")
    counts = typed.groupBy(F.trunc("folder_date", "month").alias("month"), "source").agg(
        F.count(F.lit(1)).alias("all"), F.count_if(ok).alias("typed"), F.count_if(~ok).alias(UNPARSEABLE),
        *[F.count_if(ok & violates(name)).alias(name) for name in RULES])
    rules = F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col("all" if name == UNPARSEABLE else "typed").alias("checked"),
                 F.col(name).alias("violations")) for name in ALL_RULES]))
    return counts.select("month", "source", rules.alias("r")).select(
        "month", "source", "r.*", F.try_divide("r.violations", "r.checked").alias("share"))


def landing_coverage(raw: DataFrame, tickers: DataFrame) -> DataFrame:
    """Listed tickers whose file reached raw, and those missing, for each exchange and day on which any did.

    Days on which an exchange was open are bounded by the calendar, so they
    are broadcast to the tickers; the pairs that result are the bars expected.
    """
    ticker = F.regexp_extract("file_key", r"/day=\d{2}/(.*)\.json$", 1)
    files = raw.groupBy("file_key").agg(F.min(text_to_timestamp(F.col("ingested_at"))).alias("arrival"))
    listed = broadcast_if_small(tickers.select("ticker", "exchange", "listed_on", "delisted_on"))
    on_list = (F.col("listed_on") <= F.col("date")) & (F.col("delisted_on").isNull() | (F.col("delisted_on") > F.col("date")))
    landed = files.select(ticker.alias("ticker"), folder_date(F.col("file_key")).alias("date"), "file_key", "arrival").filter(
        F.col("file_key") == raw_key(F.col("ticker"), F.col("date")))
    days = landed.join(listed, "ticker").filter(on_list).select("exchange", "date").distinct()
    expected = tickers.select("ticker", "exchange", "listed_on", "delisted_on").join(broadcast_if_small(days), "exchange").filter(on_list)
    pairs = expected.join(landed.select("ticker", "date", "arrival"), ["ticker", "date"], "left")
    arrived = F.col("arrival").isNotNull()
    return pairs.groupBy("exchange", "date").agg(
        F.count(F.lit(1)).alias("expected"), F.count_if(arrived).alias("landed"),
        F.sort_array(F.collect_list(F.when(~arrived, F.col("ticker")))).alias("missing"),
        F.count_if(utc_date(F.col("arrival")) == F.col("date")).alias("on_time"), F.max("arrival").alias("last_arrival"))


def enforce(report: DataFrame) -> DataFrame:
    """Strict mode: fail the job on a violation, naming its ticker and rule."""
    first = report.select("ticker", "rule", "file_key").orderBy("file_key", "rule").limit(1).collect()
    if first:
        row = first[0]
        raise ValueError(f"quality rule {row['rule']} violated by ticker {row['ticker']!r} ({row['file_key']})")
    return report
