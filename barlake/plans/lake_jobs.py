"""The lake's jobs: landing extracted bars, taking raw days to gold, rebuilds.

Every job is a few declarative passes over all the days it covers, never a
driver loop over days or tickers:

* a folder day's batch is its current raw records typed as bronze, one row
  per (ticker, date) with the smallest ``file_key``; a day with a record that
  does not type is rejected as a whole;
* silver is insert-only: a (ticker, date) already stored keeps its row, and
  among new pairs the earliest folder day wins, which is what processing the
  days one after the other in date order gives;
* gold is refreshed per touched ticker from its earliest silver row that
  gold lacks: rows before it keep their indicators, rows from it on are
  recomputed, so the result equals a full recompute.  Only the bars that an
  indicator looks back on are read before it.  Driving the refresh
  by "silver rows missing from gold" makes a retry after a failure between
  the silver and gold writes catch gold up.

Inputs that are reused by several writes are materialised as reliable
checkpoints in the session's shared folder, so a lost executor recomputes
from them instead of from files a write has since replaced.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.keys import folder_date, folder_prefix, raw_key
from barlake.operators.bronze import type_records, typed_days
from barlake.operators.dedup import current_raw, keep_first
from barlake.operators.extract import (DEFAULT_SOURCE, DEFAULT_VERSION, best_bars, default_clock, extract_day, extract_runs,
                                       extracted)
from barlake.operators.indicators import LOOK_BACK, gold_metrics
from barlake.operators.merge import completed_history
from barlake.operators.reports import ingest_summary
from barlake.schemas import BAR_COLUMNS, GOLD_COLUMNS, RAW_FIELDS
from barlake.session import broadcast_if_small
from barlake.sources.lake import Lake, materialize


# The end of a change that reaches to a ticker's last bar.
OPEN_END = date(9999, 12, 31)


class BatchFailed(ValueError):
    """A day's batch holds a record that does not type; nothing was written."""


@dataclass
class DaysResult:
    """What a multi-day job wrote: gold of the touched tickers and rejected days."""

    gold: DataFrame
    failed: list[tuple[date, str]]
    records: int


def raw_in_days(raw: DataFrame, first: date | None = None, last: date | None = None) -> DataFrame:
    """Raw records filed under folder days in [first, last].

    Keys sort like their days, so the range is a string range on
    ``file_key`` that the Parquet scan can push down.
    """
    rows = raw
    if first is not None:
        rows = rows.filter(F.col("file_key") >= F.lit(folder_prefix(first)))
    if last is not None:
        rows = rows.filter(F.col("file_key") < F.lit(folder_prefix(last + timedelta(days=1))))
    return rows


def day_batches(current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed batches of every folder day in ``current`` and the rejected days.

    Returns ``(batches, failed)``: batches carry the bar columns plus
    ``file_key`` and ``folder_date``; ``failed`` holds one row per rejected
    folder day with the first failing key and its reason.
    """
    accepted, failed = accepted_days(type_records(current))
    batches = keep_first(accepted.select(*BAR_COLUMNS, "file_key", "folder_date"),
                         ["folder_date", "ticker", "date"], ["file_key"])
    return batches, failed


def accepted_days(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed records of the folder days without a failing one, and the other days as ``day_batches`` gives them."""
    typed = typed.filter(F.col("folder_date").isNotNull())
    failed = (typed.filter(~F.col("ok"))
              .groupBy("folder_date")
              .agg(F.min(F.struct("file_key", "reason")).alias("_f"))
              .select("folder_date", F.col("_f.file_key").alias("file_key"), F.col("_f.reason").alias("reason")))
    accepted = typed.filter(F.col("ok")).join(broadcast_if_small(failed.select("folder_date")),
                                              "folder_date", "left_anti")
    return accepted, failed


def first_landing_per_bar(batches: DataFrame) -> DataFrame:
    """One row per (ticker, date): the earliest folder day, then the smallest key."""
    return keep_first(batches, ["ticker", "date"], ["folder_date", "file_key"])


def insert_new(lake: Lake, batches: DataFrame) -> None:
    """Append to silver the (ticker, date) pairs it does not hold yet; only the batch's years are compared."""
    bars = materialize(first_landing_per_bar(batches))
    years = [r[0] for r in bars.select(F.year("date")).distinct().collect()]
    new = materialize(bars.join(lake.silver(years).select("ticker", "date"), ["ticker", "date"], "left_anti").select(*BAR_COLUMNS))
    if not new.isEmpty():
        lake.append_silver(new)


def missing_from_gold(silver: DataFrame, gold: DataFrame, tickers: DataFrame | None = None) -> DataFrame:
    """Per ticker, the earliest silver date that gold lacks (``ticker``, ``_start``)."""
    if tickers is not None:
        silver = silver.join(broadcast_if_small(tickers.select("ticker").distinct()), "ticker", "left_semi")
    missing = silver.select("ticker", "date").join(gold.select("ticker", "date"), ["ticker", "date"], "left_anti")
    return missing.groupBy("ticker").agg(F.min("date").alias("_start"))


def reached_by_change(silver: DataFrame, changes: DataFrame) -> DataFrame:
    """Which gold rows each ticker's changed bars reach (``_start`` to ``_end``), and the first bar these need (``_from``).

    ``changes`` has a ``ticker``, its first changed date ``_start`` and, if
    known, the last one, ``_last``; without it, all later rows are reached.
    """
    if "_last" not in changes.columns:
        changes = changes.withColumn("_last", F.lit(OPEN_END))
    changes = materialize(changes.groupBy("ticker").agg(F.min("_start").alias("_start"), F.max("_last").alias("_last")))
    side = F.when(F.col("date") < F.col("_start"), "before").when(F.col("date") > F.col("_last"), "after")
    outside = silver.select("ticker", "date").join(broadcast_if_small(changes), "ticker").withColumn("_side", side).filter("_side is not null")
    nearest = Window.partitionBy("ticker", "_side").orderBy(F.abs(F.datediff("date", "_start")))
    near = (outside.withColumn("_rank", F.row_number().over(nearest)).filter(F.col("_rank") <= LOOK_BACK)
            .groupBy("ticker").agg(F.min("date").alias("_first"), F.max("date").alias("_final")))
    return changes.join(near, "ticker", "left").select(
        "ticker", "_start", F.least("_start", "_first").alias("_from"), F.greatest("_last", "_final").alias("_end"))


def recompute_gold(lake: Lake, changes: DataFrame, silver: DataFrame | None = None, gold: DataFrame | None = None) -> None:
    """Recompute the gold rows that each ticker's changed bars reach (see ``reached_by_change``).

    Other rows keep their indicators, as these depend only on the row and a
    few before it.  Removed and inserted bars are reflected.  A lake filed by
    ticker replaces only these tickers' files of the years reached; one filed
    by year rewrites those years, with the other tickers' rows kept.
    """
    silver = silver or lake.silver()
    reached = materialize(reached_by_change(silver, changes))
    first, start, end = reached.agg(F.min("_from"), F.min("_start"), F.max("_end")).first()
    if start is None:
        return
    small = broadcast_if_small(reached)
    needed = (silver.filter(F.col("date").between(first, end)).join(small, "ticker")
              .filter(F.col("date").between(F.col("_from"), F.col("_end"))))
    fresh = gold_metrics(needed.select(*BAR_COLUMNS, "_start")).filter(F.col("date") >= F.col("_start"))
    stored = (gold or lake.gold()).filter(F.col("year").between(start.year, end.year)).join(
        small, "ticker", "inner" if lake.by_ticker else "left")
    if lake.by_ticker:
        stored = stored.filter(F.col("year").between(F.year("_start"), F.year("_end")))
    kept = stored.filter(F.col("_start").isNull() | ~F.col("date").between(F.col("_start"), F.col("_end")))
    # What these partitions hold may be gone from silver altogether, so each is named as one to clear.
    parts = stored.select(F.col("ticker") if lake.by_ticker else F.lit(None).cast("string").alias("ticker"), "year").distinct()
    lake.replace_gold(kept.select(*GOLD_COLUMNS).unionByName(fresh.select(*GOLD_COLUMNS)), parts)


def refresh_gold(lake: Lake, tickers: DataFrame | None = None) -> None:
    """Bring gold up to date with an insert-only silver for ``tickers`` (default: all).

    Driven by the silver rows gold lacks, so a retry after a failure between
    the silver and gold writes catches gold up.
    """
    silver, gold = lake.silver(), lake.gold()  # the files are listed once
    recompute_gold(lake, missing_from_gold(silver, gold, tickers), silver, gold)


def gold_of(lake: Lake, tickers: DataFrame | None) -> DataFrame:
    """Gold rows of ``tickers`` (all when None) as stored."""
    gold = lake.gold().select(*GOLD_COLUMNS)
    if tickers is None:
        return gold
    return gold.join(broadcast_if_small(tickers.select("ticker").distinct()), "ticker", "left_semi")


def seed(lake: Lake, stored: DataFrame) -> None:
    """Start a lake from stored history: silver as given, gold computed from it."""
    lake.replace_silver(stored)
    lake.replace_gold(gold_metrics(lake.silver()))


def process_days(lake: Lake, current: DataFrame, fail_fast: bool) -> DaysResult:
    """Take every folder day in ``current`` through bronze, silver and gold.

    With ``fail_fast`` a rejected day fails the job before anything is
    written; otherwise rejected days are skipped and listed.
    """
    batches, failed = day_batches(current)
    failures = [(r["folder_date"], f"{r['reason']} in {r['file_key']}")
                for r in failed.orderBy("folder_date").collect()]
    if failures and fail_fast:
        day, reason = failures[0]
        raise BatchFailed(f"batch of {day} rejected: {reason}")
    batches = materialize(batches)
    records = batches.count()
    if records == 0:
        return DaysResult(lake.spark.createDataFrame([], lake.gold().select(*GOLD_COLUMNS).schema), failures, 0)
    lake.replace_bronze(batches)
    insert_new(lake, batches)
    touched = materialize(batches.select("ticker").distinct())
    refresh_gold(lake, touched)
    return DaysResult(gold_of(lake, touched), failures, records)


def transform_day(lake: Lake, raw: DataFrame, day: date) -> DaysResult:
    """One folder day: bronze replaced, new pairs into silver, gold refreshed."""
    prefix = folder_prefix(day)
    current = current_raw(raw.filter(F.col("file_key").startswith(prefix)))
    return process_days(lake, current, fail_fast=True)


def replay_days(lake: Lake, raw: DataFrame, first: date, last: date) -> DaysResult:
    """Every folder day in [first, last] as one job, rejected days listed."""
    return process_days(lake, current_raw(raw_in_days(raw, first, last)), fail_fast=False)


def rebuild(lake: Lake, raw: DataFrame, stored: DataFrame) -> DaysResult:
    """Bronze, silver and gold from all of raw and stored history, each written once.

    What earlier runs left in the years and days written now is replaced.
    """
    batches, failed = accepted_days(materialize(typed_days(raw)))
    failures = [(r["folder_date"], f"{r['reason']} in {r['file_key']}") for r in failed.orderBy("folder_date").collect()]
    lake.replace_bronze(batches, together=True)
    rows = materialize(gold_metrics(completed_history(stored, batches, ["folder_date", "file_key"])))
    lake.replace_silver(rows)
    lake.replace_gold(rows)
    return DaysResult(gold_of(lake, None), failures, batches.count())


# -- extraction ----------------------------------------------------------------

def as_raw_records(bars: DataFrame) -> DataFrame:
    """Typed bars as raw text records filed under each bar's own date."""
    instant = F.date_format(F.col("ingested_at"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    text = {c: F.col(c).cast("string") for c in ("open", "high", "low", "close", "volume")}
    return bars.select(
        raw_key(F.col("ticker"), F.col("date")).alias("file_key"),
        "ticker", F.date_format("date", "yyyy-MM-dd").alias("date"),
        *[text[c].alias(c) for c in ("open", "high", "low", "close", "volume")],
        instant.alias("ingested_at"), "source", "extractor_version",
    ).select("file_key", *RAW_FIELDS)


@dataclass
class IngestResult:
    extracted: DataFrame
    summary: DataFrame
    written: int


def ingest_day(lake: Lake, tickers: DataFrame, provider: DataFrame, target: date,
               clock: datetime | None = None, source: str = DEFAULT_SOURCE,
               version: str = DEFAULT_VERSION) -> IngestResult:
    """Extract the target day for the universe and land the ok bars as raw.

    Landed bars replace stored ones of the same key.  The day's outcome of
    every ticker, errors included, is kept under ``extracts`` and the run's
    report under ``ingest_runs``, in place of those of an earlier run for the
    day; a run with no ok bar writes nothing.
    """
    found = materialize(extract_day(tickers, provider, target, clock or default_clock(target), source, version))
    ok = found.filter(F.col("status") == "ok")
    written = ok.count()
    if written:
        lake.land_raw(as_raw_records(ok), replace=True)
        keep_run_reports(lake, found.withColumn("target", F.lit(target)),
                         ingest_summary(target, found).withColumn("target", F.lit(target)))
    return IngestResult(found, ingest_summary(target, found), written)


def transform_landed(lake: Lake, raw: DataFrame, ingest: IngestResult) -> DaysResult | None:
    """Transform every folder day that received a bar in ``ingest``.

    ``raw`` is the raw history outside the lake; the lake's landed records
    replace records with the same key.  None when nothing landed.
    """
    if ingest.written == 0:
        return None
    days = materialize(ingest.extracted.filter(F.col("status") == "ok")
                       .select(F.col("date").alias("_day")).distinct())
    first, last = days.agg(F.min("_day"), F.max("_day")).first()
    all_raw = raw_in_days(raw, first, last).select("file_key", *RAW_FIELDS).unionByName(
        raw_in_days(lake.raw(), first, last).select("file_key", *RAW_FIELDS))
    landed_days = (all_raw.withColumn("_day", folder_date(F.col("file_key")))
                   .join(broadcast_if_small(days), "_day", "left_semi").drop("_day"))
    return process_days(lake, current_raw(landed_days), fail_fast=True)


def daily_run(lake: Lake, raw: DataFrame, tickers: DataFrame, provider: DataFrame, target: date,
              clock: datetime | None = None, source: str = DEFAULT_SOURCE,
              version: str = DEFAULT_VERSION) -> tuple[IngestResult, DaysResult | None]:
    """Ingest a day, then transform every folder day that received a bar."""
    ingest = ingest_day(lake, tickers, provider, target, clock, source, version)
    return ingest, transform_landed(lake, raw, ingest)


def missing_bars(tickers: DataFrame, provider: DataFrame, raw: DataFrame, last: date) -> DataFrame:
    """Provider bars of the universe up to local date ``last`` whose raw file doesn't exist."""
    bars = best_bars(provider, tickers.filter(F.col("in_universe"))).filter(F.col("date") <= F.lit(last))
    keyed = bars.select("ticker", "bar", raw_key(F.col("ticker"), F.col("date")).alias("file_key"))
    return keyed.join(raw.select("file_key").distinct(), "file_key", "left_anti")


def catch_up(lake: Lake, tickers: DataFrame, provider: DataFrame, raw: DataFrame, stored: DataFrame, last: date,
             clock: datetime | None = None, source: str = DEFAULT_SOURCE, version: str = DEFAULT_VERSION) -> DataFrame:
    """After an outage: land every bar that raw lacks, and take all of raw through bronze and silver to gold.

    ``raw`` is the raw history outside the lake; what the lake has landed joins
    it.  Returns gold of the tickers that landed a bar.  Gaps are found in raw,
    so raw is written last: a run that fails before finds the same gaps again,
    and one that has ended leaves nothing for the next to do.
    """
    known = raw.select("file_key", *RAW_FIELDS).unionByName(lake.raw().select("file_key", *RAW_FIELDS))
    found = materialize(extracted(missing_bars(tickers, provider, known, last), clock or default_clock(last), source, version).drop("bar"))
    ok = found.filter(F.col("status") == "ok")
    touched = ok.select("ticker").distinct()
    if not ok.isEmpty():
        landed = as_raw_records(ok)
        typed = materialize(typed_days(known.unionByName(landed)))
        lake.quarantine_records(typed.filter("not ok").select("landed.*", "reason"))
        batches = typed.filter("ok")
        lake.replace_bronze(batches, together=True)
        rows = materialize(gold_metrics(completed_history(stored, batches, ["file_key"])))
        lake.replace_silver(rows)
        lake.replace_gold(rows)
    keep_run_reports(lake, found.withColumn("target", F.lit(last)), ingest_summary(last, found).withColumn("target", F.lit(last)))
    if not ok.isEmpty():
        lake.land_raw(as_raw_records(ok))
    return gold_of(lake, touched)


def keep_run_reports(lake: Lake, extracts: DataFrame, summaries: DataFrame) -> None:
    """Keep each ``target`` day's outcome of every ticker and its report, in place of those of an earlier run for the day."""
    for rows, layer in ((extracts, "extracts"), (summaries, "ingest_runs")):
        (rows.withColumnRenamed("target", "target_date").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("target_date").parquet(lake.layer(layer)))


def backfill_ingest(lake: Lake, tickers: DataFrame, provider: DataFrame, raw: DataFrame, first: date, last: date,
                    clock: datetime | None = None, source: str = DEFAULT_SOURCE, version: str = DEFAULT_VERSION) -> DataFrame:
    """``ingest_day`` for every Monday to Friday in [first, last] as one plan; returns a report for each.

    Several runs can find the same bar, as a closed day takes the next open
    day's.  Raw gets it once, and it counts as new for the first run that
    writes it, unless ``raw`` or the lake has its file already.
    """
    found = materialize(extract_runs(tickers, provider, first, last, clock or default_clock(last), source, version)
                        .withColumn("file_key", F.when(F.col("status") == "ok", raw_key(F.col("ticker"), F.col("date")))))
    known = raw.select("file_key").unionByName(lake.raw().select("file_key")).distinct()
    new = (found.filter("file_key is not null").groupBy("file_key").agg(F.min("target").alias("target"))
           .join(known, "file_key", "left_anti").groupBy("target").agg(F.count(F.lit(1)).alias("new_keys")))
    runs = found.groupBy("target").agg(
        F.count_if(F.col("status") == "ok").alias("records"), F.count_if(F.col("status") == "error").alias("errors"),
        F.sort_array(F.collect_set("file_key")).alias("keys"))
    universe = tickers.filter(F.col("in_universe")).count()
    days = (lake.spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("target"))
            .filter(F.weekday("target") < 5))
    zero = F.lit(0).cast("long")
    report = materialize(days.join(runs, "target", "left").join(new, "target", "left").select(
        F.col("target").alias("date"), F.coalesce("records", zero).alias("records"), F.coalesce("errors", zero).alias("errors"),
        (F.lit(universe) - F.coalesce("records", zero) - F.coalesce("errors", zero)).alias("no_data"),
        F.coalesce("new_keys", zero).alias("new_keys"), F.coalesce("keys", F.array().cast("array<string>")).alias("keys"), "target"))
    landed = found.filter("file_key is not null").dropDuplicates(["file_key"])
    if not landed.isEmpty():
        lake.land_raw(as_raw_records(landed), replace=True)
    keep_run_reports(lake, found.drop("file_key"), report)
    return report.select("date", "records", "errors", "no_data", "new_keys")
