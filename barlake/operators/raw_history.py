"""What raw held and when, and how it compares with the stored history.

A raw file is written again and again: re-deliveries, polls, corrections.  The
functions here keep all of its versions, choose the bar that raw stands for
and trace stored bars back to the file they should equal.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.casting import text_to_timestamp
from barlake.operators.bronze import type_records
from barlake.operators.dedup import current_raw, first_file_per_bar
from barlake.schemas import BAR_COLUMNS, RAW_SCHEMA

KEY = ["ticker", "date"]
STATUSES = ("only_silver", "only_raw", "same", "differs")
COMPARED = ("open", "high", "low", "close", "volume")
VERSION_TEXT = ["ticker", "date", "open", "high", "low", "close", "volume", "source", "extractor_version"]


def raw_versions(raw: DataFrame) -> DataFrame:
    """One row per version of a raw file, with the period for which it was current.

    All landings of a file at one instant are one version, however the instant
    is written; if they differ, the greatest record counts, by its fields in
    table order.  One exchange on the file serves both steps, and a file's
    landings are bounded by how often a day is polled.
    """
    landed = text_to_timestamp(F.col("ingested_at")).alias("valid_from")
    record = F.struct(*[f.name for f in RAW_SCHEMA.fields if f.name != "file_key"]).alias("record")
    versions = (raw.select("file_key", landed, record).repartition("file_key").groupBy("file_key", "valid_from")
                .agg(F.count(F.lit(1)).alias("landings"), F.max("record").alias("record")))
    in_time = Window.partitionBy("file_key").orderBy("valid_from")
    return versions.select("file_key", F.row_number().over(in_time).alias("version"), "valid_from",
                           F.lead("valid_from").over(in_time).alias("valid_to"), "landings",
                           *[F.col(f"record.{c}").alias(c) for c in VERSION_TEXT])


def raw_as_of(versions: DataFrame, instant: datetime) -> DataFrame:
    """The versions that were current at ``instant``: one for each file that existed."""
    at = F.lit(instant.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")).cast("timestamp")
    return versions.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def raw_bars(raw: DataFrame) -> DataFrame:
    """The bar that raw holds for each (ticker, date), with its ``file_key``.

    Current records that don't type are left out, and no earlier record of
    their file replaces them; of several files the smallest key counts.
    """
    typed = type_records(current_raw(raw)).filter("ok")
    return first_file_per_bar(typed.select(*BAR_COLUMNS, "file_key"))


def completed(stored: DataFrame, bars: DataFrame) -> DataFrame:
    """Stored history and the bars that it lacks; ``file_key`` is NULL for stored rows."""
    new = bars.join(stored.select(*KEY), KEY, "left_anti").select(*BAR_COLUMNS, "file_key")
    return stored.select(*BAR_COLUMNS, F.lit(None).cast("string").alias("file_key")).unionByName(new)


def _unequal(left: str, right: str, columns=COMPARED):
    return F.array_compact(F.array(*[
        F.when(~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")), F.lit(c)) for c in columns]))


def reconcile(stored: DataFrame, raw: DataFrame) -> DataFrame:
    """Each (ticker, date) of the stored history or raw, with the fields in which they differ.

    ``versions`` counts the instants at which the bar's file was written.
    """
    instants = F.size(F.collect_set(text_to_timestamp(F.col("ingested_at")))).cast("long")
    counts = raw.groupBy("file_key").agg(instants.alias("versions"))
    bars = raw_bars(raw).join(counts, "file_key").select(*KEY, F.struct(*COMPARED).alias("raw"), "file_key", "versions")
    silver = stored.select(*KEY, F.struct(*COMPARED).alias("silver"))
    both = silver.join(bars, KEY, "full_outer")
    paired = F.col("silver").isNotNull() & F.col("raw").isNotNull()
    changed = F.when(paired, _unequal("silver", "raw")).otherwise(F.array().cast("array<string>"))
    status = (F.when(F.col("raw").isNull(), "only_silver").when(F.col("silver").isNull(), "only_raw")
              .when(F.size("changed") > 0, "differs").otherwise("same"))
    return both.withColumn("changed", changed).select(
        *KEY, status.alias("status"), "changed", F.col("silver.close").alias("silver_close"),
        F.col("raw.close").alias("raw_close"), "file_key", F.coalesce("versions", F.lit(0)).cast("long").alias("versions"))


def corrected_history(stored: DataFrame, bars: DataFrame) -> DataFrame:
    """Every bar of the completed history before and after corrections from raw.

    A stored row gives way to the raw bar of its pair if that landed later.
    Output: the pair, the structs ``old`` and ``new`` of all other bar columns,
    ``corrected``, and the raw ``file_key`` of a corrected bar.
    """
    rest = [c for c in BAR_COLUMNS if c not in KEY]
    both = stored.select(*KEY, F.struct(*rest).alias("old")).join(
        bars.select(*KEY, F.struct(*rest).alias("bar"), "file_key"), KEY, "full_outer")
    later = F.col("bar.ingested_at") > F.col("old.ingested_at")
    old, new = F.coalesce("old", "bar"), F.when(later | F.col("old").isNull(), F.col("bar")).otherwise(F.col("old"))
    chosen = both.select(*KEY, old.alias("old"), new.alias("new"), "file_key")
    corrected = F.size(_unequal("old", "new")) > 0
    return chosen.withColumn("corrected", corrected).withColumn("file_key", F.when(F.col("corrected"), F.col("file_key")))
