"""Typing raw text records into bronze bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions import casting
from barlake.functions.keys import folder_date
from barlake.operators.dedup import current_raw, first_file_per_bar, keep_first
from barlake.schemas import BAR_COLUMNS, RAW_SCHEMA

PRICES = ("open", "high", "low", "close")


def typing_problem() -> Column:
    """Why a raw record does not type, or NULL if it does."""
    checks: list[tuple[Column, str]] = [
        (casting.text_to_date(F.col("date")).isNotNull(), "unparseable date"),
        (casting.text_long_ok(F.col("volume")), "missing or unparseable volume"),
        (casting.text_to_timestamp(F.col("ingested_at")).isNotNull(), "unparseable ingested_at"),
    ] + [(casting.text_double_ok(F.col(p)), f"unparseable {p}") for p in PRICES]
    return F.coalesce(*[F.when(~ok, F.lit(msg)) for ok, msg in checks])


def rejected_records(raw: DataFrame) -> DataFrame:
    """Raw records that do not type, as their text landed, with the ``reason``."""
    return raw.withColumn("reason", typing_problem()).filter("reason is not null")


def type_records(raw: DataFrame) -> DataFrame:
    """Type each raw record on its own and flag those that do not type.

    Adds ``folder_date`` (the day folder of the key), ``date_text`` (the
    date as landed), ``ok`` and ``reason``.
    Prices: numeric text to DOUBLE, NaN and NULL to NULL.  Volume: numeric text
    to BIGINT truncated toward zero.  Text columns are kept as they are.
    """
    typed = raw.select(
        "file_key",
        F.col("ticker"),
        casting.text_to_date(F.col("date")).alias("date"),
        *[casting.text_to_double(F.col(p)).alias(p) for p in PRICES],
        casting.text_to_long(F.col("volume")).alias("volume"),
        casting.text_to_timestamp(F.col("ingested_at")).alias("ingested_at"),
        "source",
        "extractor_version",
        F.col("folder_date") if "folder_date" in raw.columns else folder_date(F.col("file_key")).alias("folder_date"),
        F.col("date").alias("date_text"),
        typing_problem().alias("reason"),
        *[c for c in raw.columns if c == "landed"],
    )
    return typed.withColumn("ok", F.col("reason").isNull())


def typed_days(raw: DataFrame) -> DataFrame:
    """Current raw of many folder days, typed: of the records that type, one per (ticker, date) and day.

    Records that don't type are all kept, with their text in ``landed``.  A
    file and a day's bars both lie in one folder day, so the raw rows are
    shuffled once, by day, and a day's rows stay together.
    """
    fields = RAW_SCHEMA.fieldNames()
    by_day = raw.select(*fields, folder_date(F.col("file_key")).alias("folder_date")).repartition("folder_date")
    text = F.when(typing_problem().isNotNull(), F.struct(*fields))
    typed = type_records(current_raw(by_day, ["folder_date", "file_key"]).withColumn("landed", text))
    typed = typed.withColumn("_bad_file", F.when(~F.col("ok"), F.col("file_key")))
    return keep_first(typed, ["folder_date", "ticker", "date", "_bad_file"], ["file_key"]).drop("_bad_file")


def require_typed(typed: DataFrame) -> DataFrame:
    """Fail the job on the first record that does not type.

    The check rides on ``ticker``, a column every consumer reads, so column
    pruning cannot drop it.
    """
    failure = F.raise_error(F.concat(
        F.lit("bronze typing failed: "), F.col("reason"),
        F.lit(" in "), F.coalesce(F.col("file_key"), F.lit("?")),
    ))
    return typed.withColumn("ticker", F.when(F.col("ok"), F.col("ticker")).otherwise(failure))


def bronze_cast(current: DataFrame, keep_file_key: bool = False) -> DataFrame:
    """Typed, deduplicated bronze rows from current raw records.

    Bad text or a NULL volume fails the job.  One row per (ticker, date): the
    record with the smallest ``file_key``.
    """
    typed = require_typed(type_records(current))
    cols = BAR_COLUMNS + (["file_key"] if keep_file_key else [])
    deduped = first_file_per_bar(typed.select(*BAR_COLUMNS, "file_key"))
    return deduped.select(*cols)


def day_batch(current: DataFrame, strict: bool = True) -> DataFrame:
    """One folder day's bronze batch: typed, one row per (ticker, date)."""
    typed = type_records(current)
    typed = require_typed(typed) if strict else typed.filter("ok")
    return first_file_per_bar(typed.select(*BAR_COLUMNS, "file_key")).select(*BAR_COLUMNS, "file_key")
