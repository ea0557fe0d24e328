"""Keyed deduplication with an explicit, deterministic winner.

``dropDuplicates`` keeps an arbitrary row, so every rule here names the row
that wins.  Aggregating ``min``/``max`` of a struct whose first field is the
ordering key lets Spark combine partially on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.casting import text_to_timestamp


def keep_first(df: DataFrame, keys: list[str], order: list[str], agg=F.min) -> DataFrame:
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest]).alias("_w")
    return df.groupBy(*keys).agg(agg(packed).alias("_w")).select(
        *keys, *[F.col("_w." + c).alias(c) for c in df.columns if c not in keys]
    ).select(*df.columns)


def current_raw(raw: DataFrame, keys: tuple[str, ...] | list[str] = ("file_key",)) -> DataFrame:
    """Per ``file_key``, the landing with the latest ``ingested_at``.

    Later writes of a key replace earlier ones; exact repeated landings count
    once.  The instant is parsed, so 'Z' and '+00:00' forms compare equal.
    """
    stamped = raw.withColumn("_landed", text_to_timestamp(F.col("ingested_at")))
    return keep_first(stamped, list(keys), ["_landed"], agg=F.max).drop("_landed")


def first_file_per_bar(typed: DataFrame, keys: tuple[str, ...] = ("ticker", "date")) -> DataFrame:
    """One row per bar key: the one with the smallest ``file_key`` (binary order)."""
    return keep_first(typed, list(keys), ["file_key"])


def latest_snapshot_rows(silver: DataFrame) -> DataFrame:
    """Collapse overlapping yearly snapshots: the smallest ``snapshot_year`` wins.

    The window is partitioned by ticker alone, so a following per-ticker
    window reuses the same exchange and sort.
    """
    w = Window.partitionBy("ticker").orderBy("date", "snapshot_year")
    prev = F.lag("date").over(w)
    return silver.withColumn("_prev", prev).filter(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("date"))
    ).drop("_prev")


def stored_silver(silver: DataFrame) -> DataFrame:
    """Stored history: one row per (ticker, date) without ``snapshot_year``."""
    if "snapshot_year" not in silver.columns:
        return silver
    return latest_snapshot_rows(silver).drop("snapshot_year")
