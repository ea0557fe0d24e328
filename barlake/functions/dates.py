"""Date helpers that do not depend on the session time zone.

``unix_micros`` and ``date_from_unix_date`` work on instants, so a local or
UTC calendar date is computed the same way whatever the session's zone is.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def local_date(ts: Column, zone: Column) -> Column:
    """Calendar date of an instant in the IANA zone ``zone``.

    ``from_utc_timestamp`` shifts the instant by the zone's offset, so its
    UTC date is the local date.
    """
    return utc_date(F.from_utc_timestamp(ts, zone))


def iso_date_text(d: Column) -> Column:
    """A DATE as YYYY-MM-DD."""
    return F.date_format(d, "yyyy-MM-dd")


def utc_iso_text(spark: SparkSession, ts: Column) -> Column:
    """An instant as YYYY-MM-DDTHH:MM:SS.ffffffZ in UTC."""
    session_zone = spark.conf.get("spark.sql.session.timeZone")
    return F.date_format(F.to_utc_timestamp(ts, session_zone), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def partition_parts(d: Column) -> tuple[Column, Column, Column]:
    """Year as INT, month and day as two-digit text."""
    return (
        F.year(d).cast("int"),
        F.lpad(F.month(d).cast("string"), 2, "0"),
        F.lpad(F.dayofmonth(d).cast("string"), 2, "0"),
    )


def target_days(target: Column, run_date: Column, horizon_days: int = 5) -> tuple[Column, Column]:
    """A request's target day (the run date when NULL) and its exclusive window end."""
    day = F.coalesce(target, run_date)
    return day, F.date_add(day, horizon_days)
