"""Casts from raw text that never lose a value silently.

Each helper returns the typed value and, separately, whether the text was
acceptable, so callers decide between failing the job and quarantining.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barlake.functions.rounding import nan_to_null


def text_to_double(text: Column) -> Column:
    """Numeric text as DOUBLE; 'NaN' and NULL give NULL, bad text gives NULL."""
    return nan_to_null(text.try_cast("double"))


def text_double_ok(text: Column) -> Column:
    """False when the text is present but is not a number or 'NaN'."""
    return text.isNull() | text.try_cast("double").isNotNull()


def text_to_long(text: Column) -> Column:
    """Numeric text as BIGINT truncated toward zero ('12.7' gives 12).

    Going through a wide decimal keeps '12.7' from being rounded to 13.
    """
    return text.try_cast("decimal(38,18)").try_cast("bigint")


def text_long_ok(text: Column) -> Column:
    """False when the volume text is NULL or not a number."""
    return text.isNotNull() & text.try_cast("decimal(38,18)").isNotNull()


def double_to_long(c: Column) -> Column:
    """DOUBLE truncated toward zero to BIGINT; NULL and NaN stay NULL."""
    return nan_to_null(c).cast("bigint")


def text_to_date(text: Column) -> Column:
    """'YYYY-MM-DD' as DATE; anything else gives NULL."""
    return F.try_to_date(text, "yyyy-MM-dd")


def text_to_timestamp(text: Column) -> Column:
    """ISO-8601 instants ending in Z or an offset, with or without fraction."""
    return text.try_cast("timestamp")
