"""The two rounding rules bars and indicators use.

Prices are rounded like the extractor does, from the exact binary value of
the double.  Indicators are rounded like the analytics library does: scale by
10**n, round half to even on that scaled double, unscale.  Spark's ``round``
and ``bround`` match neither rule, so both are spelled out here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; every other value is kept."""
    return F.nanvl(c, F.lit(None).cast("double"))


def round_price(c: Column, digits: int = 4) -> Column:
    """Correctly rounded to ``digits`` decimals from the exact binary value.

    ``format_number`` formats the exact binary expansion with half-even
    rounding; grouping commas are removed before casting back.  NaN is NULL.
    """
    text = F.format_number(nan_to_null(c), digits)
    return F.regexp_replace(text, ",", "").cast("double")


def round_metric(c: Column, digits: int) -> Column:
    """Scale by 10**digits, round half to even on the scaled double, unscale.

    Adding 0.0 turns a negative zero into 0.0.  NaN is NULL.
    """
    scale = float(10 ** digits)
    return F.rint(nan_to_null(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)
