"""Percent change between two observations of a measure."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_change(current: Column | str, previous: Column | str) -> Column:
    """(current - previous) * 100 / previous as an unrounded double.

    The difference and the product are exact 64-bit integers (no overflow
    for changes above 21,474,836), the division is in double precision, and
    the result is 0 when there is no previous value or it is 0.
    """
    cur = (F.col(current) if isinstance(current, str) else current).cast("bigint")
    prev = (F.col(previous) if isinstance(previous, str) else previous).cast("bigint")
    rate = F.try_divide(((cur - prev) * F.lit(100)).cast("double"), prev.cast("double"))
    return F.when(prev.isNull() | (prev == 0), F.lit(0.0)).otherwise(F.coalesce(rate, F.lit(0.0)))
