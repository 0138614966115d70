"""Casts that either fail the job or yield NULL on a value that does not convert.

Strictness does not depend on the session's ANSI flag: the strict form wraps
``try_cast`` and raises for any non-NULL input that came out NULL.
Casting a fractional number to an integer type drops the fraction toward
zero (48213.75 -> 48213, -0.5 -> 0).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def cast_column(col: Column | str, data_type: T.DataType, on_error: str = "raise",
                name: str | None = None) -> Column:
    """``col`` cast to ``data_type``, failing the job (``"raise"``) or giving NULL (``"null"``) on a bad value."""
    if on_error not in ("raise", "null"):
        raise ValueError("on_error must be 'raise' or 'null'")
    c = F.col(col) if isinstance(col, str) else col
    converted = c.try_cast(data_type)
    if on_error == "null":
        return converted
    label = name or (col if isinstance(col, str) else "value")
    message = F.concat(
        F.lit(f"cannot cast {label} value '"),
        F.coalesce(c.cast("string"), F.lit("")),
        F.lit(f"' to {data_type.simpleString()}"),
    )
    return F.when(c.isNotNull() & converted.isNull(), F.raise_error(message)).otherwise(converted)
