"""Blank tests and space stripping.

Only the ASCII space (U+0020) counts as padding: tabs, no-break spaces and
other white space are data and are kept, so a value made of them is not
blank.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def strip_spaces(col: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces; NULL stays NULL."""
    return F.trim(F.col(col) if isinstance(col, str) else col, F.lit(" "))


def is_blank(col: Column | str) -> Column:
    """True when the value is NULL or empty once its outer spaces are stripped.

    Non-string columns are blank only when NULL (NaN is a value).
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (strip_spaces(c.cast("string")) == F.lit(""))


def any_blank(cols: list[str] | tuple[str, ...], schema: T.StructType | None = None) -> Column:
    """True when at least one of ``cols`` is blank; raises on an empty list.

    With the input's ``schema``, only text columns get the space test;
    other types are blank only when NULL, which keeps the filter a plain
    null test that reaches the Parquet reader.
    """
    if not cols:
        raise ValueError("at least one column is needed to test for blanks")
    types = {f.name: f.dataType for f in schema.fields} if schema is not None else {}

    def blank(c: str) -> Column:
        if c in types and not isinstance(types[c], T.StringType):
            return F.col(c).isNull()
        return is_blank(c)

    return reduce(lambda a, b: a | b, [blank(c) for c in cols])
