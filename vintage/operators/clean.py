"""Cleaning operators: blanks, duplicate keys, types and text.

All of them are narrow projections or filters except ``dedupe_by_key``,
which is one aggregation over ranges of the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vintage.functions.casts import cast_column
from vintage.functions.text import any_blank, strip_spaces

# A task can sort or aggregate this many rows in memory (some 200 to 500 MB).
ROWS_PER_TASK = 1_000_000
# Fewer rows than this are not worth a task, or a file, of their own.
FEW_ROWS = 50_000
# Up to this many ranges, a scan task writes rows straight to each range's file; beyond, it has to sort them first.
DIRECT_RANGES = 200


def drop_blank_rows(df: DataFrame, cols) -> DataFrame:
    """Keep the rows none of whose ``cols`` is NULL or empty after stripping spaces."""
    return df.where(~any_blank(list(cols), df.schema))


def uppercase_columns(df: DataFrame, cols) -> DataFrame:
    """Upper-case ``cols`` with the full Unicode case mapping ('ß' -> 'SS')."""
    return df.withColumns({c: F.upper(F.col(c)) for c in cols})


def trim_columns(df: DataFrame, cols) -> DataFrame:
    """Strip leading and trailing U+0020 spaces from ``cols``; other white space stays."""
    return df.withColumns({c: strip_spaces(c) for c in cols})


def normalize_text(df: DataFrame, cols) -> DataFrame:
    """Upper-case, then strip spaces, in one projection."""
    return df.withColumns({c: strip_spaces(F.upper(F.col(c))) for c in cols})


def cast_to_schema(df: DataFrame, schema: T.StructType, on_error: str = "raise") -> DataFrame:
    """Cast each declared column in place; undeclared columns and column order are kept.

    ``on_error="raise"`` fails the job on a value that does not convert
    (out of range, NaN, infinite, bad date text); ``on_error="null"`` turns
    such a cell into NULL.  Declared nullability is not enforced.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"declared columns missing from the input: {missing}")
    current = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns(
        {f.name: cast_column(f.name, f.dataType, on_error, name=f.name)
         for f in schema.fields if current[f.name] != f.dataType}
    )


def enough_tasks(df: DataFrame, rows: int | None = None) -> int:
    """How many tasks to deal the rows of ``df`` out to, so that each can hold its share in memory.

    Unless their number ``rows`` is known, the rows are counted at once; on
    stored tables that reads no columns but those of filters.  Few rows get
    fewer tasks than the session's shuffle partitions.
    """
    rows = df.count() if rows is None else rows
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(1, min(usual, rows // FEW_ROWS), -(-rows // ROWS_PER_TASK))


def by_key_ranges(df: DataFrame, keys, rows: int | None = None) -> DataFrame:
    """Deal whole rows out to tasks by ranges of ``keys``, ready for an aggregation on them.

    Keeping the largest struct of a key sorts the rows.  Sorted before the
    shuffle, a scan task would have to hold all rows it reads; sorted after
    it, a task holds one range.  Neighbouring keys stay together, so repeated
    names take little room in the shuffle and in the files written from it.
    The number of ranges grows with the rows (see ``enough_tasks``) and is
    fixed: merged by their compressed size, ranges would hold far more rows
    than that size suggests.  Past ``DIRECT_RANGES`` the ranges first grow
    fivefold, so that scan tasks need no memory for the rows they read.
    """
    ranges = enough_tasks(df, rows)
    if ranges > DIRECT_RANGES:
        ranges = max(DIRECT_RANGES, ranges // 5)
    return df.repartitionByRange(ranges, *keys)


def dedupe_by_key(df: DataFrame, keys, order_by=None, descending: bool = True) -> DataFrame:
    """Keep one whole row per key; NULL keys group together.

    Without ``order_by`` the survivor is the row whose remaining columns are
    largest in column order, which makes reruns repeatable.  With
    ``order_by`` (a list of columns) the survivor is the first row in that
    order, descending unless ``descending=False``, with NULLs last; remaining
    ties go to the largest (descending) or smallest (ascending) remaining
    columns.  The survivor is always a whole input row.

    Rows are dealt out by ranges of the key, its first column first (see
    ``by_key_ranges``), and aggregated there.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    fields = []
    for i, c in enumerate(order_by or []):
        # max() keeps the largest; for min() a NULL flag of False sorts first.
        flag = F.col(c).isNotNull() if descending else F.col(c).isNull()
        fields += [flag.alias(f"_o{i}_flag"), F.col(c).alias(f"_o{i}")]
    fields += [F.col(c) for c in rest]
    pick = F.max if descending else F.min
    out = by_key_ranges(df, keys).groupBy(*keys).agg(pick(F.struct(*fields)).alias("_best"))
    return out.select(*[F.col(k) if k in keys else F.col(f"_best.{k}").alias(k) for k in df.columns])
