"""Data-quality counts, returned as one-row DataFrames (never collected)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vintage.functions.text import any_blank, strip_spaces
from vintage.spec import PanelSpec


def count_rows(df: DataFrame) -> DataFrame:
    """One row ``n_rows``: all rows, repeated and NULL-holding rows included; 0 when empty."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def count_blank_rows(df: DataFrame, cols) -> DataFrame:
    """One row ``n_blank_rows``: rows in which any of ``cols`` is blank (a row counts once)."""
    return df.agg(F.count_if(any_blank(list(cols), df.schema)).alias("n_blank_rows"))


def count_duplicate_keys(df: DataFrame, keys) -> DataFrame:
    """One row ``n_duplicate_keys``: distinct keys held by two or more rows.

    Keys are compared as stored, NULL equal to NULL.  A key on three rows
    counts once.  The per-key counts are combined map-side before the shuffle.
    """
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.count_if(F.col("_n") > 1).alias("n_duplicate_keys"))


def quality_report(df: DataFrame, required, keys) -> DataFrame:
    """Rows, blank rows and duplicate keys before and after the standard repair.

    The repair drops rows with a blank required value and then keeps one
    row per key, so 'after' has no blanks, no duplicate keys, and one row per
    key that holds at least one non-blank row.  Both stages come from one
    scan and one aggregation on the key.  The report never fails a load.
    """
    blank = any_blank(list(required), df.schema)
    per_key = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(blank).alias("_blank"),
        F.count_if(~blank).alias("_kept"),
    )
    totals = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows_before"),
        F.coalesce(F.sum("_blank"), F.lit(0)).cast("bigint").alias("blank_before"),
        F.count_if(F.col("_n") > 1).alias("dup_before"),
        F.count_if(F.col("_kept") > 0).alias("rows_after"),
    )
    zero = F.lit(0).cast("bigint")
    stages = F.array(
        F.struct(F.lit("before").alias("stage"), F.col("rows_before").alias("n_rows"),
                 F.col("blank_before").alias("n_blank_rows"), F.col("dup_before").alias("n_duplicate_keys")),
        F.struct(F.lit("after").alias("stage"), F.col("rows_after").alias("n_rows"),
                 zero.alias("n_blank_rows"), zero.alias("n_duplicate_keys")),
    )
    return totals.select(F.inline(stages))


def spelling_variants(raw: DataFrame, spec: PanelSpec) -> DataFrame:
    """Stored codes that become one code once upper-cased and stripped, per snapshot.

    Silver dedupes on the stored key before cleaning, so such variants
    survive as separate rows with equal codes and are summed and ranked
    twice.  One row per (snapshot, cleaned code, period, stored code) of
    non-blank rows whose cleaned key has two or more stored spellings, with
    their number.  The count is a window over one cleaned key's spellings,
    never over a whole snapshot.
    """
    e, p, s = spec.entity, spec.period, spec.snapshot
    kept = raw.where(~any_blank(list(spec.required), raw.schema))
    stored = kept.select(F.col(s), F.col(p), F.col(e).alias(f"stored_{e}")).distinct()
    cleaned = stored.withColumn(e, strip_spaces(F.upper(F.col(f"stored_{e}"))))
    w = Window.partitionBy(s, e, p)
    counted = cleaned.withColumn("n_variants", F.count(F.lit(1)).over(w))
    return counted.where(F.col("n_variants") > 1).select(s, e, p, f"stored_{e}", "n_variants")


def unusable_reason(df: DataFrame, required, schema: T.StructType) -> Column:
    """Why a row cannot be stored with ``schema``: 'blank', 'unconvertible', or NULL when it can."""
    types = {f.name: f.dataType for f in df.schema.fields}
    lost = [F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull() for f in schema.fields if types[f.name] != f.dataType]
    unconvertible = reduce(lambda a, b: a | b, lost, F.lit(False))
    return F.when(any_blank(list(required), df.schema), "blank").when(unconvertible, "unconvertible")
