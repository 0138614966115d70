"""Gold metrics over a cleaned snapshot: totals, ranks, previous values, growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintage.functions.growth import percent_change
from vintage.spec import PanelSpec

# Width of the value ranges used to split the per-period ranking.  With an
# integer measure a range holds at most this many distinct values, which
# bounds every window partition of the ranking.
RANK_BUCKET_WIDTH = 1 << 16


def period_totals(df: DataFrame, spec: PanelSpec, alias: str = "total_population") -> DataFrame:
    """Sum of the measure per period as a 64-bit integer (partial + final aggregate)."""
    return df.groupBy(spec.period).agg(F.sum(F.col(spec.measure).cast("bigint")).alias(alias))


def period_totals_by_snapshot(df: DataFrame, spec: PanelSpec, alias: str = "total_population") -> DataFrame:
    """Sum and row count of the measure per (snapshot, period)."""
    return df.groupBy(spec.snapshot, spec.period).agg(
        F.sum(F.col(spec.measure).cast("bigint")).alias(alias),
        F.count(F.lit(1)).alias("n_rows"),
    )


def rank_in_period(df: DataFrame, spec: PanelSpec, alias: str = "top_rank",
                   bucket_width: int = RANK_BUCKET_WIDTH) -> DataFrame:
    """SQL ``RANK() OVER (PARTITION BY period ORDER BY measure DESC)`` for every row.

    The rank of a row is 1 plus the number of rows of its period with a
    strictly larger measure, so ties share a rank and leave a gap.  A plain
    window would sort each whole period in one task; instead:

    1. rows collapse to distinct (period, measure) values with their counts
       (map-side, so ties and hot values cost one row each);
    2. values fall into fixed-width value ranges ("buckets");
    3. per period, a small window over bucket totals gives the rows above
       each bucket, and a window per (period, bucket) gives the rows above
       each value inside its bucket;
    4. the ranks join back to the rows on (period, measure).

    The result is exact; NULL measures rank last, as with ``DESC``.
    """
    p, m = spec.period, spec.measure
    values = (
        df.groupBy(p, m).agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_bucket", F.floor(F.col(m) / F.lit(bucket_width)).cast("bigint"))
    )
    above = Window.unboundedPreceding, -1
    within = values.withColumn(
        "_above_value",
        F.coalesce(
            F.sum("_n").over(Window.partitionBy(p, "_bucket").orderBy(F.col(m).desc_nulls_last())
                             .rowsBetween(*above)),
            F.lit(0),
        ),
    )
    buckets = (
        values.groupBy(p, "_bucket").agg(F.sum("_n").alias("_bn"))
        .withColumn(
            "_above_bucket",
            F.coalesce(
                F.sum("_bn").over(Window.partitionBy(p).orderBy(F.col("_bucket").desc_nulls_last())
                                  .rowsBetween(*above)),
                F.lit(0),
            ),
        )
        .drop("_bn")
    )
    buckets = buckets.withColumnsRenamed({p: "_bp", "_bucket": "_bb"})
    same_bucket = F.col(p).eqNullSafe(F.col("_bp")) & F.col("_bucket").eqNullSafe(F.col("_bb"))
    ranks = within.join(buckets, same_bucket).select(
        F.col(p).alias("_rp"), F.col(m).alias("_rm"),
        (F.lit(1) + F.col("_above_bucket") + F.col("_above_value")).cast("int").alias(alias),
    )
    joined = df.join(ranks, F.col(p).eqNullSafe(F.col("_rp")) & F.col(m).eqNullSafe(F.col("_rm")))
    return joined.drop("_rp", "_rm")


def previous_observation(df: DataFrame, spec: PanelSpec) -> DataFrame:
    """Attach each entity's previous period and measure (the previous row, not period - 1).

    Rows of an entity are ordered by period, then measure, then name, so
    reruns give the same result.  No window ever holds an entity's rows:

    1. identical rows collapse to one with their count (map-side);
    2. inside each (entity, period) a window orders that period's distinct
       rows, so a row's predecessor in the same period is its lag;
    3. the first row of a period takes the last row of the entity's
       previous period, found by a window over one summary row per period;
    4. every distinct row expands back to its count: the first copy keeps
       the predecessor found above, each further copy gets the copy before
       it (itself).

    Window sizes are bounded by the distinct rows of one period (one per
    spelling within a snapshot) and by the number of periods.
    """
    e, p, m, nm = spec.entity, spec.period, spec.measure, spec.name
    distinct = df.groupBy(e, nm, p, m).agg(F.count(F.lit(1)).alias("_copies"))
    in_period = Window.partitionBy(e, p).orderBy(F.col(m), F.col(nm))
    ranked = distinct.withColumns({"_pos": F.row_number().over(in_period), "_lag_m": F.lag(m).over(in_period)})
    # The last row of a period in (measure, name) order holds its largest measure.
    periods = ranked.groupBy(e, p).agg(F.max(m).alias("_last_m"))
    by_period = Window.partitionBy(e).orderBy(F.col(p))
    before = periods.select(
        F.col(e).alias("_e"), F.col(p).alias("_p"),
        F.lag(p).over(by_period).alias("_prev_p"), F.lag("_last_m").over(by_period).alias("_prev_m"),
    )
    same_period = F.col(e).eqNullSafe(F.col("_e")) & F.col(p).eqNullSafe(F.col("_p"))
    linked = ranked.join(before, same_period).withColumns({
        "_lag_p": F.when(F.col("_pos") == 1, F.col("_prev_p")).otherwise(F.col(p)),
        "_lag_m": F.when(F.col("_pos") == 1, F.col("_prev_m")).otherwise(F.col("_lag_m")),
    })
    copies = linked.select("*", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
    first = F.col("_copy") == 1
    return copies.select(
        e, nm, p, m,
        F.when(first, F.col("_lag_p")).otherwise(F.col(p)).alias(f"prev_{p}"),
        F.when(first, F.col("_lag_m")).otherwise(F.col(m)).alias(f"prev_{m}"),
    )


def growth_rate(prev: DataFrame, spec: PanelSpec, alias: str = "evolution_rate") -> DataFrame:
    """Percent change from the previous observation; 0 for a first row or a zero base."""
    e, p, m, nm = spec.entity, spec.period, spec.measure, spec.name
    return prev.select(e, nm, p, m, percent_change(m, f"prev_{m}").alias(alias))


def positive_growth(rates: DataFrame, spec: PanelSpec, alias: str = "evolution_rate") -> DataFrame:
    """Rows whose growth rate is strictly positive, with entity, name, period and rate."""
    return rates.where(F.col(alias) > 0).select(spec.entity, spec.name, spec.period, alias)
