"""Operators over the snapshot axis: newest date, per-date counts, revisions.

"Latest" is one date for the whole table (the largest stamp), found with a
scalar subquery so the plan stays lazy and, on a table partitioned by the
stamp, the filter prunes partitions instead of scanning every date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintage.spec import PanelSpec


def max_snapshot(df: DataFrame, col: str, alias: str | None = None) -> DataFrame:
    """One row ``latest_<col>`` with the largest stamp; NULL on an empty table or all-NULL stamps."""
    return df.agg(F.max(col).alias(alias or f"latest_{col}"))


def latest_stamp(df: DataFrame, col: str) -> Column:
    """The largest stamp of ``df`` as a lazy scalar-subquery column."""
    return df.agg(F.max(col)).scalar()


def latest_snapshot(df: DataFrame, col: str, stamps: DataFrame | None = None) -> DataFrame:
    """Rows stamped with the table-wide latest date; NULL stamps never qualify.

    ``stamps`` may name a table that holds the same stamps and is cheaper to
    read than ``df``, which would otherwise be computed just to find the latest.
    """
    return df.where(F.col(col) == latest_stamp(df if stamps is None else stamps, col))


def snapshot_counts(df: DataFrame, spec: PanelSpec, alias: str = "total_rows") -> DataFrame:
    """Rows with a non-NULL entity code per stamp; dates without any still appear with 0."""
    return df.groupBy(spec.snapshot).agg(F.count(spec.entity).alias(alias))


def recent_snapshots(counts: DataFrame, col: str, n: int = 100) -> DataFrame:
    """The ``n`` newest stamps of a per-stamp table, newest first (a top-k, not a sort)."""
    return counts.orderBy(F.col(col).desc()).limit(n)


def preview(df: DataFrame, cols=None, n: int = 100, order_by=None) -> DataFrame:
    """Up to ``n`` rows of chosen columns; the first ``n`` in ``order_by`` when given."""
    out = df.select(*(cols or ["*"]))
    if order_by:
        out = out.orderBy(*order_by)
    return out.limit(n)


def _by_pair(history: DataFrame, spec: PanelSpec, tasks: int | None) -> DataFrame:
    """All rows of an (entity, period) pair in one task, out of ``tasks`` or as many as the session says."""
    return history.repartition(*([tasks] if tasks else []), *spec.entity_period)


def latest_per_key(history: DataFrame, spec: PanelSpec, tasks: int | None = None) -> DataFrame:
    """For each (entity, period) ever collected, its value in the newest snapshot holding it.

    The measure is the largest among the pair's rows of that date and the
    name is that of such a row; ``n_snapshots`` counts the dates holding the
    pair.  Two aggregations, per date and then per pair, after one shuffle by
    pair to ``tasks`` tasks (see ``enough_tasks``; by default the session's number).
    """
    e, p, m, s, nm = spec.entity, spec.period, spec.measure, spec.snapshot, spec.name
    per_date = _by_pair(history, spec, tasks).groupBy(e, p, s).agg(F.max(F.struct(F.col(m), F.col(nm))).alias("_v"))
    per_pair = per_date.groupBy(e, p).agg(
        F.max(F.struct(F.col(s), F.col("_v"))).alias("_last"),
        F.count(F.lit(1)).alias("n_snapshots"),
    )
    return per_pair.select(
        e, p,
        F.col(f"_last._v.{nm}").alias(nm),
        F.col(f"_last._v.{m}").alias(m),
        F.col(f"_last.{s}").alias(f"latest_{s}"),
        "n_snapshots",
    )


def two_newest_stamps(df: DataFrame, col: str) -> DataFrame:
    """The two largest distinct stamps (fewer if the table has fewer), with
    ``_rank`` 1 for the newest and 2 for the one before."""
    two = df.select(col).where(F.col(col).isNotNull()).distinct().orderBy(F.col(col).desc()).limit(2)
    newest = two.agg(F.max(col)).scalar()
    return two.withColumn("_rank", F.when(F.col(col) == newest, F.lit(1)).otherwise(F.lit(2)))


def _two_newest(history: DataFrame, spec: PanelSpec) -> DataFrame:
    """Per (entity, period): its largest measure in the previous and in the latest snapshot.

    The two newest dates are found once (two rows, so broadcasting them is
    bounded) and joined onto the history, which on a table partitioned by
    the stamp reads only those two dates.  One aggregation per pair then
    takes both values.
    """
    e, p, m, s = spec.entity, spec.period, spec.measure, spec.snapshot
    stamps = two_newest_stamps(history, s)
    # As a plain filter on the stamp, part of every key, it also moves below the history's dedupe.
    recent = history.where(F.col(s) >= stamps.agg(F.min(s)).scalar())
    both = recent.join(F.broadcast(stamps), s)
    latest, previous = F.col("_rank") == 1, F.col("_rank") == 2
    return both.groupBy(e, p).agg(
        F.max(F.when(previous, F.col(m))).alias("_prev"),
        F.max(F.when(latest, F.col(m))).alias("_last"),
        F.count_if(previous).alias("_n_prev"),
        F.count_if(latest).alias("_n_last"),
        F.max(F.when(previous, F.col(s))).alias("_p"),
        F.max(F.when(latest, F.col(s))).alias("_l"),
    )


def snapshot_revisions(history: DataFrame, spec: PanelSpec) -> DataFrame:
    """Estimates present in both of the two newest snapshots whose values differ."""
    e, p, m, s = spec.entity, spec.period, spec.measure, spec.snapshot
    pairs = _two_newest(history, spec)
    return pairs.where(
        (F.col("_n_prev") > 0) & (F.col("_n_last") > 0) & ~F.col("_prev").eqNullSafe(F.col("_last"))
    ).select(
        e, p,
        F.col("_prev").alias(f"previous_{m}"),
        F.col("_last").alias(f"latest_{m}"),
        (F.col("_last").cast("bigint") - F.col("_prev").cast("bigint")).alias("change"),
        F.col("_p").alias(f"previous_{s}"),
        F.col("_l").alias(f"latest_{s}"),
    )


def dropped_from_latest(history: DataFrame, spec: PanelSpec) -> DataFrame:
    """(entity, period) pairs of the previous snapshot that the latest one lacks."""
    e, p, m, s = spec.entity, spec.period, spec.measure, spec.snapshot
    pairs = _two_newest(history, spec)
    return pairs.where((F.col("_n_prev") > 0) & (F.col("_n_last") == 0)).select(
        e, p, F.col("_prev").alias(f"previous_{m}"), F.col("_p").alias(f"previous_{s}")
    )


def revision_summary(history: DataFrame, spec: PanelSpec, tasks: int | None = None) -> DataFrame:
    """Per (entity, period): how its estimate moved across the snapshots that hold it.

    The value of a pair in a snapshot is its largest measure there.  Output:
    ``n_snapshots``, ``n_revisions`` (snapshots whose value differs from the
    pair's previous snapshot), the first and the newest value with their
    dates, and ``max_abs_revision``, the largest absolute change between
    consecutive snapshots (0 when there was none).  The window runs per pair
    over its snapshots only, so its size is bounded by the number of
    collections.  ``tasks`` is as in ``latest_per_key``.
    """
    e, p, m, s = spec.entity, spec.period, spec.measure, spec.snapshot
    per_date = _by_pair(history, spec, tasks).groupBy(e, p, s).agg(F.max(m).cast("bigint").alias("_v"))
    w = Window.partitionBy(e, p).orderBy(s)
    step = per_date.withColumn("_d", F.col("_v") - F.lag("_v").over(w))
    out = step.groupBy(e, p).agg(
        F.count(F.lit(1)).alias("n_snapshots"),
        F.count_if(F.col("_d") != 0).alias("n_revisions"),
        F.min(F.struct(F.col(s), F.col("_v"))).alias("_first"),
        F.max(F.struct(F.col(s), F.col("_v"))).alias("_last"),
        F.coalesce(F.max(F.abs("_d")), F.lit(0).cast("bigint")).alias("max_abs_revision"),
    )
    return out.select(
        e, p, "n_snapshots", "n_revisions",
        F.col("_first._v").cast("int").alias(f"first_{m}"), F.col(f"_first.{s}").alias(f"first_{s}"),
        F.col("_last._v").cast("int").alias(f"latest_{m}"), F.col(f"_last.{s}").alias(f"latest_{s}"),
        "max_abs_revision",
    )


def snapshot_coverage(history: DataFrame, spec: PanelSpec) -> DataFrame:
    """Per snapshot date: entities and (entity, period) pairs held, and pairs gained or lost.

    ``n_new_pairs`` counts pairs the previous snapshot date lacked (all of
    them on the first date); ``n_dropped_pairs`` counts pairs of the
    previous date that this one lacks, the pairs a partial snapshot hides
    from current and gold.  Each pair's own snapshots are compared with the
    table's list of dates (one row per date, so broadcasting it is bounded);
    the window per pair spans only that pair's snapshots.
    """
    e, p, s = spec.entity, spec.period, spec.snapshot
    pairs = history.select(e, p, s).distinct()
    per_pair = Window.partitionBy(e, p).orderBy(s)
    pairs = pairs.withColumns({"_pair_prev": F.lag(s).over(per_pair), "_pair_next": F.lead(s).over(per_pair)})
    # One row per snapshot date (bounded by the calendar), so this window
    # over all dates is small even though it has no partition key.
    by_date = Window.orderBy(s)
    dates = pairs.select(s).distinct().withColumns(
        {"_date_prev": F.lag(s).over(by_date), "_date_next": F.lead(s).over(by_date)})
    marked = pairs.join(F.broadcast(dates), s)
    held = marked.groupBy(s).agg(
        F.count_distinct(e).alias("n_entities"),
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_if(F.col("_date_prev").isNull() | ~F.col("_pair_prev").eqNullSafe(F.col("_date_prev")))
        .alias("n_new_pairs"),
    )
    lost = (
        marked.where(F.col("_date_next").isNotNull() & ~F.col("_pair_next").eqNullSafe(F.col("_date_next")))
        .groupBy(F.col("_date_next").alias(s)).agg(F.count(F.lit(1)).alias("n_dropped_pairs"))
    )
    out = held.join(lost, s, "left")
    return out.select(s, "n_entities", "n_pairs", "n_new_pairs",
                      F.coalesce(F.col("n_dropped_pairs"), F.lit(0).cast("bigint")).alias("n_dropped_pairs"))
