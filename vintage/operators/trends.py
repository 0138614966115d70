"""How estimates stood over the snapshots, and where they are heading.

All operators start from one value per (entity, period, snapshot), combined
map-side; windows hold the snapshots or periods of one entity only.  Snapshot
dates are at most one per calendar day, so they are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintage.functions.growth import percent_change
from vintage.operators.clean import cast_to_schema, drop_blank_rows, normalize_text
from vintage.operators.metrics import rank_in_period
from vintage.operators.snapshots import latest_snapshot
from vintage.spec import PanelSpec


def snapshot_values(raw: DataFrame, spec: PanelSpec) -> DataFrame:
    """The largest measure per cleaned (entity, period, snapshot); rows with a blank required value are left out."""
    kept = normalize_text(cast_to_schema(drop_blank_rows(raw, spec.required), spec.silver_schema), spec.text)
    return kept.groupBy(spec.entity, spec.period, spec.snapshot).agg(F.max(spec.measure).alias(spec.measure))


def _numbered_dates(values: DataFrame, spec: PanelSpec) -> DataFrame:
    """Each snapshot date with its place among them, from 1, and the number of dates."""
    dates = values.select(spec.snapshot).distinct()
    return F.broadcast(dates.select(
        spec.snapshot, F.row_number().over(Window.orderBy(spec.snapshot)).alias("_place"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("_dates")))


def value_periods(values: DataFrame, spec: PanelSpec) -> DataFrame:
    """One row per longest run of successive snapshots in which a value stood unchanged.

    Equal values on successive dates have the same distance between the place
    of the date and the number of earlier dates with that value; a gap or a
    value in between changes it for good.
    """
    e, p, m, s = spec.entity, spec.period, spec.measure, spec.snapshot
    placed = values.join(_numbered_dates(values, spec), s)
    run = F.col("_place") - F.row_number().over(Window.partitionBy(e, p, m).orderBy("_place"))
    return placed.withColumn("_run", run).groupBy(e, p, m, "_run").agg(
        F.min(s).alias("valid_from"), F.max(s).alias("valid_to"), F.count(F.lit(1)).alias("n_snapshots"),
        (F.max("_place") == F.max("_dates")).alias("is_current")).drop("_run")


def newest_values(periods: DataFrame, spec: PanelSpec) -> DataFrame:
    """The newest value of each (entity, period); negative ones mark missing values and are left out."""
    e, p, m = spec.entity, spec.period, spec.measure
    return periods.groupBy(e, p).agg(F.max_by(m, "valid_to").alias(m)).where(F.col(m) >= 0)


# Sums over an entity's points, from which the least-squares line follows.  Periods are
# counted from ORIGIN, which keeps every product an exact 64-bit integer.
ORIGIN = 2000
LINE_SUMS = ("n", "x", "y", "xy", "xx")


def _point(period: str, measure: str) -> dict[str, Column]:
    x, y = F.col(period).cast("bigint") - ORIGIN, F.col(measure).cast("bigint")
    return {"n": F.when(y.isNotNull(), F.lit(1)).cast("bigint"), "x": F.when(y.isNotNull(), x), "y": y,
            "xy": x * y, "xx": F.when(y.isNotNull(), x * x)}


def line_value(target: Column) -> Column:
    """The value at period ``target`` of the line through the points summed up in ``LINE_SUMS``."""
    n, x, y, xy, xx = (F.col(c) for c in LINE_SUMS)
    slope, spread = n * xy - x * y, n * xx - x * x
    return y / n + slope.cast("double") * (n * (target - ORIGIN) - x) / (n * spread)


def nowcast(periods: DataFrame, spec: PanelSpec) -> DataFrame:
    """Every entity's measure projected to the year of the newest snapshot, by a least-squares line.

    One aggregation per entity over its newest values; entities with fewer
    than two periods have no line.
    """
    e, p, m = spec.entity, spec.period, spec.measure
    target = F.year(periods.agg(F.max("valid_to")).scalar())
    sums = newest_values(periods, spec).groupBy(e).agg(
        *[F.sum(term).alias(name) for name, term in _point(p, m).items()], F.max(p).alias(f"last_{p}"))
    return sums.where("n > 1").withColumn("target", target).select(
        e, F.col("target").alias(f"target_{p}"), line_value(F.col("target")).alias(f"projected_{m}"),
        F.col("n").alias(f"n_{p}s"), f"last_{p}")


def nowcast_backtest(values: DataFrame, spec: PanelSpec) -> DataFrame:
    """Each snapshot's nowcast for its own year beside the value published for that year later.

    A snapshot that changes an (entity, period)'s newest value changes the
    entity's sums by the difference of two points.  Added up over the
    snapshots, these changes give the line of every date without fitting any
    date anew.  An entity has one value per period and snapshot, so all of
    them fit one task, and one shuffle by entity serves every step.
    """
    e, p, m, s = spec.entity, spec.period, spec.measure, spec.snapshot
    dates = _numbered_dates(values, spec)
    placed = values.repartition(e).join(dates, s).withColumn(m, F.when(F.col(m) >= 0, F.col(m)))
    history = Window.partitionBy(e, p).orderBy("_place")
    changes = placed.withColumns({"_before": F.lag(m).over(history), "_next": F.lead("_place").over(history)})
    now, before = _point(p, m), _point(p, "_before")
    differences = {c: F.coalesce(F.sum(now[c]), F.lit(0)) - F.coalesce(F.sum(before[c]), F.lit(0)) for c in LINE_SUMS}
    steps = changes.groupBy(e, "_place", "_dates").agg(*[d.alias(c) for c, d in differences.items()])
    so_far = Window.partitionBy(e).orderBy("_place")
    lines = steps.select(e, "_place", *[F.sum(c).over(so_far.rowsBetween(Window.unboundedPreceding, 0)).alias(c) for c in LINE_SUMS],
                         F.coalesce(F.lead("_place").over(so_far) - 1, F.col("_dates")).alias("_until")).where("n > 1")
    published = changes.where(F.col("_next").isNull() & F.col(m).isNotNull()).select(e, p, F.col(m).alias(f"published_{m}"))
    each_date = lines.select(e, *LINE_SUMS, F.explode(F.sequence("_place", "_until")).alias("_place")).join(
        dates.select("_place", F.col(s).alias("snapshot_date"), F.year(s).alias(p)), "_place")
    tested = each_date.join(published, [e, p]).withColumn(f"projected_{m}", line_value(F.col(p)))
    ratio = F.when(F.col(f"published_{m}") != 0, F.col(f"projected_{m}") / F.col(f"published_{m}"))
    return tested.select("snapshot_date", e, F.col(p).alias(f"target_{p}"), f"projected_{m}", f"published_{m}", ratio.alias("ratio"))


def entity_profiles(raw: DataFrame, spec: PanelSpec) -> DataFrame:
    """One row per entity of the newest snapshot: its name and its series of measure, growth and rank.

    Repeated rows change nothing.  The name is the one of most periods, then
    the smallest; an entity's series holds one element per period.
    """
    e, nm, p, m = spec.entity, spec.name, spec.period, spec.measure
    kept = normalize_text(cast_to_schema(drop_blank_rows(raw, spec.required), spec.silver_schema), spec.text)
    rows = latest_snapshot(kept, spec.snapshot).where(F.col(m) >= 0)
    ranked = rank_in_period(rows.groupBy(e, p).agg(F.max(m).alias(m)), spec)
    before = F.lag(m).over(Window.partitionBy(e).orderBy(p))
    element = F.struct(p, m, percent_change(F.col(m), F.col("_before")).alias("evolution_rate"), "top_rank")
    series = ranked.withColumn("_before", before).groupBy(e).agg(F.array_sort(F.collect_list(element)).alias("series"))
    named = rows.where(F.col(nm) != "").groupBy(e, nm).agg(F.count_distinct(p).alias("_periods"))
    names = named.groupBy(e).agg(F.min(F.struct(-F.col("_periods"), nm))[nm].alias(nm))
    return series.join(names, e, "left").select(e, nm, "series")
