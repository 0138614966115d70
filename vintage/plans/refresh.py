"""One application that carries a landing through bronze, silver and gold."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintage.plans.bronze import bronze_ingest, freeze
from vintage.plans.gold import publish_gold
from vintage.plans.silver import rebuild_dates, silver_refresh
from vintage.sources.tables import clear_partition, overwrite_table, read_table, table_exists
from vintage.spec import INGEST_BATCH, PanelSpec

# The tables of one deployment, by role.
LAYER_TABLES = ("raw", "audit", "report", "quarantine", "history", "merged", "current", "totals", "ranks", "growth")


def layer_tables(database: str) -> dict[str, str]:
    """Table names of every role inside ``database``."""
    return {role: f"{database}.{role}" for role in LAYER_TABLES}


def refresh_all(spark: SparkSession, landed: DataFrame, tables: dict[str, str], spec: PanelSpec,
                run_date: datetime.date | str | None = None, incremental: bool = False,
                skip_ingested: bool = False, on_error: str = "raise") -> None:
    """Append the landing to raw, then bring silver and gold up to date (see ``publish_layers``).

    ``tables`` names raw, audit, report, history, merged, current, totals,
    ranks and growth.  ``skip_ingested`` leaves out responses an earlier run
    already ingested (see ``bronze_ingest``).
    """
    bronze_ingest(landed, tables["raw"], tables["audit"], run_date, skip_ingested)
    publish_layers(spark, tables, spec, incremental, on_error)


def raw_counts(spark: SparkSession, raw_table: str, spec: PanelSpec) -> DataFrame:
    """Rows and last ingest of each snapshot date that the raw table holds now."""
    raw = read_table(spark, raw_table)
    return freeze(raw.groupBy(spec.snapshot).agg(F.count("*").alias("n_rows"), F.max(INGEST_BATCH).alias("last_batch")))


def publish_layers(spark: SparkSession, tables: dict[str, str], spec: PanelSpec, incremental: bool = False,
                   on_error: str = "raise", counts: DataFrame | None = None) -> None:
    """Bring silver up to date with raw and replace the gold tables.

    By default the whole history is rebuilt from raw (with the quality
    report).  With ``incremental=True`` and an existing history, only the
    snapshot dates are rebuilt that raw holds differently than the merged
    table says, and dates that raw no longer holds are removed, which keeps
    the cost proportional to what is new.  The merged table is written last:
    whatever a run that stopped between two layers, or a separate ingest,
    left undone is done by the next one.  Without any such date nothing is
    written.  ``on_error="null"`` makes silver turn unconvertible values into
    NULL.  Gold reads the stored current table, so all three gold tables
    describe one snapshot.  ``counts`` are the ``raw_counts``, if the caller
    has them; rows that reach raw after they were taken count as new next time.
    """
    raw = read_table(spark, tables["raw"])
    counts = raw_counts(spark, tables["raw"], spec) if counts is None else counts
    if incremental and table_exists(spark, tables["history"]):
        changed = counts.select(spec.snapshot)
        if table_exists(spark, tables["merged"]):
            merged = read_table(spark, tables["merged"])
            changed = counts.join(merged, counts.columns, "left_anti").select(spec.snapshot)
            gone = [r[0] for r in merged.join(counts, spec.snapshot, "left_anti").select(spec.snapshot).collect()]
            if not gone and changed.isEmpty():
                return
            for date in gone:  # at most one per calendar day
                clear_partition(spark, tables["history"], date)
        rebuild_dates(spark, raw.drop(INGEST_BATCH), changed, tables["history"], tables["current"], spec, on_error)
    else:
        n_rows = counts.agg(F.sum("n_rows")).first()[0] or 0
        silver_refresh(spark, tables["raw"], tables["history"], tables["current"], tables["report"], spec,
                       on_error, n_rows)
    publish_gold(read_table(spark, tables["current"]), spec, tables)
    overwrite_table(counts, tables["merged"])


def withdraw_snapshot(spark: SparkSession, tables: dict[str, str], spec: PanelSpec, date: str | None = None) -> None:
    """Remove one snapshot date, by default the newest, from every layer.

    Only the partition of that date is touched in raw; silver and gold then
    follow as after any other change of raw.  A run that stops is completed by
    calling it again with the date, or by the next refresh.
    """
    counts = raw_counts(spark, tables["raw"], spec)
    if date is None:
        date = counts.agg(F.max(spec.snapshot)).first()[0]
    if date is not None:
        clear_partition(spark, tables["raw"], str(date))
        counts = counts.where(~F.col(spec.snapshot).eqNullSafe(str(date)))
    publish_layers(spark, tables, spec, incremental=True, counts=counts)
