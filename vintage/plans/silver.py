"""Silver layer: the cleaned, typed history of every snapshot and the newest one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vintage.operators.clean import by_key_ranges, cast_to_schema, dedupe_by_key, drop_blank_rows, normalize_text
from vintage.functions.text import any_blank
from vintage.operators.quality import unusable_reason
from vintage.operators.snapshots import latest_snapshot
from vintage.sources.tables import append_table, overwrite_partitions, overwrite_table, read_table
from vintage.spec import INGEST_BATCH, PanelSpec


def silver_history(raw: DataFrame, spec: PanelSpec, normalize_first: bool = False,
                   on_error: str = "raise", by_date: bool = False) -> DataFrame:
    """Rebuild the history of all snapshots from raw rows.

    Default order: drop blank rows, keep one row per stored key (compared
    before any cleaning), cast to the silver types, upper-case and strip the
    text columns.  Because cleaning follows the dedupe, spelling variants of
    one code (' co1 ' and 'CO1') both survive and become equal.  With
    ``normalize_first=True`` the text is cleaned before the dedupe, so such
    variants collapse into one row.  With ``by_date=True`` each task gives rows
    of few dates, ready to be stored by date.
    """
    key = spec.dated_key if by_date else spec.key
    kept = drop_blank_rows(raw, spec.required)
    if normalize_first:
        deduped = dedupe_by_key(normalize_text(kept, spec.text), key)
        return cast_to_schema(deduped, spec.silver_schema, on_error)
    deduped = dedupe_by_key(kept, key)
    return normalize_text(cast_to_schema(deduped, spec.silver_schema, on_error), spec.text)


def silver_current(history: DataFrame, spec: PanelSpec, stamps: DataFrame | None = None) -> DataFrame:
    """History rows of the table-wide newest snapshot date (``stamps`` as in ``latest_snapshot``)."""
    return latest_snapshot(history, spec.snapshot, stamps)


def profiled_history(raw: DataFrame, spec: PanelSpec, on_error: str = "raise",
                     n_rows: int | None = None) -> tuple[DataFrame, Observation]:
    """The default history together with the quality counts of the raw rows.

    One aggregation per stored key both keeps the survivor (the largest
    struct of the non-key columns among the key's non-blank rows, as
    ``silver_history`` does) and counts the key's rows and blank rows.  The
    counts are observed while the history is written, so profiling costs no
    extra pass over the raw table.  Read the observation after the write:
    rows, blank_rows, duplicate_keys and kept_keys.  ``n_rows`` is the number
    of raw rows, if known.
    """
    blank = any_blank(list(spec.required), raw.schema)
    rest = [c for c in raw.columns if c not in spec.key]
    per_key = by_key_ranges(raw, spec.dated_key, n_rows).groupBy(*spec.dated_key).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(blank).alias("_blank"),
        F.max(F.when(~blank, F.struct(*[F.col(c) for c in rest]))).alias("_best"),
    )
    observation = Observation("raw_quality")
    per_key = per_key.observe(
        observation,
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("_blank"), F.lit(0)).cast("bigint").alias("blank_rows"),
        F.count_if(F.col("_n") > 1).alias("duplicate_keys"),
        F.count_if(F.col("_best").isNotNull()).alias("kept_keys"),
    )
    kept = per_key.where(F.col("_best").isNotNull()).select(
        *[F.col(c) if c in spec.key else F.col(f"_best.{c}").alias(c) for c in raw.columns])
    history = normalize_text(cast_to_schema(kept, spec.silver_schema, on_error), spec.text)
    return history, observation


def report_rows(spark: SparkSession, counts: dict) -> DataFrame:
    """The before/after quality report (as ``quality_report``) from observed counts."""
    rows = [("before", counts["rows"], counts["blank_rows"], counts["duplicate_keys"]),
            ("after", counts["kept_keys"], 0, 0)]
    schema = "stage string, n_rows bigint, n_blank_rows bigint, n_duplicate_keys bigint"
    return spark.createDataFrame(rows, schema)


def silver_refresh(spark: SparkSession, raw_table: str, history_table: str, current_table: str,
                   report_table: str, spec: PanelSpec, on_error: str = "raise", n_rows: int | None = None) -> None:
    """Profile the raw table, rebuild the history, then publish the newest snapshot.

    The history is stored partitioned by snapshot date; the quality report
    (counts before and after the repair) is observed during that write and
    appended with the time of the run.  It never stops the load.  Current is
    derived from the stored history, so finding and reading the newest date
    touches one partition.  ``on_error="null"`` turns values that do not
    convert to the silver types into NULL instead of failing the run.  A caller
    that knows the number of raw rows passes it as ``n_rows``, which saves
    counting them.
    """
    raw = read_table(spark, raw_table).drop(INGEST_BATCH)
    history, observation = profiled_history(raw, spec, on_error, n_rows)
    overwrite_table(history, history_table, partition_by=(spec.snapshot,), gathered=True)
    report = report_rows(spark, observation.get).withColumn("checked_at", F.current_timestamp())
    append_table(report, report_table)
    stored = read_table(spark, history_table)
    overwrite_table(silver_current(stored, spec), current_table)


def quarantine_refresh(spark: SparkSession, raw_table: str, quarantine_table: str, history_table: str,
                       current_table: str, spec: PanelSpec) -> None:
    """Rebuild silver from the rows it can hold and store all others, unchanged, with the reason.

    Every raw row is either in the quarantine table or among the rows that
    silver is built from, so no value fails the run and none is lost.
    """
    raw = read_table(spark, raw_table).drop(INGEST_BATCH)
    judged = raw.withColumn("reason", unusable_reason(raw, spec.required, spec.silver_schema))
    overwrite_table(judged.where("reason IS NOT NULL"), quarantine_table)
    usable = judged.where("reason IS NULL").drop("reason")
    history = silver_history(usable, spec, by_date=True)
    overwrite_table(history, history_table, partition_by=(spec.snapshot,), gathered=True)
    overwrite_table(silver_current(read_table(spark, history_table), spec), current_table)


def silver_merge(spark: SparkSession, raw: DataFrame, new_rows: DataFrame, history_table: str,
                 current_table: str, spec: PanelSpec, on_error: str = "raise") -> None:
    """Merge new raw rows into a stored history instead of rebuilding every date.

    Only the snapshot dates that ``new_rows`` carry are rebuilt, from the
    raw rows of those dates plus the new rows.  Since the rebuild keeps one
    row per stored key, merging the same rows again, or rows the raw table
    already holds, changes nothing.
    """
    touched = new_rows.select(F.col(spec.snapshot)).distinct()
    rebuild_dates(spark, raw.unionByName(new_rows), touched, history_table, current_table, spec, on_error)


def rebuild_dates(spark: SparkSession, raw: DataFrame, dates: DataFrame, history_table: str,
                  current_table: str, spec: PanelSpec, on_error: str = "raise") -> None:
    """Rebuild the history of some snapshot dates from raw rows, then republish current.

    Only the partitions of ``dates`` are overwritten.  That table holds at
    most one row per calendar day, so broadcasting it is bounded, and it
    prunes the raw table's date partitions at run time.
    """
    rows = raw.join(F.broadcast(dates), spec.snapshot, "left_semi")
    overwrite_partitions(silver_history(rows, spec, on_error=on_error, by_date=True), history_table, gathered=True)
    overwrite_table(silver_current(read_table(spark, history_table), spec), current_table)
