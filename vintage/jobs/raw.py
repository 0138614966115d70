"""Jobs over the raw table: profiling, single cleaning steps and snapshot lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vintage.jobs.inputs import raw_table
from vintage.operators import clean, quality, snapshots
from vintage.spec import POPULATION as P


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of stored raw rows."""
    return quality.count_rows(raw_table(spark, data_dir))


def count_blank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with a blank code, year or population."""
    return quality.count_blank_rows(raw_table(spark, data_dir), P.required)


def count_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored keys (code, year, snapshot date) held by more than one raw row."""
    return quality.count_duplicate_keys(raw_table(spark, data_dir), P.key)


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row, blank and duplicate-key counts before and after the repair."""
    return quality.quality_report(raw_table(spark, data_dir), P.required, P.key)


def drop_blank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose code, year and population are all present."""
    return clean.drop_blank_rows(raw_table(spark, data_dir), P.required)


def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One whole raw row per stored key."""
    return clean.dedupe_by_key(raw_table(spark, data_dir), P.key)


def dedupe_by_key_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw row per stored key: the one with the largest population."""
    return clean.dedupe_by_key(raw_table(spark, data_dir), P.key, order_by=[P.measure])


def cast_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows cast to the silver types; fails on a value that does not convert."""
    return clean.cast_to_schema(raw_table(spark, data_dir), P.silver_schema, on_error="raise")


def cast_to_schema_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows cast to the silver types; a value that does not convert becomes NULL."""
    return clean.cast_to_schema(raw_table(spark, data_dir), P.silver_schema, on_error="null")


def uppercase_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with code and name upper-cased."""
    return clean.uppercase_columns(raw_table(spark, data_dir), P.text)


def trim_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with outer spaces stripped from code and name."""
    return clean.trim_columns(raw_table(spark, data_dir), P.text)


def max_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest snapshot date of the raw table."""
    return snapshots.max_snapshot(raw_table(spark, data_dir), P.snapshot)


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows of the newest snapshot date."""
    return snapshots.latest_snapshot(raw_table(spark, data_dir), P.snapshot)


def snapshot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with a non-NULL code per snapshot date."""
    return snapshots.snapshot_counts(raw_table(spark, data_dir), P)


def recent_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the 100 newest snapshot dates, newest first."""
    return snapshots.recent_snapshots(snapshot_counts(spark, data_dir), P.snapshot, n=100)


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored codes of one snapshot that collide once cleaned (counted twice by silver)."""
    return quality.spelling_variants(raw_table(spark, data_dir), P)
