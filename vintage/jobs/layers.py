"""Jobs over the silver layer and the gold metrics derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vintage.jobs.inputs import raw_table
from vintage.operators import metrics, snapshots, trends
from vintage.operators.clean import enough_tasks
from vintage.plans import silver
from vintage.spec import POPULATION as P


def silver_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, typed history of all snapshots (dedupe before text cleaning)."""
    return silver.silver_history(raw_table(spark, data_dir), P)


def silver_history_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """History with text cleaned before the dedupe, so spelling variants collapse."""
    return silver.silver_history(raw_table(spark, data_dir), P, normalize_first=True)


def silver_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows of the newest snapshot date."""
    return silver.silver_current(silver_history(spark, data_dir), P)


def period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total population per year in the newest snapshot."""
    return metrics.period_totals(silver_current(spark, data_dir), P)


def period_totals_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total population and row count per year in every snapshot."""
    return metrics.period_totals_by_snapshot(silver_history(spark, data_dir), P)


def rank_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of each geography within its year, largest population first."""
    current = silver_current(spark, data_dir).select(P.entity, P.name, P.period, P.measure)
    return metrics.rank_in_period(current, P)


def previous_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current row with the year and population of its geography's previous row."""
    return metrics.previous_observation(silver_current(spark, data_dir), P)


def growth_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent change of each current row from its geography's previous row."""
    return metrics.growth_rate(previous_observation(spark, data_dir), P)


def positive_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows that grew from their geography's previous row."""
    return metrics.positive_growth(growth_rate(spark, data_dir), P)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 100 current rows of the chosen columns."""
    cols = [P.entity, P.name, P.period, P.measure, P.snapshot]
    return snapshots.preview(silver_current(spark, data_dir), cols, n=100)


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (geography, year) ever collected with its value in the newest snapshot holding it."""
    return snapshots.latest_per_key(silver_history(spark, data_dir), P, enough_tasks(raw_table(spark, data_dir)))


def snapshot_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimates revised between the two newest snapshots."""
    return snapshots.snapshot_revisions(silver_history(spark, data_dir), P)


def dropped_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """(geography, year) pairs of the previous snapshot missing from the newest."""
    return snapshots.dropped_from_latest(silver_history(spark, data_dir), P)


def revision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each (geography, year) estimate moved across the snapshots holding it."""
    return snapshots.revision_summary(silver_history(spark, data_dir), P, enough_tasks(raw_table(spark, data_dir)))


def snapshot_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot date: geographies and pairs held, and pairs gained or lost."""
    return snapshots.snapshot_coverage(silver_history(spark, data_dir), P)


def nowcast_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each geography's population projected to the year of the newest snapshot."""
    return trends.nowcast(trends.value_periods(trends.snapshot_values(raw_table(spark, data_dir), P), P), P)


def nowcast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every snapshot's nowcasts beside the estimates published later."""
    return trends.nowcast_backtest(trends.snapshot_values(raw_table(spark, data_dir), P), P)
