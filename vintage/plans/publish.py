"""Results written as files for systems outside Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintage.operators.trends import entity_profiles, snapshot_values, value_periods
from vintage.plans.bronze import freeze
from vintage.plans.gold import gold_tables
from vintage.plans.silver import silver_current, silver_history
from vintage.spec import PanelSpec


def export_warehouse(raw: DataFrame, folder: str, spec: PanelSpec) -> None:
    """Write the folded history and the three gold results as Parquet folders that a warehouse can load.

    The newest snapshot is cleaned once for all gold results.  Its date is the
    last one in the folded history, which is far smaller than the raw rows.
    """
    value_periods(snapshot_values(raw, spec), spec).write.parquet(f"{folder}/history")
    written = raw.sparkSession.read.parquet(f"{folder}/history")
    stamps = written.select(F.col("valid_to").alias(spec.snapshot))
    current = freeze(silver_current(silver_history(raw, spec), spec, stamps))
    for name, mart in gold_tables(current, spec).items():
        mart.write.parquet(f"{folder}/{name}")


def export_profiles(raw: DataFrame, folder: str, spec: PanelSpec) -> DataFrame:
    """Write one JSON document per entity, each on its own line, and return them read back."""
    profiles = entity_profiles(raw, spec)
    profiles.write.option("ignoreNullFields", "false").json(folder)
    return raw.sparkSession.read.schema(profiles.schema).json(folder)
