"""Gold layer: totals, ranks and growth, each stored as a replaced table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintage.operators import metrics
from vintage.sources.tables import read_table, replace_table_as
from vintage.spec import PanelSpec

def gold_tables(current: DataFrame, spec: PanelSpec) -> dict[str, DataFrame]:
    """The three gold results over one cleaned snapshot."""
    e, nm, p, m = spec.entity, spec.name, spec.period, spec.measure
    rates = metrics.growth_rate(metrics.previous_observation(current, spec), spec)
    return {
        "totals": metrics.period_totals(current, spec),
        "ranks": metrics.rank_in_period(current.select(e, nm, p, m), spec),
        "growth": metrics.positive_growth(rates, spec),
    }


def publish_gold(current: DataFrame, spec: PanelSpec, tables: dict[str, str]) -> None:
    """Replace each gold table (schema and rows) from ``current``.

    Pass a stored current table so that all three come from one snapshot.
    """
    for mart, df in gold_tables(current, spec).items():
        replace_table_as(df, tables[mart])


def stacked_gold(spark: SparkSession, tables: dict[str, str], spec: PanelSpec) -> DataFrame:
    """The three stored gold tables as (mart, entity, period, value) rows."""
    e, p = spec.entity, spec.period
    value = F.col("value").cast("double")
    parts = [
        read_table(spark, tables["totals"]).select(
            F.lit("totals").alias("mart"), F.lit(None).cast("string").alias(e), p,
            F.col("total_population").alias("value")),
        read_table(spark, tables["ranks"]).select(
            F.lit("ranks").alias("mart"), e, p, F.col("top_rank").alias("value")),
        read_table(spark, tables["growth"]).select(
            F.lit("growth").alias("mart"), e, p, F.col("evolution_rate").alias("value")),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("mart", e, F.col(p).cast("int").alias(p), value.alias("value"))
