"""Readers of the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vintage.sources.landing import LANDED_SCHEMA, RUNS_SCHEMA
from vintage.spec import RAW_SCHEMA


def raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The append-only raw table ``population_raw``."""
    return spark.read.schema(RAW_SCHEMA).parquet(f"{data_dir}/population_raw.parquet")


def runs_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per extraction run (``extraction_runs``)."""
    return spark.read.schema(RUNS_SCHEMA).parquet(f"{data_dir}/extraction_runs.parquet")


def landed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed HTTP responses (``api_responses``)."""
    return spark.read.schema(LANDED_SCHEMA).parquet(f"{data_dir}/api_responses.parquet")
