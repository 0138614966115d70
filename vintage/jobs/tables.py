"""Jobs that write tables: ingest, silver and gold entry points, sinks and exports.

Each run creates its own database under the session's shared folder, so
runs never collide with earlier tables, and returns what it wrote, read
back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vintage.jobs import layers
from vintage.jobs.inputs import landed_table, raw_table
from vintage.operators.clean import by_key_ranges
from vintage.plans import bronze, gold, publish, refresh, silver
from vintage.plans.refresh import layer_tables
from vintage.sources import tables as tb
from vintage.spec import POPULATION as P, RAW_SCHEMA, SILVER_SCHEMA
from vintage.streaming.layers import start_layer_stream


RANKS_SCHEMA = T.StructType(
    [
        T.StructField("geo_id", T.StringType()),
        T.StructField("geo_name", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("population", T.IntegerType()),
        T.StructField("top_rank", T.IntegerType()),
    ]
)


def register_raw(spark: SparkSession, data_dir: str, name: str) -> None:
    """Make the raw Parquet table of ``data_dir`` readable by ``name`` (no copy)."""
    spark.catalog.createTable(name, path=f"{data_dir}/population_raw.parquet", source="parquet",
                              schema=RAW_SCHEMA)


def import_raw(spark: SparkSession, data_dir: str, name: str) -> None:
    """Copy the raw table of ``data_dir`` into table ``name``, as the rows of ingest 0."""
    rows = by_key_ranges(raw_table(spark, data_dir), P.dated_key)
    bronze.write_batch(rows, name, P.snapshot, 0, gathered=True)


def stacked_silver(spark: SparkSession, names: dict[str, str]) -> DataFrame:
    """The stored history and current tables, one above the other."""
    history, current = (
        tb.read_table(spark, names[layer]).select(F.lit(layer).alias("layer"), *SILVER_SCHEMA.fieldNames())
        for layer in ("history", "current"))
    return history.unionByName(current)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table read by its catalog name, as stored."""
    names = layer_tables(tb.job_database(spark))
    register_raw(spark, data_dir, names["raw"])
    return tb.read_table(spark, names["raw"])


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landing into a new raw table; returns the appended rows."""
    names = layer_tables(tb.job_database(spark))
    bronze.bronze_ingest(landed_table(spark, data_dir), names["raw"], names["audit"])
    return tb.read_table(spark, names["raw"]).select(*RAW_SCHEMA.fieldNames())


def sink_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landing's records to a raw table holding the existing raw rows."""
    names = layer_tables(tb.job_database(spark))
    tb.append_table(raw_table(spark, data_dir), names["raw"], partition_by=(P.snapshot,))
    records = bronze.raw_records(bronze.parsed_responses(landed_table(spark, data_dir)))
    tb.append_table(records, names["raw"], partition_by=(P.snapshot,))
    return tb.read_table(spark, names["raw"]).select(*RAW_SCHEMA.fieldNames())


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver entry point: report, rebuild history, publish current; both read back."""
    names = layer_tables(tb.job_database(spark))
    register_raw(spark, data_dir, names["raw"])
    silver.silver_refresh(spark, names["raw"], names["history"], names["current"], names["report"], P)
    return stacked_silver(spark, names)


def gold_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold entry point: replace totals, ranks and growth from the stored current snapshot."""
    names = layer_tables(tb.job_database(spark))
    tb.overwrite_table(layers.silver_current(spark, data_dir), names["current"])
    gold.publish_gold(tb.read_table(spark, names["current"]), P, names)
    return gold.stacked_gold(spark, names, P)


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landing's records into a history built from the raw table."""
    names = layer_tables(tb.job_database(spark))
    import_raw(spark, data_dir, names["raw"])
    raw = bronze.read_raw(spark, names["raw"])
    history = silver.silver_history(raw, P, by_date=True)
    tb.overwrite_table(history, names["history"], partition_by=(P.snapshot,), gathered=True)
    new_rows = bronze.raw_records(bronze.parsed_responses(landed_table(spark, data_dir)))
    silver.silver_merge(spark, raw, new_rows, names["history"], names["current"], P)
    return tb.read_table(spark, names["history"]).select(*SILVER_SCHEMA.fieldNames())


def end_to_end_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing -> raw -> silver history and current -> gold, in one application."""
    names = layer_tables(tb.job_database(spark))
    import_raw(spark, data_dir, names["raw"])
    refresh.refresh_all(spark, landed_table(spark, data_dir), names, P)
    return gold.stacked_gold(spark, names, P)


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ranks as a folder of CSV files and read them back."""
    folder = tb.job_folder(spark, "ranks-csv")
    tb.export_csv(layers.rank_in_period(spark, data_dir), folder)
    return tb.read_csv_export(spark, folder, RANKS_SCHEMA)


def bronze_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing into a new raw table until caught up; returns its rows."""
    names = layer_tables(tb.job_database(spark))
    start_layer_stream(spark, f"{data_dir}/api_responses*.parquet", tb.job_folder(spark, "stream-progress"), names, P,
                       available_now=True, only_raw=True).awaitTermination()
    return bronze.read_raw(spark, names["raw"]).select(*RAW_SCHEMA.fieldNames())


def continuous_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing through raw, silver and gold until caught up; returns both silver tables."""
    names = layer_tables(tb.job_database(spark))
    import_raw(spark, data_dir, names["raw"])
    start_layer_stream(spark, f"{data_dir}/api_responses*.parquet", tb.job_folder(spark, "stream-progress"), names, P,
                       available_now=True).awaitTermination()
    return stacked_silver(spark, names)


def withdraw_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Withdraw the newest snapshot of the raw table from all layers; returns both silver tables."""
    names = layer_tables(tb.job_database(spark))
    import_raw(spark, data_dir, names["raw"])
    refresh.publish_layers(spark, names, P)
    refresh.withdraw_snapshot(spark, names, P)
    return stacked_silver(spark, names)


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver from the usable raw rows; returns the rows set aside, with the reason."""
    names = layer_tables(tb.job_database(spark))
    register_raw(spark, data_dir, names["raw"])
    silver.quarantine_refresh(spark, names["raw"], names["quarantine"], names["history"], names["current"], P)
    return tb.read_table(spark, names["quarantine"])


def warehouse_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the folded history and the gold results as files; returns the history read back."""
    folder = tb.job_folder(spark, "warehouse")
    publish.export_warehouse(raw_table(spark, data_dir), folder, P)
    return spark.read.parquet(f"{folder}/history").select(
        "geo_id", "year", "population", "valid_from", "valid_to", "n_snapshots", "is_current")


def geography_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one JSON document per geography; returns them read back."""
    return publish.export_profiles(raw_table(spark, data_dir), tb.job_folder(spark, "profiles"), P)
