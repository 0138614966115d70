"""Continuous bronze ingest of a landing folder with exactly-once output.

Landed responses are read as a file stream with the declared landing
schema.  A streaming deduplication on ``response_id`` (its state lives in
the checkpoint) makes a response that lands twice, in one batch or in two,
count once.  Records and audit rows go to Parquet file sinks, whose commit
log gives exactly-once output: a stop at any point, followed by a restart
from the same checkpoint, neither loses nor repeats a row.

Every record keeps its response's ``snapshot_date`` as ``extracted_at``,
even when the response arrived on a later day.  No watermark is used:
landing order is arbitrary, and a watermark would drop late files.
The deduplication state holds one entry per response id (not per record);
on large deployments use the RocksDB state store provider.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vintage.operators.records import audit_columns, parse_envelopes
from vintage.plans.bronze import AUDIT_PARTITION, raw_records
from vintage.sources.landing import LANDED_SCHEMA
from vintage.sources.tables import path_exists
from vintage.spec import RAW_SCHEMA


@dataclass(frozen=True)
class StreamPaths:
    """Where the stream reads (a landing folder, or a glob of landed files) and writes."""

    landing: str
    raw: str
    audit: str
    checkpoint: str


def _parsed_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    responses = reader.parquet(landing).dropDuplicates(["response_id"])
    return parse_envelopes(responses)


def start_bronze_stream(spark: SparkSession, paths: StreamPaths, available_now: bool = False,
                        processing_time: str = "1 minute",
                        max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start the record and audit streams; returns both queries.

    ``available_now=True`` processes what has landed so far and stops (for
    scheduled catch-up runs); otherwise the streams poll every
    ``processing_time``.
    """
    parsed = _parsed_stream(spark, paths.landing, max_files_per_trigger)
    outputs = {
        "records": (raw_records(parsed), paths.raw, "extracted_at"),
        "audit": (parsed.select(*audit_columns(), AUDIT_PARTITION), paths.audit, AUDIT_PARTITION),
    }
    queries = []
    for name, (df, path, partition) in outputs.items():
        writer = (
            df.writeStream.format("parquet").outputMode("append").partitionBy(partition)
            .option("checkpointLocation", f"{paths.checkpoint}/{name}")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime=processing_time)
        queries.append(writer.start(path))
    return queries


def read_stream_output(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The committed raw rows written by the stream (none before its first batch)."""
    if not path_exists(spark, paths.raw):
        return spark.createDataFrame([], RAW_SCHEMA)
    return spark.read.schema(RAW_SCHEMA).parquet(paths.raw)
