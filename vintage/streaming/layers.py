"""Landed responses carried through the layers while they arrive.

Every micro-batch is ingested into the raw table that silver reads, and silver
and gold are brought up to date before the batch counts as done.  After a stop
the stream repeats the batch: responses that the audit already lists are left
out, rows of an unfinished ingest are replaced, and what silver or gold still
lack is made up for, so the tables end as if nothing had happened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vintage.plans.bronze import bronze_ingest
from vintage.plans.refresh import publish_layers, refresh_all
from vintage.sources.landing import LANDED_SCHEMA
from vintage.sources.tables import table_exists
from vintage.spec import PanelSpec


def start_layer_stream(spark: SparkSession, landing: str, checkpoint: str, tables: dict[str, str], spec: PanelSpec,
                       available_now: bool = False, processing_time: str = "1 minute",
                       max_files_per_trigger: int | None = None, only_raw: bool = False) -> StreamingQuery:
    """Follow a landing folder and keep the tables (see ``refresh_all``) up to date with it.

    Before it starts, silver and gold catch up with rows that are in raw
    already.  ``available_now=True`` stops once everything landed so far is
    in the tables; ``only_raw=True`` leaves silver and gold to another job.
    """
    def ingest(landed: DataFrame, _: int) -> None:
        if only_raw:
            bronze_ingest(landed, tables["raw"], tables["audit"], skip_ingested=True)
        else:
            refresh_all(landed.sparkSession, landed, tables, spec, incremental=True, skip_ingested=True)

    if not only_raw and table_exists(spark, tables["raw"]):
        publish_layers(spark, tables, spec, incremental=True)
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = reader.parquet(landing).writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()
