"""Extraction-run bookkeeping: what each run planned, landed, and still lacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vintage.operators.records import (
    STATUS_EMPTY, STATUS_FAILED, STATUS_MALFORMED, STATUS_OK, distinct_responses, parse_envelopes,
)
from vintage.sources.http import fetch_responses, land_responses, request_manifest
from vintage.sources.landing import LANDED_SCHEMA
from vintage.sources.tables import path_exists

SERVED = (STATUS_OK, STATUS_EMPTY)


def run_completeness(runs: DataFrame, audit: DataFrame) -> DataFrame:
    """Per run: requests planned, responses landed by status class, records, finished.

    Runs without any landed response get zeros.  The audit is aggregated
    per run before the join, so the join sees one row per run on each side.
    """
    per_run = audit.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_landed"),
        *[F.count_if(F.col("status_class") == s).alias(f"n_{s}")
          for s in (STATUS_OK, STATUS_EMPTY, STATUS_MALFORMED, STATUS_FAILED)],
        F.sum("n_records").cast("bigint").alias("n_records"),
    )
    counts = ["n_landed", "n_ok", "n_empty", "n_malformed", "n_failed", "n_records"]
    joined = runs.join(per_run, "run_id", "left")
    return joined.select(
        "run_id", "snapshot_date", "parent_geo_id",
        F.greatest(F.col("year_to") - F.col("year_from"), F.lit(0)).cast("int").alias("n_requested"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        F.col("finished_at").isNotNull().alias("finished"),
    )


def unique_requests(runs: DataFrame) -> DataFrame:
    """The manifest with one request per (run date, url), attributed to the latest run asking for it."""
    return request_manifest(runs).groupBy("snapshot_date", "url").agg(
        F.max("run_id").alias("run_id"), F.min("year").alias("year"))


def missing_requests(runs: DataFrame, parsed: DataFrame) -> DataFrame:
    """Requests (run, date, year, url) of the manifest that no landed response served.

    A request is served when any landed response of that date and URL, in
    any run or attempt, is ok or empty.  Several runs asking for one URL on
    one date give one request, attributed to the latest of those runs.
    """
    served = parsed.where(F.col("status_class").isin(*SERVED)).select(
        "snapshot_date", F.col("request_url").alias("url")).distinct()
    missing = unique_requests(runs).join(served, ["snapshot_date", "url"], "left_anti")
    return missing.select("run_id", "snapshot_date", "year", "url")


def resume_manifest(runs: DataFrame, parsed: DataFrame) -> DataFrame:
    """Requests of each run date that still have no usable response, once per (date, url)."""
    return missing_requests(runs, parsed).select("snapshot_date", "url", "year")


def fetch_and_land(spark: SparkSession, runs: DataFrame, landing: str, transport=None,
                   timeout: float = 30.0, headers: dict | None = None,
                   partitions: int | None = None, backoff: float = 0.5, order_by: Column | None = None) -> None:
    """Fetch what the landing still lacks and append it.

    Each (run date, url) is asked once, however many runs (reruns,
    restarts) list it.  On the first call every such request is fetched;
    later calls (after stops and failures) fetch only the requests without
    an ok or empty response, so a rerun never asks the service again for
    data it has.  ``order_by`` is the order of the requests (see
    ``fetch_responses``).
    """
    if path_exists(spark, landing):
        # Only the run dates being fetched matter: one row per date, so the
        # broadcast is bounded, and it prunes the landing's date partitions.
        dates = runs.select("snapshot_date").distinct()
        landed = spark.read.schema(LANDED_SCHEMA).parquet(landing).join(
            F.broadcast(dates), "snapshot_date", "left_semi")
        todo = missing_requests(runs, parse_envelopes(distinct_responses(landed)))
    else:
        todo = unique_requests(runs).select("run_id", "snapshot_date", "year", "url")
    fetched = fetch_responses(todo, transport=transport, timeout=timeout, headers=headers,
                              partitions=partitions, backoff=backoff, order_by=order_by)
    land_responses(fetched, landing)
