"""Declared schemas of the landing area and of the service's JSON envelope.

Responses are landed as they arrived (one row per request attempt, raw
body text), and everything downstream is derived from that copy, so a task
retry or a second action never repeats an HTTP request.
"""

from __future__ import annotations

from pyspark.sql import types as T

# One row per extraction run.
RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("snapshot_date", T.StringType()),
        T.StructField("geo_level", T.StringType()),
        T.StructField("parent_geo_id", T.StringType()),
        T.StructField("year_from", T.IntegerType()),
        T.StructField("year_to", T.IntegerType()),
        T.StructField("url_template", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("finished_at", T.TimestampNTZType()),
    ]
)

# One row per landed request attempt.
LANDED_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("snapshot_date", T.StringType()),
        T.StructField("request_url", T.StringType()),
        T.StructField("year_requested", T.IntegerType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

# Source field -> raw table column.
RAW_COLUMN_NAMES = {
    "Geo ID": "geo_id",
    "Geo Name": "geo_name",
    "Year": "year",
    "Population": "population",
    "Slug": "slug",
}

# A record of the envelope's "data" array.  Numbers are declared numeric:
# read into a string field, 37253956.0 would become '3.7253956E7'.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("Geo ID", T.StringType()),
        T.StructField("Geo Name", T.StringType()),
        T.StructField("Year", T.LongType()),
        T.StructField("Population", T.DoubleType()),
        T.StructField("Slug", T.StringType()),
    ]
)

# The kinds of JSON values each field is expected to hold.
DECLARED_KINDS = {"Geo ID": ("text",), "Geo Name": ("text",), "Slug": ("text",),
                  "Year": ("integer",), "Population": ("integer", "decimal")}

# The response envelope: only "data" is read.
ENVELOPE_SCHEMA = T.StructType([T.StructField("data", T.ArrayType(RECORD_SCHEMA))])
