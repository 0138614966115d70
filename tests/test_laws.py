"""Laws that tie the queries together, checked on the odd tables
(nulls, repeated rows and repeated keys)."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from vintage.jobs import layers, raw, tables
from vintage.operators import clean


@pytest.fixture(scope="module")
def odd(data_root):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale folders")
    return folder


def one(df):
    return df.collect()[0][0]


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_blank_rows_plus_kept_rows_are_all_rows(spark, odd):
    assert one(raw.count_blank_rows(spark, odd)) + raw.drop_blank_rows(spark, odd).count() == \
        one(raw.count_rows(spark, odd))


def test_dedupe_keeps_one_row_per_distinct_key(spark, odd):
    keys = ["geo_id", "year", "extracted_at"]
    n_keys = spark.read.parquet(f"{odd}/population_raw.parquet").select(*keys).distinct().count()
    assert raw.dedupe_by_key(spark, odd).count() == n_keys
    assert raw.dedupe_by_key_ordered(spark, odd).count() == n_keys


def test_gate_after_count_is_history_size(spark, odd):
    after = {r.stage: r for r in raw.quality_gate(spark, odd).collect()}["after"]
    assert after.n_rows == layers.silver_history(spark, odd).count()


def test_totals_of_newest_snapshot_equal_period_totals(spark, odd):
    by_snapshot = layers.period_totals_by_snapshot(spark, odd)
    newest = by_snapshot.where(F.col("extracted_at") == by_snapshot.agg(F.max("extracted_at")).scalar())
    assert rows(newest.select("year", "total_population")) == rows(layers.period_totals(spark, odd))
    current_sum = one(layers.silver_current(spark, odd).agg(F.sum(F.col("population").cast("bigint"))))
    assert one(layers.period_totals(spark, odd).agg(F.sum("total_population"))) == current_sum


def test_latest_per_key_agrees_with_current_on_the_newest_date(spark, odd):
    latest = layers.latest_per_key(spark, odd)
    newest = latest.agg(F.max("latest_extracted_at")).collect()[0][0]
    got = {(r.geo_id, r.year): r.population for r in latest.where(F.col("latest_extracted_at") == newest).collect()}
    current = layers.silver_current(spark, odd).groupBy("geo_id", "year").agg(F.max("population").alias("p"))
    assert got == {(r.geo_id, r.year): r.p for r in current.collect()}


def test_normalized_history_is_the_key_collapse_of_history(spark, odd):
    keys = ["geo_id", "year", "extracted_at"]
    assert layers.silver_history_normalized(spark, odd).count() == \
        layers.silver_history(spark, odd).select(*keys).distinct().count()


def test_lenient_cast_equals_strict_cast_where_strict_succeeds(spark, odd):
    assert rows(raw.cast_to_schema_lenient(spark, odd)) == rows(raw.cast_to_schema(spark, odd))


def test_text_cleaning_is_idempotent(spark, odd):
    once = raw.uppercase_columns(spark, odd)
    assert rows(clean.uppercase_columns(once, ["geo_id", "geo_name"])) == rows(once)
    trimmed = raw.trim_columns(spark, odd)
    assert rows(clean.trim_columns(trimmed, ["geo_id", "geo_name"])) == rows(trimmed)


def test_stream_ends_with_the_batch_rows(spark, odd):
    assert rows(tables.bronze_ingest_stream(spark, odd)) == rows(tables.bronze_ingest(spark, odd))


def test_gold_ranks_match_current_rows(spark, odd):
    gold = tables.gold_marts(spark, odd)
    assert gold.where("mart = 'ranks'").count() == layers.silver_current(spark, odd).count()
