"""The rows that one task sorts or aggregates stay bounded while a table grows."""

import pytest
from pyspark.sql import functions as F

from vintage.jobs import layers, raw
from vintage.operators import clean
from vintage.plans import silver
from vintage.spec import POPULATION as P, RAW_SCHEMA

DATES, PLACES, YEARS = 6, 500, 10


@pytest.fixture()
def grown(spark, scratch_dir, monkeypatch) -> str:
    """A folder with a raw table of many more rows than the session's tasks can hold."""
    monkeypatch.setattr(clean, "ROWS_PER_TASK", 1000, raising=False)
    i = F.col("id")
    rows = spark.range(DATES * PLACES * YEARS).select(
        F.format_string("PL%05d", i % PLACES).alias("geo_id"),
        F.format_string("place %d", i % PLACES).alias("geo_name"),
        (2010 + F.floor(i / PLACES) % YEARS).alias("year"),
        (i % 977 + 1.0).alias("population"),
        F.lit(None).cast("string").alias("slug"),
        F.format_string("2024-%02d-01", 1 + F.floor(i / (PLACES * YEARS))).alias("extracted_at"),
    )
    rows.select(*[F.col(f.name).cast(f.dataType) for f in RAW_SCHEMA.fields]).write.parquet(
        f"{scratch_dir}/population_raw.parquet")
    return scratch_dir


def rows_by_task(df) -> list[int]:
    return [r["count"] for r in df.groupBy(F.spark_partition_id().alias("task")).count().collect()]


@pytest.mark.parametrize("job", [raw.dedupe_by_key, raw.dedupe_by_key_ordered, layers.silver_history,
                                 layers.silver_history_normalized])
def test_a_dedupe_gets_more_tasks_for_more_rows(spark, grown, job):
    sizes = rows_by_task(job(spark, grown))
    assert sum(sizes) == DATES * PLACES * YEARS
    assert max(sizes) <= 2000


@pytest.mark.parametrize("job", [layers.latest_per_key, layers.revision_summary])
def test_reports_over_snapshots_get_more_tasks_for_more_rows(spark, grown, job):
    sizes = rows_by_task(job(spark, grown))
    assert sum(sizes) == PLACES * YEARS
    assert max(sizes) * DATES <= 2000


def test_history_to_be_stored_comes_by_date(spark, grown):
    source = raw.raw_table(spark, grown)
    for history in (silver.silver_history(source, P, by_date=True), silver.profiled_history(source, P)[0]):
        dates = history.groupBy(F.spark_partition_id().alias("task")).agg(F.count_distinct(P.snapshot).alias("n")).collect()
        assert sum(r["n"] for r in dates) < len(dates) + DATES


def test_few_rows_get_few_tasks(spark):
    assert clean.enough_tasks(spark.range(0)) == 1
    assert clean.enough_tasks(spark.range(100)) == 1


def test_ranges_grow_before_scan_tasks_have_to_sort(spark, monkeypatch):
    monkeypatch.setattr(clean, "ROWS_PER_TASK", 10)
    monkeypatch.setattr(clean, "DIRECT_RANGES", 20)
    for rows, ranges in ((150, 15), (900, 20), (1500, 30)):
        assert clean.by_key_ranges(spark.range(rows), ["id"]).rdd.getNumPartitions() == ranges
