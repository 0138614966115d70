"""Fetching with an injected transport, the audit classes and the bronze ingest laws."""

import json

import pandas as pd
from pyspark.sql import functions as F

from vintage.operators import records as rec
from vintage.plans import runs as run_plans
from vintage.sources import http
from vintage.sources import tables as tb
from vintage.sources.landing import LANDED_SCHEMA

# Made-up service answers, keyed by the year in the URL.
BODIES = {
    "2010": (200, json.dumps({"data": [
        {"Geo ID": "CO1", "Geo Name": "Alder County", "Year": 2010, "Population": 48213},
        {"Geo ID": "CO2", "Geo Name": "Birch Årea", "Year": 2010, "Population": 10.5, "Slug": "b"}]})),
    "2011": (200, json.dumps({"data": []})),
    "2012": (200, "<html>maintenance</html>"),
    "2013": (503, "{\"error\": \"down\"}"),
    "2014": (200, json.dumps({"source": "x", "data": None})),
}


def fake_transport(url, headers, timeout):
    year = url.rsplit("=", 1)[-1]
    if year == "2015":
        raise ConnectionError("connection reset")
    return BODIES[year]


def test_manifest_expands_half_open_ranges(spark):
    runs = spark.createDataFrame(
        [(1, "2026-01-01", "https://s.test/q?y={year}&again={year}", 2010, 2013),
         (2, "2026-01-01", "https://s.test/q?y={year}", 2015, 2015),
         (3, "2026-01-01", "https://s.test/q?y={year}", 2016, 2014)],
        "run_id long, snapshot_date string, url_template string, year_from int, year_to int")
    got = sorted(tuple(r) for r in http.request_manifest(runs).collect())
    assert got == [(1, "2026-01-01", y, f"https://s.test/q?y={y}&again={y}") for y in (2010, 2011, 2012)]


def test_fetch_records_every_attempt_and_audit_classifies(spark):
    manifest = spark.createDataFrame(
        [(7, "2026-01-01", y, f"https://s.test/q?year={y}") for y in range(2010, 2016)],
        "run_id long, snapshot_date string, year int, url string")
    fetched = http.fetch_responses(manifest, transport=fake_transport, timeout=1.0, partitions=3,
                                   backoff=0)
    rows = fetched.collect()
    attempts = sorted((r.year_requested, r.attempt, r.http_status) for r in rows)
    assert attempts == [(2010, 1, 200), (2011, 1, 200), (2012, 1, 200), (2013, 1, 503), (2013, 2, 503),
                        (2014, 1, 200), (2015, 1, None), (2015, 2, None)]
    assert all(r.error for r in rows if r.http_status is None)
    landed = fetched.select(F.monotonically_increasing_id().alias("response_id"), *fetched.columns)
    audit = {(r.request_url.rsplit("=", 1)[-1], r.attempt): (r.status_class, r.n_records)
             for r in rec.fetch_audit(landed.select(*LANDED_SCHEMA.fieldNames())).collect()}
    assert audit[("2010", 1)] == ("ok", 2)
    assert audit[("2011", 1)] == ("empty", 0)
    assert audit[("2012", 1)] == ("malformed", 0)
    assert audit[("2013", 2)] == ("failed", 0)
    assert audit[("2014", 1)] == ("malformed", 0)
    assert audit[("2015", 1)] == ("failed", 0)


def test_stamp_with_explicit_date_is_one_literal(spark):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    stamped = rec.stamp_snapshot(df, "2026-02-03")
    assert {r.extracted_at for r in stamped.collect()} == {"2026-02-03"}


def test_rename_ignores_absent_fields(spark):
    df = spark.createDataFrame([(1, "a")], "`Geo ID` int, other string")
    out = rec.rename_columns(df, {"Geo ID": "geo_id", "Slug": "slug"})
    assert out.columns == ["geo_id", "other"]


def test_concat_batches_matches_by_name(spark):
    a = spark.createDataFrame([("x", 1)], "g string, y int")
    b = spark.createDataFrame([(2, "z", "s")], "y int, g string, slug string")
    rows = sorted(tuple(r) for r in rec.concat_batches([a, b]).collect())
    assert rows == [("x", 1, None), ("z", 2, "s")]


def test_second_landing_fetches_only_unserved_requests(spark, scratch_dir):
    runs = spark.createDataFrame(
        [(7, "2026-01-01", "https://s.test/q?year={year}", 2010, 2016)],
        "run_id long, snapshot_date string, url_template string, year_from int, year_to int")
    landing = f"{scratch_dir}/landing"
    for _ in range(2):
        run_plans.fetch_and_land(spark, runs, landing, transport=fake_transport, timeout=1.0,
                                 partitions=2, backoff=0)
    landed = spark.read.schema(LANDED_SCHEMA).parquet(landing)
    per_year = {r.year_requested: r["count"] for r in landed.groupBy("year_requested").count().collect()}
    # 2010 (ok) and 2011 (empty) are served once; the malformed 2012 and 2014
    # are asked again; 2013 and 2015 fail twice (with their retry) each time.
    assert per_year == {2010: 1, 2011: 1, 2012: 2, 2013: 4, 2014: 2, 2015: 4}
    assert landed.select("response_id").distinct().count() == landed.count()


def always_down(url, headers, timeout):
    raise ConnectionError("connection refused")


def test_retries_wait_with_exponential_backoff(spark):
    manifest = spark.createDataFrame([(7, "2026-01-01", 2013, "https://s.test/q?year=2013")],
                                     "run_id long, snapshot_date string, year int, url string")
    rows = http.fetch_responses(manifest, transport=fake_transport, timeout=1.0, partitions=1,
                                retries=2, backoff=0.2).orderBy("attempt").collect()
    assert [r.attempt for r in rows] == [1, 2, 3]
    gaps = [(b.fetched_at - a.fetched_at).total_seconds() for a, b in zip(rows, rows[1:])]
    assert gaps[0] >= 0.2 and gaps[1] >= 0.4


def test_only_a_single_json_object_counts_as_served(spark):
    # Made-up response bodies.
    bodies = {
        '{"data":[{"Geo ID":"a"}]}': ("ok", 1), ' {"data":[{"Geo ID":"a"}]}\n': ("ok", 1),
        '{"data":[{"Geo ID":"a"}]} x': ("malformed", 0), '{"data":[]},{"data":[]}': ("malformed", 0),
        '[{"data":[{"Geo ID":"a"}]}]': ("malformed", 0), '{"data":{}}': ("malformed", 0), "": ("malformed", 0),
        "null": ("malformed", 0), '{"data":[]}': ("empty", 0),
    }
    landed = spark.createDataFrame([(i, 200, body) for i, body in enumerate(bodies)],
                                   "response_id long, http_status int, body string")
    got = {r.body: (r.status_class, len(r.data or [])) for r in rec.parse_envelopes(landed).collect()}
    assert got == bodies


def test_answers_are_handed_on_before_all_requests_are_sent():
    sent = []

    def large_answers(url, headers, timeout):
        sent.append(url)
        return 200, "x" * 1_000_000

    manifest = pd.DataFrame({"run_id": 1, "snapshot_date": "2026-01-02", "year": 2020, "url": [f"u{i}" for i in range(500)]})
    frames = http._fetch_partitions(large_answers, {}, 1.0, 0, 0.0, threads=2)(iter([manifest]))
    first = next(frames)
    assert len(first) < 10 and len(sent) < 100
    assert [*first.request_url, *(url for f in frames for url in f.request_url)] == list(manifest.url)


def test_ordered_requests_reach_the_tasks_in_ranges(spark):
    manifest = spark.range(200).selectExpr("id AS run_id", "'2026-01-02' AS snapshot_date", "2010 AS year", "'2010' AS url")
    fetched = http.fetch_responses(manifest, transport=fake_transport, partitions=4, order_by=F.col("run_id"))
    tasks = fetched.groupBy(F.spark_partition_id()).agg(F.collect_list("run_id").alias("ids")).collect()
    assert len(tasks) > 1 and sum(len(t.ids) for t in tasks) == 200
    assert all(t.ids == list(range(t.ids[0], t.ids[0] + len(t.ids))) for t in tasks)
