"""Edge cases of cleaning, casting, blanks, snapshots and growth."""

from collections import Counter


import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vintage.functions.growth import percent_change
from vintage.jobs import layers
from vintage.operators import clean, metrics, quality, snapshots
from vintage.plans import silver
from vintage.spec import POPULATION as P
from tests.panel import PANEL_SCHEMA, PANEL_SPEC as S


def test_tab_and_no_break_space_are_not_blank(spark):
    df = spark.createDataFrame([("\t", 2010, 1.0, "d"), (" ", 2010, 1.0, "d"), (" ", 2010, 1.0, "d"),
                                ("", 2010, 1.0, "d"), ("x", 2010, float("nan"), "d")],
                               "entity_id string, period bigint, measure double, snapshot_date string")
    assert quality.count_blank_rows(df, S.required).collect()[0][0] == 2
    assert clean.drop_blank_rows(df, S.required).count() == 3


def test_empty_column_list_is_rejected(spark):
    df = spark.createDataFrame([("a",)], "x string")
    with pytest.raises(ValueError):
        clean.drop_blank_rows(df, [])


def test_trim_keeps_other_white_space_and_is_idempotent(spark):
    df = spark.createDataFrame([(" a b \t",), (" x ",), ("   ",), (None,)], "v string")
    once = clean.trim_columns(df, ["v"])
    assert [r.v for r in once.collect()] == ["a b \t", " x", "", None]
    assert clean.trim_columns(once, ["v"]).collect() == once.collect()


def test_uppercase_uses_full_mapping(spark):
    df = spark.createDataFrame([("straße ñ é\t",), (None,)], "v string")
    assert [r.v for r in clean.uppercase_columns(df, ["v"]).collect()] == ["STRASSE Ñ É\t", None]


def test_ordered_dedupe_keeps_largest_measure(spark):
    df = spark.createDataFrame([("k", 2010, 1.0, "d"), ("k", 2010, 2.0, "d"), ("k", 2010, None, "d"),
                                ("n", 2010, None, "d")],
                               "entity_id string, period bigint, measure double, snapshot_date string")
    got = {r.entity_id: r.measure for r in clean.dedupe_by_key(df, S.key, order_by=["measure"]).collect()}
    assert got == {"k": 2.0, "n": None}


def test_dedupe_keeps_whole_rows_and_null_keys_group(spark):
    df = spark.createDataFrame([(None, 1, "a", "x"), (None, 1, "b", "y"), ("k", 1, "c", None)],
                               "k string, p int, v string, w string")
    rows = {r.k: (r.v, r.w) for r in clean.dedupe_by_key(df, ["k", "p"]).collect()}
    assert len(rows) == 2
    assert rows[None] in {("a", "x"), ("b", "y")}
    assert rows["k"] == ("c", None)


def test_normalize_first_collapses_spelling_variants(spark):
    rows = [(" a1 ", "Alder", 2010, 5.0, "2024-01-01"), ("A1", "Alder", 2010, 5.0, "2024-01-01")]
    df = spark.createDataFrame(rows, PANEL_SCHEMA)
    assert silver.silver_history(df, S).count() == 2
    assert silver.silver_history(df, S, normalize_first=True).count() == 1


@pytest.mark.parametrize("bad", ["abc", "12.0x", "NaN", "3000000000"])
def test_strict_cast_fails_and_lenient_gives_null(spark, bad):
    df = spark.createDataFrame([("1", "keep", bad)], "a string, extra string, m string")
    schema = T.StructType([T.StructField("m", T.IntegerType()), T.StructField("a", T.IntegerType())])
    lenient = clean.cast_to_schema(df, schema, on_error="null")
    assert lenient.columns == ["a", "extra", "m"]
    row = lenient.collect()[0]
    assert (row.a, row.extra, row.m) == (1, "keep", None)
    with pytest.raises(PySparkException):
        clean.cast_to_schema(df, schema).collect()


def test_cast_truncates_toward_zero_and_keeps_undeclared_column(spark):
    raw = spark.createDataFrame([("x", "n", 2010, 48213.75, "s", "2024-01-02"),
                                 ("y", "n", 2011, -0.5, None, "2024-01-02"),
                                 ("z", "n", None, -1.0, "s", None)],
                                "geo_id string, geo_name string, year bigint, population double, "
                                "slug string, extracted_at string")
    out = clean.cast_to_schema(raw, P.silver_schema)
    assert out.columns == ["geo_id", "geo_name", "year", "population", "slug", "extracted_at"]
    assert [r.population for r in out.collect()] == [48213, 0, -1]
    assert dict(out.dtypes)["extracted_at"] == "date"


def test_missing_declared_column_fails(spark):
    df = spark.createDataFrame([("1",)], "a string")
    with pytest.raises(ValueError):
        clean.cast_to_schema(df, T.StructType([T.StructField("b", T.IntegerType())]))


def test_empty_input_gives_zero_counts_and_empty_layers(spark):
    empty = spark.createDataFrame([], PANEL_SCHEMA)
    assert quality.count_rows(empty).collect()[0][0] == 0
    assert quality.count_blank_rows(empty, S.required).collect()[0][0] == 0
    assert quality.count_duplicate_keys(empty, S.key).collect()[0][0] == 0
    assert [tuple(r) for r in quality.quality_report(empty, S.required, S.key).collect()] == [
        ("before", 0, 0, 0), ("after", 0, 0, 0)]
    assert snapshots.max_snapshot(empty, "snapshot_date").collect()[0][0] is None
    history = silver.silver_history(empty, S)
    assert history.count() == 0 and silver.silver_current(history, S).count() == 0
    assert metrics.period_totals(silver.silver_current(history, S), S).count() == 0


def test_latest_snapshot_is_one_date_for_the_table(spark):
    rows = [("a", "A", 2010, 1.0, "2024-01-01"), ("a", "A", 2011, 1.0, "2024-01-01"),
            ("a", "A", 2010, 2.0, "2024-02-01"), ("b", "B", 2010, 3.0, None)]
    history = silver.silver_history(spark.createDataFrame(rows, PANEL_SCHEMA), S)
    current = silver.silver_current(history, S)
    assert [(r.entity_id, r.period) for r in current.collect()] == [("A", 2010)]


def test_growth_rate_zero_base_and_no_overflow(spark):
    df = spark.createDataFrame([(0, 5), (1_000_000, 31_000_000), (None, 7), (100, 121)], "prev int, cur int")
    got = [r.rate for r in df.select(percent_change("cur", "prev").alias("rate")).collect()]
    assert got == [0.0, 3000.0, 0.0, 21.0]


def test_previous_observation_spans_gaps(spark):
    rows = [("A", "a", 2010, 100, None, "2024-01-01"), ("A", "a", 2013, 121, None, "2024-01-01")]
    df = spark.createDataFrame(rows, "geo_id string, geo_name string, year int, population int, "
                                     "slug string, extracted_at string")
    prev = metrics.previous_observation(df, P).orderBy("year").collect()
    assert [(r.prev_year, r.prev_population) for r in prev] == [(None, None), (2010, 100)]
    rates = metrics.positive_growth(metrics.growth_rate(metrics.previous_observation(df, P), P), P).collect()
    assert [(r.year, r.evolution_rate) for r in rates] == [(2013, 21.0)]


def test_rank_handles_ties_nulls_and_buckets(spark):
    values = [5, 5, 3, None, 70000, 70000, 131072, -1]
    df = spark.createDataFrame([(i, 2010, v) for i, v in enumerate(values)], "e int, period int, measure int")
    spec = S.__class__(**{**S.__dict__, "entity": "e"})
    got = {r.e: r.top_rank for r in metrics.rank_in_period(df, spec, bucket_width=4).collect()}
    want = {i: 1 + sum(1 for w in values if w is not None and (v is None or w > v)) for i, v in enumerate(values)}
    assert got == want


def test_snapshot_revisions_need_two_dates(spark):
    rows = [("a", "A", 2010, 1.0, "2024-01-01")]
    history = silver.silver_history(spark.createDataFrame(rows, PANEL_SCHEMA), S)
    assert snapshots.snapshot_revisions(history, S).count() == 0
    assert snapshots.dropped_from_latest(history, S).count() == 0


def test_latest_per_key_keeps_pairs_missing_from_newest(spark):
    rows = [("a", "A", 2010, 1.0, "2024-01-01"), ("a", "A", 2011, 4.0, "2024-01-01"),
            ("a", "A", 2010, 2.0, "2024-02-01")]
    history = silver.silver_history(spark.createDataFrame(rows, PANEL_SCHEMA), S)
    got = {(r.entity_id, r.period): (r.measure, str(r.latest_snapshot_date), r.n_snapshots)
           for r in snapshots.latest_per_key(history, S).collect()}
    assert got == {("A", 2010): (2, "2024-02-01", 2), ("A", 2011): (4, "2024-01-01", 1)}


def test_snapshot_coverage_counts_new_and_dropped_pairs(spark):
    rows = [("a", "A", 2010, 1.0, "2024-01-01"), ("a", "A", 2011, 1.0, "2024-01-01"),
            ("b", "B", 2010, 1.0, "2024-01-01"),
            ("a", "A", 2010, 2.0, "2024-02-01"), ("c", "C", 2012, 2.0, "2024-02-01")]
    history = silver.silver_history(spark.createDataFrame(rows, PANEL_SCHEMA), S)
    got = {str(r.snapshot_date): (r.n_entities, r.n_pairs, r.n_new_pairs, r.n_dropped_pairs)
           for r in snapshots.snapshot_coverage(history, S).collect()}
    assert got == {"2024-01-01": (2, 3, 3, 0), "2024-02-01": (2, 2, 1, 2)}


def test_preview_returns_min_100_n_distinct_current_rows(spark, sf0001):
    cols = ["geo_id", "geo_name", "year", "population", "extracted_at"]
    current = Counter(map(tuple, layers.silver_current(spark, sf0001).select(*cols).collect()))
    shown = Counter(map(tuple, layers.preview(spark, sf0001).collect()))
    assert sum(shown.values()) == min(100, sum(current.values()))
    assert not shown - current
    small = spark.createDataFrame([(i,) for i in range(7)], "x int")
    assert [r.x for r in snapshots.preview(small, ["x"], n=100, order_by=["x"]).collect()] == list(range(7))
    assert [r.x for r in snapshots.preview(small, ["x"], n=3, order_by=[F.col("x").desc()]).collect()] == [6, 5, 4]
