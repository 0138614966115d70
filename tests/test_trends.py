"""Value periods, nowcasts, field kinds and quarantine on hand-checked rows."""

import pytest

from vintage.operators import records as rec
from vintage.operators import trends
from vintage.operators.quality import unusable_reason
from vintage.sources.landing import DECLARED_KINDS, LANDED_SCHEMA
from vintage.spec import POPULATION as P, RAW_SCHEMA


def _raw(spark, rows):
    return spark.createDataFrame([(g, None, y, float(v), None, d) for g, y, v, d in rows], RAW_SCHEMA)


def test_periods_break_at_changes_and_gaps_and_unfold_to_the_values(spark):
    days = [f"2024-0{i}-01" for i in range(1, 7)]
    held = {"A": [5, 5, None, 5, 6, 5], "B": [1, 1, 1, 1, 1, 1]}
    raw = _raw(spark, [(g, 2010, v, d) for g, vs in held.items() for v, d in zip(vs, days) if v] + [("a ", 2010, 4, days[0])])
    periods = trends.value_periods(trends.snapshot_values(raw, P), P).collect()
    runs = sorted((r.geo_id, str(r.valid_from)[5:7], str(r.valid_to)[5:7], r.population, r.n_snapshots, r.is_current) for r in periods)
    assert runs == [("A", "01", "02", 5, 2, False), ("A", "04", "04", 5, 1, False), ("A", "05", "05", 6, 1, False),
                    ("A", "06", "06", 5, 1, True), ("B", "01", "06", 1, 6, True)]


def test_lines_through_two_equal_and_missing_points(spark):
    rows = [("two", 2010, 10, "2024-01-01"), ("two", 2012, 30, "2024-01-01"), ("one", 2010, 3, "2024-01-01"),
            ("gap", 2010, 7, "2024-01-01"), ("gap", 2011, -1, "2024-01-01")]
    rows += [("flat", y, 300_000_001, "2024-01-01") for y in range(2010, 2023)]
    rows += [("two", 2024, 150, "2026-01-01"), ("flat", 2024, 300_000_001, "2026-01-01")]
    values = trends.snapshot_values(_raw(spark, rows), P)
    now = {r.geo_id: r for r in trends.nowcast(trends.value_periods(values, P), P).collect()}
    assert set(now) == {"TWO", "FLAT"} and now["FLAT"].projected_population == 300_000_001
    assert (now["TWO"].n_years, now["TWO"].last_year, now["TWO"].target_year) == (3, 2024, 2026)
    tested = {(str(r.snapshot_date), r.geo_id): r for r in trends.nowcast_backtest(values, P).collect()}
    assert set(tested) == {("2024-01-01", "TWO"), ("2024-01-01", "FLAT")}
    assert tested["2024-01-01", "TWO"].projected_population == pytest.approx(150) and tested["2024-01-01", "FLAT"].ratio == 1


def test_fields_differing_in_case_and_elements_that_are_no_objects(spark):
    # Made-up responses.
    bodies = ['{"data":[{"Slug":"a","Year":2010,"slug":1},{"Year":2010.0,"slug":2.5,"x":null}]}', '{"data":[1,2]}',
              '{"data":[{"Year":"2010","Year":7}]}', '{"data":5}']
    landed = spark.createDataFrame([(i, 1, "2026-01-01", "u", 2010, 1, None, 200, b, None) for i, b in enumerate(bodies)], LANDED_SCHEMA)
    audit = {r.response_id: (r.status_class, r.n_records) for r in rec.fetch_audit(landed).collect()}
    assert audit == {0: ("ok", 2), 1: ("ok", 2), 2: ("ok", 1), 3: ("malformed", 0)}
    served = rec.parse_envelopes(landed).where("status_class = 'ok'")
    assert rec.unnest_records(served).where("response_id = 1 AND `Geo ID` IS NULL").count() == 2
    fields = rec.record_fields(served)
    types = {r.field: r.data_type for r in rec.field_types(rec.field_kinds(fields)).collect()}
    assert types == {"Slug": "string", "slug": "double", "Year": "string", "x": "string"}
    drift = {(r.field, r.kind): (r.n_records, r.first_response_id, r.as_declared)
             for r in rec.schema_drift(fields, DECLARED_KINDS).where("field = 'Year'").collect()}
    assert drift == {("Year", "integer"): (1, 0, True), ("Year", "decimal"): (1, 0, False),
                     ("Year", "text"): (1, 2, False), ("Year", "absent"): (2, 1, True)}


def test_reasons_split_every_raw_row_once(spark):
    day = "2024-01-01"
    rows = [("A", None, 2010, 5.9, None, day), (" ", "b", 2010, 3e9, None, day), ("C", "c", 2010, 3e9, None, day),
            ("D", "d", 2**40, 1.0, None, day), ("E", "e", 2010, float("nan"), None, day), ("F", "f", 2010, 1.0, None, "soon"),
            ("G", "g", 2010, -1.0, None, day), ("H", "h", 2010, 2147483647.9, None, day), ("I", "i", 2010, None, None, day)]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    reasons = {r.geo_id: r.reason for r in raw.withColumn("reason", unusable_reason(raw, P.required, P.silver_schema)).collect()}
    assert reasons == {"A": None, " ": "blank", "C": "unconvertible", "D": "unconvertible", "E": "unconvertible",
                       "F": "unconvertible", "G": None, "H": None, "I": "blank"}
