"""Laws that hold for any panel: checked on generated rows against brute force."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vintage.operators import clean, metrics, quality
from vintage.plans import silver
from vintage.spec import POPULATION as P
from tests.panel import PANEL_SCHEMA, PANEL_SPEC as S

ids = st.sampled_from(["a1", " a1 ", "A1", "b2", "  ", "", None, "\t", "c "])
rows = st.lists(
    st.tuples(ids, st.sampled_from(["Alder", None, " x "]), st.sampled_from([2010, 2011, 2013, None]),
              st.sampled_from([0.0, 1.5, 5.0, 100.0, -1.0, None]),
              st.sampled_from(["2024-01-01", "2024-02-01"])),
    max_size=30,
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _blank(v):
    return v is None or (isinstance(v, str) and v.strip(" ") == "")


@SETTINGS
@given(rows)
def test_blank_count_plus_kept_rows_is_all_rows(spark, data):
    df = spark.createDataFrame(data, PANEL_SCHEMA)
    blanks = quality.count_blank_rows(df, S.required).collect()[0][0]
    kept = clean.drop_blank_rows(df, S.required).count()
    assert blanks == sum(1 for r in data if any(_blank(v) for v in (r[0], r[2], r[3])))
    assert blanks + kept == len(data)


@SETTINGS
@given(rows)
def test_dedupe_leaves_one_row_per_key(spark, data):
    df = spark.createDataFrame(data, PANEL_SCHEMA)
    out = clean.dedupe_by_key(df, S.key).collect()
    keys = Counter((r.entity_id, r.period, r.snapshot_date) for r in out)
    assert set(keys) == {(r[0], r[2], r[4]) for r in data} and max(keys.values(), default=1) == 1
    assert set(map(tuple, out)) <= set(data)
    dup = quality.count_duplicate_keys(df, S.key).collect()[0][0]
    assert dup == sum(1 for n in Counter((r[0], r[2], r[4]) for r in data).values() if n > 1)


@SETTINGS
@given(rows)
def test_totals_add_up_and_ranks_match_brute_force(spark, data):
    current = silver.silver_current(silver.silver_history(spark.createDataFrame(data, PANEL_SCHEMA), S), S)
    cur = current.collect()
    totals = metrics.period_totals(current, S).collect()
    assert sum(r.total_population for r in totals) == sum(r.measure for r in cur)
    ranked = Counter((r.period, r.measure, r.top_rank) for r in metrics.rank_in_period(current, S, bucket_width=2).collect())
    brute = Counter((r.period, r.measure, 1 + sum(1 for o in cur if o.period == r.period and o.measure > r.measure))
                    for r in cur)
    assert ranked == brute


@SETTINGS
@given(rows)
def test_repartitioning_and_repeating_a_day_change_nothing(spark, data):
    df = spark.createDataFrame(data, PANEL_SCHEMA)
    base = Counter(map(tuple, silver.silver_history(df, S).collect()))
    assert Counter(map(tuple, silver.silver_history(df.repartition(5), S).collect())) == base
    assert Counter(map(tuple, silver.silver_history(df.unionByName(df), S).collect())) == base


current_rows = st.lists(
    st.tuples(st.sampled_from(["A", "B"]), st.sampled_from(["n", None, "m"]),
              st.sampled_from([2010, 2011, 2013]), st.sampled_from([0, 5, 7])),
    max_size=25,
).map(lambda rs: rs + rs[:3] * 3)


@SETTINGS
@given(current_rows)
def test_previous_observation_matches_brute_force_with_repeated_rows(spark, data):
    df = spark.createDataFrame(data, "geo_id string, geo_name string, year int, population int")
    got = Counter(map(tuple, metrics.previous_observation(df, P).collect()))
    want = Counter()
    for geo in {r[0] for r in data}:
        ordered = sorted((r for r in data if r[0] == geo),
                         key=lambda r: (r[2], r[3], r[1] is not None, r[1] or ""))
        prev = (None, None)
        for r in ordered:
            want[(r[0], r[1], r[2], r[3], prev[0], prev[1])] += 1
            prev = (r[2], r[3])
    assert got == want
