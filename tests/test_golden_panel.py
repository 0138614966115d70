"""Hand-checkable results over the 16-row panel."""

from vintage.operators import clean, metrics, quality, snapshots
from vintage.plans import gold, silver
from tests.panel import PANEL_SPEC as S, panel


def one(df):
    return df.collect()[0][0]


def test_quality_counts(spark):
    df = panel(spark)
    assert one(quality.count_rows(df)) == 16
    assert one(quality.count_blank_rows(df, S.required)) == 5
    assert one(quality.count_duplicate_keys(df, S.key)) == 2


def test_quality_report_before_and_after(spark):
    rows = {r.stage: r for r in quality.quality_report(panel(spark), S.required, S.key).collect()}
    assert (rows["before"].n_rows, rows["before"].n_blank_rows, rows["before"].n_duplicate_keys) == (16, 5, 2)
    assert (rows["after"].n_rows, rows["after"].n_blank_rows, rows["after"].n_duplicate_keys) == (9, 0, 0)


def test_layers_row_counts(spark):
    df = panel(spark)
    assert clean.drop_blank_rows(df, S.required).count() == 11
    history = silver.silver_history(df, S)
    assert history.count() == 9
    assert silver.silver_current(history, S).count() == 7


def test_snapshot_counts(spark):
    got = {r.snapshot_date: r.total_rows for r in snapshots.snapshot_counts(panel(spark), S).collect()}
    assert got == {"2024-02-01": 12, "2024-01-01": 2}


def test_gold_results(spark):
    current = silver.silver_current(silver.silver_history(panel(spark), S), S)
    totals = {r.period: r.total_population for r in metrics.period_totals(current, S).collect()}
    assert totals == {2010: 250, 2011: 210, 2012: 80, 2013: 121}
    ranks = sorted((r.period, r.entity_id, r.top_rank) for r in metrics.rank_in_period(current, S).collect())
    assert ranks == [(2010, "A1", 1), (2010, "B2", 1), (2010, "C3", 3), (2011, "A1", 1), (2011, "B2", 2),
                     (2012, "B2", 1), (2013, "A1", 1)]
    growth = sorted(tuple(r) for r in gold.gold_tables(current, S)["growth"]
                    .select("entity_id", "period", "evolution_rate").collect())
    assert growth == [("A1", 2011, 10.0), ("A1", 2013, 10.0)]


def test_profiled_history_equals_history_and_report(spark):
    df = panel(spark)
    history, observation = silver.profiled_history(df, S)
    got = sorted(map(tuple, history.collect()), key=repr)
    assert got == sorted(map(tuple, silver.silver_history(df, S).collect()), key=repr)
    report = sorted(map(tuple, silver.report_rows(spark, observation.get).collect()))
    assert report == sorted(map(tuple, quality.quality_report(df, S.required, S.key).collect()))
