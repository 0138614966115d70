"""Physical plans: pruning, pushdown, no Python on the row path, bounded windows."""

from vintage.jobs import layers, raw
from vintage.jobs.inputs import landed_table
from vintage.operators import metrics
from vintage.operators import records as rec
from vintage.plans import silver
from vintage.sources import tables as tb
from vintage.spec import POPULATION as P


def plan(df) -> str:
    """The formatted physical plan, subqueries included."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_scan_reads_only_needed_columns(spark, sf0001):
    text = plan(raw.snapshot_counts(spark, sf0001))
    assert "ReadSchema: struct<geo_id:string,extracted_at:string>" in text


def test_current_prunes_partitions_of_stored_history(spark, sf0001):
    name = f"{tb.job_database(spark, 't')}.history"
    tb.overwrite_table(layers.silver_history(spark, sf0001), name, partition_by=(P.snapshot,))
    current = silver.silver_current(tb.read_table(spark, name), P)
    text = plan(current)
    assert "PartitionFilters: [isnotnull(extracted_at" in text and "Subquery" in text


def test_gold_and_silver_stay_in_the_jvm(spark, sf0001):
    for df in (layers.silver_history(spark, sf0001), layers.positive_growth(spark, sf0001),
               layers.rank_in_period(spark, sf0001), rec.fetch_audit(landed_table(spark, sf0001))):
        text = plan(df)
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text and "MapInPandas" not in text


def test_dedupe_aggregates_map_side(spark, sf0001):
    text = plan(raw.dedupe_by_key(spark, sf0001))
    assert "partial_max" in text


def operators(df) -> list[str]:
    """The names of the plan's operators from the result down to the scan, subqueries left out."""
    tree = plan(df).split("\n\n")[0].splitlines()
    return [line.split("(")[0].strip(" :+-*") for line in tree if "(" in line]


def test_scan_tasks_of_a_dedupe_hold_no_sorted_rows(spark, sf0001):
    history, _ = silver.profiled_history(raw.raw_table(spark, sf0001), P)
    for df in (raw.dedupe_by_key(spark, sf0001), raw.dedupe_by_key_ordered(spark, sf0001), history,
               layers.silver_history(spark, sf0001), layers.silver_history_normalized(spark, sf0001),
               layers.period_totals_by_snapshot(spark, sf0001)):
        names = operators(df)
        before_shuffle = names[len(names) - names[::-1].index("Exchange"):]
        assert before_shuffle and not {"Sort", "SortAggregate"} & set(before_shuffle)


def test_reports_over_snapshots_shuffle_the_history_once(spark, sf0001):
    for df in (layers.latest_per_key(spark, sf0001), layers.revision_summary(spark, sf0001)):
        assert operators(df).count("Exchange") == 2  # one for the history itself


def test_rank_never_sorts_a_whole_period_in_one_window(spark, sf0001):
    text = plan(layers.rank_in_period(spark, sf0001))
    windows = [block for block in text.split("\n\n") if block.lstrip().startswith("(") and " Window" in block.splitlines()[0]]
    assert windows
    for block in windows:
        if "_above_value" in block:
            assert "_bucket" in block.split("Arguments:")[1]


def test_gold_metrics_shuffle_stored_current_once(spark, sf0001):
    name = f"{tb.job_database(spark, 't')}.current"
    tb.overwrite_table(layers.silver_current(spark, sf0001), name)
    current = tb.read_table(spark, name)
    totals = metrics.period_totals(current, P)
    assert plan(totals).split("\n\n")[0].count("Exchange (") == 1


def test_growth_windows_only_see_collapsed_rows(spark, sf0001):
    name = f"{tb.job_database(spark, 't')}.current"
    tb.overwrite_table(layers.silver_current(spark, sf0001), name)
    current = tb.read_table(spark, name)
    growth = metrics.positive_growth(metrics.growth_rate(metrics.previous_observation(current, P), P), P)
    tree = plan(growth).split("\n\n")[0].splitlines()
    windows = [i for i, line in enumerate(tree) if "Window (" in line]
    assert len(windows) == 2
    for i in windows:
        # Window <- Sort <- Exchange <- HashAggregate: rows are aggregated
        # (identical rows collapsed, or one summary per period) first.
        assert "HashAggregate (" in tree[i + 3], tree
