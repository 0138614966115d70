"""Results written as files: the gold results beside the folded history."""

from collections import Counter

from vintage.plans import gold, publish, silver
from vintage.spec import POPULATION as P, RAW_SCHEMA
from tests.test_plans import plan

MARTS = ("totals", "ranks", "growth")


def rows(df):
    return Counter(map(tuple, df.collect()))


def exported(raw, folder):
    publish.export_warehouse(raw, folder, P)
    return {name: rows(raw.sparkSession.read.parquet(f"{folder}/{name}")) for name in MARTS}


def test_gold_results_are_those_of_the_newest_usable_snapshot(spark, scratch_dir):
    # Made-up raw rows: a repeated one, two spellings of a code, missing names and keys, and a last date without usable rows.
    held = [("A", "a", 2010, 5.0, "x", "2024-01-01"), ("A", "a", 2010, 6.0, "x", "2024-02-01"), ("A", "a", 2010, 6.0, "x", "2024-02-01"),
            ("a ", None, 2010, 7.0, None, "2024-02-01"), ("A", None, 2011, 9.0, None, "2024-02-01"), ("B", "b", 2011, 9.9, None, "2024-02-01"),
            (None, "n", 2011, 1.0, None, "2024-02-01"), ("C", "c", None, 1.0, None, "2024-03-01"), (" ", "d", 2011, 1.0, None, "2024-03-01")]
    raw = spark.createDataFrame(held, RAW_SCHEMA)
    current = silver.silver_history(raw.where("extracted_at = '2024-02-01'"), P)
    want = {name: rows(mart) for name, mart in gold.gold_tables(current, P).items()}
    got = exported(raw, f"{scratch_dir}/some")
    assert got == want and got["totals"] == Counter({(2010, 13): 1, (2011, 18): 1})
    assert not any(exported(raw.limit(0), f"{scratch_dir}/none").values())


def test_gold_results_share_one_cleaned_snapshot(spark, sf0001, scratch_dir, monkeypatch):
    given = []
    monkeypatch.setattr(publish, "gold_tables", lambda current, spec: given.append(current) or gold.gold_tables(current, spec))
    raw = spark.read.schema(RAW_SCHEMA).parquet(f"{sf0001}/population_raw.parquet")
    publish.export_warehouse(raw, f"{scratch_dir}/warehouse", P)
    text = plan(given[0])
    assert "Scan parquet" not in text and "Exchange" not in text
