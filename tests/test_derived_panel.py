"""The operators on a second schema: a panel derived from orders and customers.

Entity is a customer, period the order year, measure the yearly order value
in thousands.  Three snapshots with revised values, blanks, padding,
fractions, repeated rows and entities missing from the last snapshot are
derived from the order tables (made up for the test, by a fixed rule).
"""

import os

import pytest
from pyspark.sql import functions as F

from vintage.operators import clean, metrics, quality
from vintage.plans import silver
from tests.panel import PANEL_SPEC as S


def derived_bronze(spark, data_dir):
    orders = spark.read.parquet(os.path.join(data_dir, "orders.parquet"))
    customer = spark.read.parquet(os.path.join(data_dir, "customer.parquet"))
    base = (orders.join(customer, orders.o_custkey == customer.c_custkey)
            .groupBy(F.col("o_custkey").alias("k"), F.col("c_name").alias("nm"),
                     F.year("o_orderdate").cast("bigint").alias("y"))
            .agg(F.sum(F.floor(F.col("o_totalprice") / 1000).cast("bigint")).alias("m")))
    snaps = F.array(*[F.struct(F.lit(i).alias("s"), F.lit(d).alias("d"))
                      for i, d in enumerate(["2024-01-01", "2024-02-01", "2024-03-01"])])
    spread = (base.select("*", F.explode(snaps).alias("snap"))
              .select("*", F.explode(F.array(F.lit(0), F.lit(1), F.lit(2))).alias("c"))
              .select("k", "nm", "y", "m", "c", F.col("snap.s").alias("s"), F.col("snap.d").alias("d"))
              .withColumn("h", F.col("k") * 31 + F.col("y") * 7 + F.col("s") * 3))
    h, k = F.col("h"), F.col("k")
    entity = (F.when(h % 97 == 0, F.lit(None)).when(h % 97 == 1, F.lit("  "))
              .when(h % 5 == 0, F.concat(F.lit(" e"), k.cast("string"), F.lit(" ")))
              .otherwise(F.concat(F.lit("E"), k.cast("string"))))
    name = (F.when(h % 79 == 0, F.lit(None))
            .when(h % 3 == 0, F.concat(F.lit(" "), F.col("nm"), F.lit("  "))).otherwise(F.col("nm")))
    measure = F.when(h % 83 == 0, F.lit(None)).otherwise(
        (F.col("m") + F.col("s") * (k % 3)).cast("double") + (h % 4).cast("double") / 4)
    keep = ((F.col("c") == 0) | ((F.col("c") == 1) & (h % 11 == 0)) | ((F.col("c") == 2) & (h % 33 == 0))) & \
        ~((F.col("s") == 2) & (k % 50 == 0))
    return spread.where(keep).select(
        entity.alias("entity_id"), name.alias("entity_name"),
        F.when(h % 89 == 0, F.lit(None)).otherwise(F.col("y")).alias("period"),
        measure.alias("measure"), F.col("d").alias("snapshot_date"))


EXPECTED = {
    "sf0.001": dict(rows=2678, blank=118, dup=230, kept=2560, history=2277, current=751,
                    total_1995=58842, growth=280),
    "sf0.01": dict(rows=26395, blank=1153, dup=2150, kept=25242, history=22495, current=7383,
                   total_1995=523757, growth=2901),
}


@pytest.fixture(scope="module", params=sorted(EXPECTED))
def case(request, spark, data_root):
    bronze = derived_bronze(spark, os.path.join(data_root, request.param)).cache()
    yield bronze, EXPECTED[request.param]
    bronze.unpersist()


def one(df):
    return df.collect()[0][0]


def test_quality_counts(case):
    bronze, want = case
    assert one(quality.count_rows(bronze)) == want["rows"]
    assert one(quality.count_blank_rows(bronze, S.required)) == want["blank"]
    assert one(quality.count_duplicate_keys(bronze, S.key)) == want["dup"]
    assert clean.drop_blank_rows(bronze, S.required).count() == want["kept"]


def test_layers_and_gold(case):
    bronze, want = case
    history = silver.silver_history(bronze, S)
    current = silver.silver_current(history, S)
    assert history.count() == want["history"]
    assert current.count() == want["current"]
    totals = {r.period: r.total_population for r in metrics.period_totals(current, S).collect()}
    assert sorted(totals) == list(range(1995, 2002)) and totals[1995] == want["total_1995"]
    assert metrics.rank_in_period(current, S).count() == want["current"]
    growth = metrics.positive_growth(metrics.growth_rate(metrics.previous_observation(current, S), S), S)
    assert growth.count() == want["growth"]
