"""Sinks: append, overwrite, partition overwrite, replace, CSV round trip."""

import os

from pyspark.sql import types as T

from vintage.sources import tables as tb


def test_append_creates_then_adds(spark):
    name = f"{tb.job_database(spark, 't')}.raw"
    df = spark.createDataFrame([("a", "2024-01-01"), ("a", "2024-01-01")], "g string, d string")
    tb.append_table(df, name, partition_by=("d",))
    tb.append_table(df, name, partition_by=("d",))
    assert tb.read_table(spark, name).count() == 4


def test_overwrite_replaces_rows_and_keeps_empty_schema(spark):
    name = f"{tb.job_database(spark, 't')}.t"
    tb.overwrite_table(spark.createDataFrame([(1,), (2,)], "x int"), name)
    tb.overwrite_table(spark.createDataFrame([(3,)], "x int"), name)
    assert [r.x for r in tb.read_table(spark, name).collect()] == [3]
    tb.overwrite_table(spark.createDataFrame([], "x int"), name)
    assert tb.read_table(spark, name).count() == 0
    assert tb.read_table(spark, name).columns == ["x"]


def test_partition_overwrite_leaves_other_dates(spark):
    name = f"{tb.job_database(spark, 't')}.h"
    tb.overwrite_table(spark.createDataFrame([(1, "a"), (2, "b")], "v int, d string"), name, partition_by=("d",))
    tb.overwrite_partitions(spark.createDataFrame([(9, "b")], "v int, d string"), name)
    tb.overwrite_partitions(spark.createDataFrame([(9, "b")], "v int, d string"), name)
    assert sorted(tuple(r) for r in tb.read_table(spark, name).collect()) == [(1, "a"), (9, "b")]


def test_replace_changes_schema_and_rows(spark):
    name = f"{tb.job_database(spark, 't')}.t"
    tb.overwrite_table(spark.createDataFrame([("x", "y")], "a string, b string"), name)
    tb.replace_table_as(spark.createDataFrame([(2010, 5)], "year int, total bigint"), name)
    table = tb.read_table(spark, name)
    assert table.dtypes == [("year", "int"), ("total", "bigint")]
    assert [tuple(r) for r in table.collect()] == [(2010, 5)]


def test_csv_round_trip_keeps_text(spark, scratch_dir):
    rows = [(" padded ", "a,b", 'say "hi"', 1), ("line\nbreak", "Åsby", None, None)]
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.StringType()),
                           T.StructField("c", T.StringType()), T.StructField("n", T.IntegerType())])
    df = spark.createDataFrame(rows, schema).repartition(2)
    path = f"{scratch_dir}/out"
    tb.export_csv(df, path)
    back = sorted((tuple(r) for r in tb.read_csv_export(spark, path, schema).collect()), key=repr)
    assert back == sorted(rows, key=repr)
    text = "".join(open(f"{path}/{f}", encoding="utf-8").read()
                   for f in os.listdir(path) if f.endswith(".csv"))
    assert '"say ""hi"""' in text and ".0" not in text
