"""The command line runs bronze, silver and gold against one database."""

import pytest
from pyspark.errors import PySparkException

from vintage import cli
from vintage.spec import RAW_SCHEMA
from vintage.sources import tables as tb


def test_layers_from_the_command_line(spark, sf0001, scratch_dir):
    landing = f"{sf0001}/api_responses.parquet"
    db = tb.job_database(spark, "cli")
    cli.main(["bronze", "--landing", landing, "--database", db])
    cli.main(["silver", "--database", db])
    cli.main(["gold", "--database", db])
    cli.main(["export", "--table", f"{db}.ranks", "--path", f"{scratch_dir}/ranks"])
    assert tb.read_table(spark, f"{db}.raw").count() > 0
    assert tb.read_table(spark, f"{db}.current").count() > 0
    assert tb.read_table(spark, f"{db}.ranks").count() == tb.read_table(spark, f"{db}.current").count()
    assert spark.read.option("header", "true").csv(f"{scratch_dir}/ranks").count() > 0


def test_bronze_command_ingests_each_response_once(spark, sf0001):
    landing = f"{sf0001}/api_responses.parquet"
    db = "vintage_cli_new_database"
    cli.main(["bronze", "--landing", landing, "--database", db])
    once = tb.read_table(spark, f"{db}.raw").count()
    cli.main(["bronze", "--landing", landing, "--database", db])
    assert tb.read_table(spark, f"{db}.raw").count() == once
    cli.main(["bronze", "--landing", landing, "--database", db, "--reingest"])
    assert tb.read_table(spark, f"{db}.raw").count() == 2 * once


def test_silver_command_lenient_casts(spark):
    db = tb.job_database(spark, "cli")
    # Made-up raw rows: one population beyond the 32-bit range.
    rows = [("A", "a", 2010, 5.0, None, "2024-01-01"), ("B", "b", 2010, 3e9, None, "2024-01-01")]
    tb.append_table(spark.createDataFrame(rows, RAW_SCHEMA), f"{db}.raw", partition_by=("extracted_at",))
    with pytest.raises(PySparkException):
        cli.main(["silver", "--database", db])
    cli.main(["silver", "--database", db, "--lenient-casts"])
    assert {r.geo_id: r.population for r in tb.read_table(spark, f"{db}.current").collect()} == {"A": 5, "B": None}


def test_follow_quarantine_and_withdraw_commands(spark, sf0001, scratch_dir):
    db = tb.job_database(spark, "cli")
    cli.main(["follow", "--landing", f"{sf0001}/api_responses*.parquet", "--database", db, "--checkpoint", f"{scratch_dir}/ck", "--available-now"])
    assert tb.read_table(spark, f"{db}.ranks").count() > 0
    cli.main(["silver", "--database", db, "--quarantine"])
    assert tb.read_table(spark, f"{db}.quarantine").where("reason = 'blank'").count() > 0
    cli.main(["withdraw", "--database", db])
    assert tb.read_table(spark, f"{db}.raw").count() == tb.read_table(spark, f"{db}.current").count() == 0
