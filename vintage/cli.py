"""Command-line entry points for scheduled runs (``python -m vintage <command>``).

Each command runs one layer (or all of them) against named catalog tables
and folders; the Spark session comes from the environment (spark-submit or
a local default), so cluster settings stay outside the code.

    land     fetch the requests of extraction runs that still lack a usable
             response and land the responses
    bronze   append a landing's records to the raw table, with the fetch audit
    silver   profile the raw table, rebuild history, publish current
    gold     replace the totals, ranks and growth tables from current
    refresh  bronze, silver and gold in one application
    stream   ingest a landing folder continuously (or until caught up)
    follow   carry a landing folder through all layers continuously (or until caught up)
    withdraw remove one snapshot date from every layer
    export   write a table as a folder of CSV files
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from vintage.plans import bronze, gold, refresh, silver
from vintage.plans import runs as run_plans
from vintage.plans.refresh import layer_tables
from vintage.sources import tables as tb
from vintage.sources.landing import LANDED_SCHEMA, RUNS_SCHEMA
from vintage.spec import POPULATION
from vintage.streaming.ingest import StreamPaths, start_bronze_stream
from vintage.streaming.layers import start_layer_stream

def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="vintage", description=__doc__.split("\n\n")[0])
    sub = p.add_subparsers(dest="command", required=True)

    land = sub.add_parser("land", help="fetch the requests of extraction runs and land the responses")
    land.add_argument("--runs", required=True, help="Parquet path of the extraction runs")
    land.add_argument("--landing", required=True, help="landing folder to append to")
    land.add_argument("--timeout", type=float, default=30.0)
    land.add_argument("--partitions", type=int, default=None, help="requests in flight at once")
    land.add_argument("--user-agent", default=None)

    helps = {"bronze": "append a landing's records to the raw table, with the fetch audit",
             "refresh": "bronze, silver and gold in one application"}
    for name in ("bronze", "refresh"):
        cmd = sub.add_parser(name, help=helps[name])
        cmd.add_argument("--landing", required=True, help="landing folder (Parquet)")
        cmd.add_argument("--database", required=True, help="database holding the layer tables")
        cmd.add_argument("--run-date", default=None, help="stamp every record with this ISO date")
        cmd.add_argument("--reingest", action="store_true",
                         help="ingest every landed response, also those an earlier run ingested")
        if name == "refresh":
            cmd.add_argument("--incremental", action="store_true",
                             help="rebuild only the snapshot dates of the landing")
            cmd.add_argument("--lenient-casts", action="store_true",
                             help="turn values that do not convert to the silver types into NULL")

    for name in ("silver", "gold"):
        cmd = sub.add_parser(name, help=f"rebuild the {name} tables")
        cmd.add_argument("--database", required=True)
        if name == "silver":
            cmd.add_argument("--lenient-casts", action="store_true",
                             help="turn values that do not convert to the silver types into NULL")
            cmd.add_argument("--quarantine", action="store_true",
                             help="set rows that silver cannot hold aside in the quarantine table")

    follow = sub.add_parser("follow", help="carry a landing folder through all layers continuously")
    follow.add_argument("--landing", required=True)
    follow.add_argument("--database", required=True)
    follow.add_argument("--checkpoint", required=True, help="shared folder for the stream's progress")
    follow.add_argument("--available-now", action="store_true", help="stop once caught up")

    withdraw = sub.add_parser("withdraw", help="remove one snapshot date from every layer")
    withdraw.add_argument("--database", required=True)
    withdraw.add_argument("--date", default=None, help="ISO date; by default the newest")

    stream = sub.add_parser("stream", help="continuous bronze ingest")
    stream.add_argument("--landing", required=True)
    stream.add_argument("--raw", required=True, help="output folder of raw rows")
    stream.add_argument("--audit", required=True, help="output folder of audit rows")
    stream.add_argument("--checkpoint", required=True, help="shared folder for the stream's progress")
    stream.add_argument("--available-now", action="store_true", help="stop once caught up")

    export = sub.add_parser("export", help="write a table as CSV part files")
    export.add_argument("--table", required=True)
    export.add_argument("--path", required=True)
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"vintage-{args.command}").getOrCreate()
    if args.command == "land":
        runs = spark.read.schema(RUNS_SCHEMA).parquet(args.runs)
        headers = {"User-Agent": args.user_agent} if args.user_agent else None
        run_plans.fetch_and_land(spark, runs, args.landing, timeout=args.timeout, headers=headers,
                                 partitions=args.partitions)
    elif args.command in ("bronze", "refresh"):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{args.database.replace('`', '``')}`")
        landed = spark.read.schema(LANDED_SCHEMA).parquet(args.landing)
        names = layer_tables(args.database)
        if args.command == "bronze":
            bronze.bronze_ingest(landed, names["raw"], names["audit"], args.run_date,
                                 skip_ingested=not args.reingest)
        else:
            refresh.refresh_all(spark, landed, names, POPULATION, args.run_date, args.incremental,
                                skip_ingested=not args.reingest,
                                on_error="null" if args.lenient_casts else "raise")
    elif args.command == "silver":
        n = layer_tables(args.database)
        if args.quarantine:
            silver.quarantine_refresh(spark, n["raw"], n["quarantine"], n["history"], n["current"], POPULATION)
            return
        silver.silver_refresh(spark, n["raw"], n["history"], n["current"], n["report"], POPULATION,
                              on_error="null" if args.lenient_casts else "raise")
    elif args.command == "gold":
        n = layer_tables(args.database)
        gold.publish_gold(tb.read_table(spark, n["current"]), POPULATION, n)
    elif args.command == "follow":
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{args.database.replace('`', '``')}`")
        start_layer_stream(spark, args.landing, args.checkpoint, layer_tables(args.database), POPULATION,
                           available_now=args.available_now).awaitTermination()
    elif args.command == "withdraw":
        refresh.withdraw_snapshot(spark, layer_tables(args.database), POPULATION, args.date)
    elif args.command == "stream":
        paths = StreamPaths(args.landing, args.raw, args.audit, args.checkpoint)
        for query in start_bronze_stream(spark, paths, available_now=args.available_now):
            query.awaitTermination()
    elif args.command == "export":
        tb.export_csv(tb.read_table(spark, args.table), args.path)
