"""Catalog tables and CSV export.

Tables are written with Spark's own writers (Parquet through the session
catalog by default).  Where a job needs a place of its own, it takes a fresh
database under the session's shared folder: ``spark.checkpoint.dir`` when
the cluster names one, else the catalog's warehouse.  Files are written and
removed by Spark's writers and catalog; the only folder deleted directly is a
scratch folder a job made itself in the same run.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"
# A task writes up to this many partitions side by side; only rows of further ones are sorted first.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
GATHERED_FILES = "8"


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach: the checkpoint folder, else the warehouse."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (path or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def job_database(spark: SparkSession, prefix: str = "vintage") -> str:
    """Create a new, empty database for one job run and return its name."""
    name = f"{prefix}_{uuid.uuid4().hex[:12]}"
    location = f"{shared_dir(spark)}/vintage-tables/{name}.db"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    return name


def job_folder(spark: SparkSession, label: str) -> str:
    """A new folder path (not yet created) under the shared folder."""
    return f"{shared_dir(spark)}/vintage-files/{label}-{uuid.uuid4().hex[:12]}"


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created itself (through the cluster file system)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def table_exists(spark: SparkSession, name: str) -> bool:
    """Whether the catalog knows table ``name``."""
    return spark.catalog.tableExists(name) or _finish_swap(spark, name)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table by name, as stored."""
    if not spark.catalog.tableExists(name):
        _finish_swap(spark, name)
    spark.catalog.refreshTable(name)  # another session, such as a stream's, may have replaced its files
    return spark.read.table(name)


def append_table(df: DataFrame, name: str, partition_by=()) -> None:
    """Add rows to a table, creating it when missing; columns match by name."""
    _few_files(df, partition_by).write.mode("append").format("parquet").partitionBy(*partition_by).saveAsTable(name)


def _few_files(df: DataFrame, partition_by) -> DataFrame:
    """Bring the rows of a partition together; large partitions still go to several tasks."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def overwrite_table(df: DataFrame, name: str, partition_by=(), gathered: bool = False) -> None:
    """Replace schema and rows of a table (created when missing).

    ``gathered=True`` says that each task of ``df`` holds rows of few
    partitions already, which saves bringing them together and sorting them.

    The rows are written once, to a table beside the old one, and the two then
    swap names.  A write that fails or stops leaves the old table; a stop
    during the swap is completed by the next read or write of ``name``, which
    finds the new rows.
    """
    spark, run = df.sparkSession, uuid.uuid4().hex[:12]
    _finish_swap(spark, name)
    rows = df if gathered else _few_files(df, partition_by)
    with _session_setting(spark, OPEN_FILES, GATHERED_FILES if gathered else None):
        rows.write.format("parquet").partitionBy(*partition_by).saveAsTable(f"{name}__next_{run}")
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} RENAME TO {name}__before_{run}")
        _finish_swap(spark, name)
    else:
        _take_name(spark, f"{name}__next_{run}", name)


def _finish_swap(spark: SparkSession, name: str) -> bool:
    """Give ``name`` to the new table of a swap that has begun, and drop the old one; whether there was one."""
    database, _, table = name.rpartition(".")
    database = database or spark.catalog.currentDatabase()
    if not spark.catalog.databaseExists(database):
        return False
    begun = [t.name.rpartition("_")[2] for t in spark.catalog.listTables(database, f"{table}__before_*")]
    for run in begun:
        if spark.catalog.tableExists(f"{name}__next_{run}"):
            _find_partitions(spark, f"{name}__before_{run}")  # or dropping it would empty the folders it had
            _take_name(spark, f"{name}__next_{run}", name)
        spark.sql(f"DROP TABLE {name}__before_{run}")
    return bool(begun)


def _take_name(spark: SparkSession, written: str, name: str) -> None:
    spark.sql(f"ALTER TABLE {written} RENAME TO {name}")
    _find_partitions(spark, name)


def _find_partitions(spark: SparkSession, name: str) -> None:
    """Some catalogs keep the partitions' old folders when a table is renamed."""
    if any(c.isPartition for c in spark.catalog.listColumns(name)):
        spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")


@contextmanager
def _session_setting(spark: SparkSession, key: str, value: str | None) -> Iterator[None]:
    """Writes into catalog tables take some settings from the session only; None leaves it as it is."""
    previous = spark.conf.get(key)
    spark.conf.set(key, previous if value is None else value)
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def overwrite_partitions(df: DataFrame, name: str, gathered: bool = False) -> None:
    """Replace only the partitions of a partitioned table that ``df`` holds rows for.

    Other partitions are not rewritten.  Columns are matched by name.
    ``gathered`` is as in ``overwrite_table``.
    """
    spark = df.sparkSession
    columns = spark.catalog.listColumns(name)
    rows = df if gathered else _few_files(df, [c.name for c in columns if c.isPartition])
    with (_session_setting(spark, OVERWRITE_MODE, "dynamic"),
          _session_setting(spark, OPEN_FILES, GATHERED_FILES if gathered else None)):
        rows.select(*[c.name for c in columns]).write.insertInto(name, overwrite=True)


def clear_partition(spark: SparkSession, name: str, value: str) -> None:
    """Remove the rows with ``value`` in the first partition column by overwriting them with none."""
    columns = spark.catalog.listColumns(name)
    first, *others = [c.name for c in columns if c.isPartition]
    nulls = ", ".join(f"CAST(NULL AS {c.dataType}) AS `{c.name}`" for c in columns if c.name != first)
    text = value.replace("\\", "\\\\").replace("'", "\\'")
    partition = ", ".join([f"`{first}` = '{text}'", *(f"`{c}`" for c in others)])
    with _session_setting(spark, OVERWRITE_MODE, "static"):
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({partition}) SELECT {nulls} WHERE false")


def replace_table_as(df: DataFrame, name: str) -> None:
    """Store a query result under ``name``, replacing schema and rows.

    Catalogs with atomic replace (``CREATE OR REPLACE TABLE ... AS``) get it;
    on the Parquet session catalog the new table swaps names with the old one.
    """
    try:
        df.writeTo(name).using("parquet").createOrReplace()
    except AnalysisException as err:
        if "UNSUPPORTED_FEATURE" not in str(err):
            raise
        overwrite_table(df, name)


# CSV options that keep text as it is: no trimming, quotes doubled inside
# quoted values, UTF-8, and NULL and the empty string both as an empty field.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
}


def export_csv(df: DataFrame, path: str) -> None:
    """Write a folder of CSV part files, one header line per file, in parallel."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back with declared column types."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true").csv(path)
