"""Operators over landed responses: audit, record extraction, renaming, stamping.

Landed rows can be copies (the same response landed twice under one
``response_id``); every operator here first keeps one row per response,
an aggregation on the id with a map-side partial step.
"""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vintage.operators.clean import drop_blank_rows, normalize_text
from vintage.sources.landing import ENVELOPE_SCHEMA
from vintage.spec import PanelSpec

STATUS_OK, STATUS_EMPTY, STATUS_MALFORMED, STATUS_FAILED = "ok", "empty", "malformed", "failed"


def distinct_responses(landed: DataFrame, id_col: str = "response_id") -> DataFrame:
    """One row per landed response id (copies of a response are equal rows)."""
    return landed.dropDuplicates([id_col])


def parse_envelopes(responses: DataFrame, envelope: T.StructType = ENVELOPE_SCHEMA,
                    body_col: str = "body", status_col: str = "http_status") -> DataFrame:
    """Add ``data`` (the parsed record array, NULL if unusable) and ``status_class``.

    failed: no status, or status 400 and above.  malformed: a body that is
    NULL, not a JSON object, or whose ``data`` is missing, null or not an
    array.  empty: ``data`` is an empty array.  ok: otherwise.  Only the
    records of an ok response are kept in ``data``.
    """
    status = F.col(status_col)
    parsed = F.col("_parsed")
    status_class = (
        F.when(status.isNull() | (status >= 400), F.lit(STATUS_FAILED))
        .when(parsed.isNull(), F.lit(STATUS_MALFORMED))
        .when(F.size(parsed) == 0, F.lit(STATUS_EMPTY))
        .otherwise(F.lit(STATUS_OK))
    )
    record = envelope["data"].dataType.elementType

    def data_as(element: T.DataType) -> Column:
        # As the only element of an array, an object with text behind it does not parse.
        in_array = F.from_json(F.concat(F.lit("["), F.col(body_col), F.lit("]")),
                               T.ArrayType(T.StructType([T.StructField("data", T.ArrayType(element))])))
        return F.when(F.size(in_array) == 1, F.get(in_array, 0)["data"])

    # An element that is no object makes the typed array NULL.  Only then the elements are
    # read one by one; those without fields become records of NULLs.
    one_by_one = F.transform(data_as(T.StringType()), lambda text: F.from_json(text, record))
    return (
        responses.withColumn("_typed", data_as(record))
        .withColumn("_parsed", F.coalesce("_typed", one_by_one))
        .withColumn("status_class", status_class)
        .withColumn("data", F.when(F.col("status_class") == STATUS_OK, parsed))
        .drop("_parsed", "_typed")
    )


def audit_columns() -> list[Column]:
    """Columns of one audit row per response."""
    return [
        F.col("response_id"), F.col("run_id"), F.col("request_url"), F.col("attempt"),
        F.col("status_class"),
        F.coalesce(F.size("data").cast("bigint"), F.lit(0).cast("bigint")).alias("n_records"),
    ]


def fetch_audit(landed: DataFrame) -> DataFrame:
    """One row per distinct response: its status class and record count."""
    return parse_envelopes(distinct_responses(landed)).select(*audit_columns())


def unnest_records(parsed: DataFrame, keep=("response_id",)) -> DataFrame:
    """One row per element of ``data``, with its 0-based ``position`` and the record fields.

    Responses without records emit no row.  ``keep`` lists response columns
    carried onto every record.
    """
    exploded = parsed.select(*keep, F.posexplode("data").alias("position", "_rec"))
    return exploded.select(*keep, "position", "_rec.*")


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns by name; a mapping entry whose column is absent is ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def stamp_snapshot(df: DataFrame, run_date: datetime.date | str | None = None,
                   col: str = "extracted_at", source_col: str = "snapshot_date") -> DataFrame:
    """Add the run date as ISO text 'YYYY-MM-DD'.

    ``run_date`` is fixed once on the caller's side and becomes a literal,
    so every row of the job carries the same text.  Without it, each row
    keeps the date of the run that collected it (``source_col``).
    """
    if run_date is None:
        stamp = F.col(source_col).cast("string")
    else:
        if isinstance(run_date, str):
            run_date = datetime.date.fromisoformat(run_date)
        stamp = F.lit(run_date.isoformat())
    return df.withColumn(col, stamp)


def concat_batches(batches: list[DataFrame]) -> DataFrame:
    """Multiset union of record batches; fields match by name, a missing field is NULL."""
    if not batches:
        raise ValueError("at least one batch is needed")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), batches)


def record_fields(served: DataFrame, keep=("response_id", "snapshot_date"), body_col: str = "body") -> DataFrame:
    """Every record of served responses with its fields as a map from exact name to value.

    Names are compared with case and spaces, so 'Slug' and 'slug' are two
    fields.  An element that is no object has no fields.
    """
    texts = F.from_json(body_col, "data array<string>")["data"]
    records = served.select(*keep, F.posexplode(texts).alias("position", "_text"))
    return records.select(*keep, "position", F.from_json("_text", "map<string, variant>").alias("fields"))


def field_kinds(records: DataFrame, keep=("response_id", "snapshot_date")) -> DataFrame:
    """One row per record and field: text, boolean, array, object, null, integer or decimal.

    If a record repeats a name, its first value counts.
    """
    first_only = F.filter(F.map_entries("fields"), lambda entry, i: F.array_position(F.map_keys("fields"), entry["key"]) == i + 1)
    found = records.select(*keep, F.explode(first_only).alias("_entry"))
    kind_of = {"VOID": "null", "STRING": "text", "BOOLEAN": "boolean", "BIGINT": "integer", "ARRAY": "array", "OBJECT": "object"}
    name = F.regexp_extract(F.schema_of_variant("_entry.value"), "^[A-Z]+", 0)
    kinds = F.coalesce(F.element_at(F.create_map(*[F.lit(t) for pair in kind_of.items() for t in pair]), name), F.lit("decimal"))
    return found.select(*keep, F.col("_entry.key").alias("field"), F.when(F.col("_entry.value").isNull(), "null").otherwise(kinds).alias("kind"))


def field_types(kinds: DataFrame) -> DataFrame:
    """The narrowest type that holds every non-null value of each field."""
    seen = F.array_sort(F.collect_set(F.when(F.col("kind") != "null", F.col("kind"))))
    types = kinds.groupBy("field").agg(seen.alias("_seen"))
    one = F.when(F.size("_seen") == 1, F.col("_seen")[0])
    return types.select("field", F.when(one == "integer", "bigint").when(one == "boolean", "boolean")
                        .when((one == "decimal") | (F.col("_seen") == F.array(F.lit("decimal"), F.lit("integer"))), "double")
                        .otherwise("string").alias("data_type"))


def schema_drift(records: DataFrame, declared: dict[str, tuple[str, ...]]) -> DataFrame:
    """Per snapshot date and field: how many records hold which kind of value, and whether it is ``declared``.

    A record that lacks a field which others of its date have counts as
    'absent'.  Fields are few, so one row per date and field is joined to the
    number of the date's records.
    """
    kinds = field_kinds(records)
    found = kinds.groupBy("snapshot_date", "field", "kind").agg(
        F.count(F.lit(1)).alias("n_records"), F.min("response_id").alias("first_response_id"))
    # Records of one response with and without the field decide whether it is the first that lacks it.
    per_response = records.groupBy("snapshot_date", "response_id").agg(F.count(F.lit(1)).alias("_all"))
    fields = kinds.select("snapshot_date", "field").distinct()
    having = kinds.groupBy("snapshot_date", "response_id", "field").agg(F.count(F.lit(1)).alias("_with"))
    absent = per_response.join(fields, "snapshot_date").join(having, ["snapshot_date", "response_id", "field"], "left").withColumn(
        "_without", F.col("_all") - F.coalesce("_with", F.lit(0))).where("_without > 0").groupBy("snapshot_date", "field").agg(
        F.lit("absent").alias("kind"), F.sum("_without").alias("n_records"), F.min("response_id").alias("first_response_id"))
    expected = reduce(lambda a, b: a | b, [(F.col("field") == name) & F.col("kind").isin(*kinds) for name, kinds in declared.items()])
    return found.unionByName(absent).withColumn("as_declared", F.col("kind").isin("null", "absent") | expected)


def parent_totals(records: DataFrame, runs: DataFrame, spec: PanelSpec, whole: str) -> DataFrame:
    """Records of responses added up to the parent they were requested for, per snapshot date, level and period.

    A child counts once per parent and period, with its largest measure.
    Negative measures (missing values) and the entity ``whole``, which every
    response repeats, are left out.
    """
    e, p, m = spec.entity, spec.period, spec.measure
    children = normalize_text(drop_blank_rows(records, spec.required), [e]).where((F.col(m) >= 0) & (F.col(e) != whole))
    keys = ["snapshot_date", "geo_level", "parent_geo_id", p]
    requested = children.join(runs.select("run_id", "geo_level", "parent_geo_id"), "run_id")
    once = requested.groupBy(*keys, e).agg(F.max(m).alias(m))
    return once.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_children"), F.sum(m).alias(f"total_{m}"))
