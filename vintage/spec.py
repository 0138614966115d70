"""Column roles of an entity x period x snapshot table.

The operators never hard-code column names: they take a ``PanelSpec`` that
says which column is the entity code, the period, the measure and the
snapshot stamp, which columns must be present for a row to count, which
columns form the stored key, which text columns get normalised, and the
typed schema of the cleaned (silver) layer.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class PanelSpec:
    entity: str
    name: str
    period: str
    measure: str
    snapshot: str
    required: tuple[str, ...]
    key: tuple[str, ...]
    text: tuple[str, ...]
    silver_schema: T.StructType

    @property
    def entity_period(self) -> tuple[str, str]:
        return (self.entity, self.period)

    @property
    def dated_key(self) -> tuple[str, ...]:
        """The stored key with the snapshot first: ranges of it hold few dates each."""
        return (self.snapshot, *[c for c in self.key if c != self.snapshot])


# Yearly population estimates per geography, as stored in the raw table
# population_raw (geo_id, geo_name, year, population, slug, extracted_at).
POPULATION = PanelSpec(
    entity="geo_id",
    name="geo_name",
    period="year",
    measure="population",
    snapshot="extracted_at",
    required=("geo_id", "year", "population"),
    key=("geo_id", "year", "extracted_at"),
    text=("geo_id", "geo_name"),
    silver_schema=T.StructType(
        [
            T.StructField("geo_id", T.StringType(), False),
            T.StructField("geo_name", T.StringType(), False),
            T.StructField("year", T.IntegerType(), False),
            T.StructField("population", T.IntegerType(), False),
            T.StructField("extracted_at", T.DateType(), False),
        ]
    ),
)

# Schema of the raw (bronze) table as the ingest writes it.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("geo_id", T.StringType()),
        T.StructField("geo_name", T.StringType()),
        T.StructField("year", T.LongType()),
        T.StructField("population", T.DoubleType()),
        T.StructField("slug", T.StringType()),
        T.StructField("extracted_at", T.StringType()),
    ]
)

# Partition column of the stored raw and audit tables: the ingest that wrote the row.
INGEST_BATCH = "ingest_batch"

# Schema of the cleaned (silver) history and current tables.
SILVER_SCHEMA = T.StructType(
    [
        T.StructField("geo_id", T.StringType()),
        T.StructField("geo_name", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("population", T.IntegerType()),
        T.StructField("slug", T.StringType()),
        T.StructField("extracted_at", T.DateType()),
    ]
)
