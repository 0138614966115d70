"""The 16-row golden panel and the column roles it uses."""

from __future__ import annotations

from pyspark.sql import types as T

from vintage.spec import PanelSpec

PANEL_SPEC = PanelSpec(
    entity="entity_id",
    name="entity_name",
    period="period",
    measure="measure",
    snapshot="snapshot_date",
    required=("entity_id", "period", "measure"),
    key=("entity_id", "period", "snapshot_date"),
    text=("entity_id", "entity_name"),
    silver_schema=T.StructType(
        [
            T.StructField("entity_id", T.StringType()),
            T.StructField("entity_name", T.StringType()),
            T.StructField("period", T.IntegerType()),
            T.StructField("measure", T.IntegerType()),
            T.StructField("snapshot_date", T.DateType()),
        ]
    ),
)

PANEL_SCHEMA = "entity_id string, entity_name string, period bigint, measure double, snapshot_date string"

# Made-up entities; each row exercises one case named on its right.
PANEL_ROWS = [
    ("a1", "Alder", 2010, 90.0, "2024-01-01"),     # value revised later
    ("z9", "Zelkova", 2010, 5.0, "2024-01-01"),    # absent from the latest snapshot
    ("a1", "Alder", 2010, 100.0, "2024-02-01"),    # first observation
    ("a1", "Alder", 2011, 110.9, "2024-02-01"),    # truncates to 110
    ("a1", "Alder", 2011, 110.9, "2024-02-01"),    # duplicate
    ("a1", "Alder", 2011, 110.9, "2024-02-01"),    # third copy, still one duplicate key
    ("a1", "Alder", 2013, 121.0, "2024-02-01"),    # growth across a gap
    (" b2 ", " birch ", 2010, 100.0, "2024-02-01"),  # padding, rank tie
    ("b2", "Birch", 2011, 100.0, "2024-02-01"),    # flat
    ("b2", "Birch", 2012, 80.0, "2024-02-01"),     # decline
    ("c3", None, 2010, 50.0, "2024-02-01"),        # NULL name survives
    (None, "Nobody", 2010, 1.0, "2024-02-01"),     # NULL id
    (None, "Nobody", 2010, 1.0, "2024-02-01"),     # NULL keys group together
    ("  ", "Blank", 2010, 1.0, "2024-02-01"),      # space-only id
    ("c3", "Cedar", None, 1.0, "2024-02-01"),      # NULL period
    ("c3", "Cedar", 2011, None, "2024-02-01"),     # NULL measure
]


def panel(spark):
    return spark.createDataFrame(PANEL_ROWS, PANEL_SCHEMA)
