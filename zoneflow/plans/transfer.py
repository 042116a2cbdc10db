"""Table-to-table transfers: legacy extraction into staging and promotion of
the model into an edit target.

Both are narrow plans: a filtered, projected read and a partitioned write.
Rows move between executors and storage, never through the driver.
"""

from __future__ import annotations

import datetime
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow import schemas
from zoneflow.functions import geometry as geo
from zoneflow.operators.keys import next_id
from zoneflow.plans.migrate import current_rows
from zoneflow.sources import tables as io

# Source table name -> tag kept in staging.
STAGING_NAMES = {
    "legacy_zone_areal": "zone_areal",
    "legacy_inflow_sector": "inflow_sector",
    "legacy_protection_sector": "protection_sector",
}

OPEN_END = datetime.date(9999, 1, 1)


def extract_rows(legacy: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Current rows of each legacy table, geometry normalised, in the staging shape."""
    out = {}
    for name, tag in STAGING_NAMES.items():
        df = current_rows(legacy[name])
        df = df.withColumn("wkb_geometry", geo.to_multi(geo.empty_to_null("wkb_geometry"))).withColumn(
            "source_table", F.lit(tag)
        )
        out[tag] = io.conform(df, schemas.STAGING)
    return out


def extract_legacy(spark: SparkSession, legacy: Mapping[str, DataFrame], staging_root: str) -> DataFrame:
    """Replace the three staging tables with the current legacy rows; return what was staged."""
    store = io.VersionedTables(spark, staging_root)
    version = store.publish(extract_rows(legacy))
    paths = [store.path(version, tag) for tag in STAGING_NAMES.values()]
    return spark.read.schema(schemas.STAGING).parquet(*paths)


def legacy_defaults(today: datetime.date | None = None) -> dict[str, object]:
    """Defaults of newly entered legacy rows: entry today, open archive date, not archived."""
    return {
        "new_date": F.current_date() if today is None else F.lit(today),
        "archive_date": F.lit(OPEN_END),
        "archive": F.lit(0).cast("smallint"),
    }


def apply_legacy_defaults(entered: DataFrame, schema, today: datetime.date | None = None) -> DataFrame:
    """Fill the default columns the entered rows omit, then conform to the table."""
    return io.conform(io.apply_defaults(entered, legacy_defaults(today)), schema)


def promote(spark: SparkSession, model: Mapping[str, DataFrame], target_root: str) -> DataFrame:
    """Put the model, keys unchanged, in place of the seven target tables; report the next id."""
    store = io.VersionedTables(spark, target_root)
    store.publish({name: io.conform(model[name], schema) for name, schema in schemas.MODEL_TABLES.items()})
    return next_id([store.read(name) for name in schemas.MODEL_TABLES])
