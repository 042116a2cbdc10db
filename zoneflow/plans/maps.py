"""Map-view helpers: window selection and layer extents.

Both are single scans with Catalyst expressions.  Boxes come from array
min/max over the flattened vertices; a stored box column (as written by
``with_bbox``) lets the window filter reach the Parquet scan as pushed
predicates and skip row groups by their statistics.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zoneflow.functions import geometry as geo

# The fixed map window of the overview view: x 2490000..2500000, y 1075000..1085000.
WINDOW = (2490000.0, 1075000.0, 2500000.0, 1085000.0)

FEATURE_TABLES = ("protection_zone", "reserve_areal", "sector_area")


def with_bbox(df: DataFrame, geom: str = "geometrie") -> DataFrame:
    """Add ``xmin, ymin, xmax, ymax`` columns, e.g. before writing a table."""
    return df.withColumns(geo.bbox_columns(geom))


def bbox_filter(df: DataFrame, window: tuple[float, float, float, float] = WINDOW) -> DataFrame:
    """Rows whose stored box meets the closed window; NULL boxes never do."""
    xmin, ymin, xmax, ymax = window
    box = {k: F.col(k) for k in ("xmin", "ymin", "xmax", "ymax")}
    return df.filter(geo.bbox_meets(box, xmin, ymin, xmax, ymax))


def features_in_window(model: Mapping[str, DataFrame], window=WINDOW) -> DataFrame:
    frames = [
        bbox_filter(with_bbox(model[t].select("t_id", "geometrie")), window).select(
            F.lit(t).alias("table_name"), "t_id", "xmin", "ymin", "xmax", "ymax"
        )
        for t in FEATURE_TABLES
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def write_with_bbox(df: DataFrame, path: str, geom: str = "geometrie", cell: float = 10000.0) -> None:
    """Write a new feature table with stored box columns, clustered by a coarse cell.

    Rows of one cell land in the same files and row groups, so the min/max
    statistics of the box columns let a window read skip everything else.
    """
    boxed = with_bbox(df, geom)
    cell_x = F.floor(F.col("xmin") / F.lit(cell))
    cell_y = F.floor(F.col("ymin") / F.lit(cell))
    boxed.repartitionByRange(cell_y, cell_x).sortWithinPartitions(cell_y, cell_x, "xmin").write.parquet(path)


def read_window(spark, path: str, schema, window: tuple[float, float, float, float] = WINDOW) -> DataFrame:
    """Rows of a table written by ``write_with_bbox`` whose box meets the window.

    The four comparisons reach the Parquet scan as pushed filters.
    """
    extra = [T.StructField(c, T.DoubleType()) for c in ("xmin", "ymin", "xmax", "ymax") if c not in schema.fieldNames()]
    box_schema = T.StructType(list(schema.fields) + extra)
    return bbox_filter(spark.read.schema(box_schema).parquet(path), window)


def layer_extent(df: DataFrame, table: str, geom: str) -> DataFrame:
    """One row: feature count and bounding box of a whole table."""
    boxed = with_bbox(df.select(geom), geom)
    return boxed.agg(
        F.count(F.when(geo.has_parts(geom), F.lit(1))).alias("n_features"),
        F.min("xmin").alias("xmin"),
        F.min("ymin").alias("ymin"),
        F.max("xmax").alias("xmax"),
        F.max("ymax").alias("ymax"),
    ).select(F.lit(table).alias("table_name"), "n_features", "xmin", "ymin", "xmax", "ymax")


def layer_extents(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    frames = [layer_extent(df, name, geom) for name, (df, geom) in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
