"""Distributed spatial join: grid cells, equi-join, box filter, exact test.

1. Each side gets its bounding box; NULL and empty geometries drop out.
2. Boxes are exploded to the grid cells they cover, inclusive at both ends,
   so shapes that only touch still share a cell.  The grid has levels, each
   ``LEVEL_FACTOR`` times coarser; a row lives on the finest level where its
   box spans at most ``MAX_SPAN`` cells per axis, so one huge shape never
   explodes into millions of cells.  A pair is found on the coarser of its
   two rows' levels: every row is also indexed on the coarser levels, tagged
   so that two rows which both belong to finer levels never meet there.
3. Sides are equi-joined on the cell.  The right side is broadcast when a
   bounded count proves it small, so the left side never moves; otherwise
   both sides shuffle on the cell and AQE splits hot cells (a cell holding a
   large share of one side).  A left side with fewer splits than cores is
   spread first, so the exact test runs on every core.
4. A candidate pair is kept only in the cell (of its level) holding the
   lower-left corner of the two boxes' overlap, so every pair appears once
   without a shuffle.
5. The exact predicate runs on Arrow batches of candidate pairs.

The plan never forms a Cartesian product: all pairing is by cell equality.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zoneflow.functions import geometry as geo
from zoneflow.operators import exact
from zoneflow.operators.joins import spread
from zoneflow.operators.worker import ship_by_value

ship_by_value(exact)

# The right side is broadcast only when it has at most this many rows and
# at most this many vertices in total (about 16 bytes each).
BROADCAST_MAX_ROWS = 200_000
BROADCAST_MAX_VERTICES = 8_000_000

# Grid levels: each is LEVEL_FACTOR times coarser than the one below; a row
# lives on the finest level where its box spans at most MAX_SPAN cells per axis.
LEVELS = 3
LEVEL_FACTOR = 64
MAX_SPAN = 16

OWN, INHERITED = "own", "inherited"

# Equal right shapes are prepared once per batch.
_SHAPE = "_shape"


def profile_side(df: DataFrame, geom: str, max_rows: int = BROADCAST_MAX_ROWS,
                 max_vertices: int = BROADCAST_MAX_VERTICES) -> tuple[bool, float | None, float | None]:
    """One pass over a join side.

    Returns whether its row and vertex counts are within the bounds for a
    broadcast, the median of the larger box side (the grid cell size) and the
    largest box side.
    """
    box = geo.bbox_columns(geom)
    side = F.greatest(box["xmax"] - box["xmin"], box["ymax"] - box["ymin"])
    probe = df.select(geo.vertex_count(geom).alias("v"), side.alias("s"))
    row = probe.agg(
        F.count(F.lit(1)).alias("n"), F.sum("v").alias("v"), F.percentile_approx("s", 0.5, 1000).alias("m"),
        F.max("s").alias("w"),
    ).first()
    small = row["n"] <= max_rows and (row["v"] or 0) <= max_vertices
    return small, row["m"], row["w"]


def level_of_extent(width: float, cell_size: float) -> int:
    """The grid level a box of this larger side lives on."""
    for level in range(LEVELS):
        if width <= (MAX_SPAN - 2) * cell_size * LEVEL_FACTOR**level:
            return level
    return LEVELS - 1


def _own_level(p: str, cell_size: float) -> Column:
    width = F.greatest(F.col(f"{p}xmax") - F.col(f"{p}xmin"), F.col(f"{p}ymax") - F.col(f"{p}ymin"))
    level = F.lit(LEVELS - 1)
    for k in reversed(range(LEVELS - 1)):
        level = F.when(width <= F.lit((MAX_SPAN - 2) * cell_size * LEVEL_FACTOR**k), F.lit(k)).otherwise(level)
    return level


def _cell_size_at(level: Column, cell_size: float) -> Column:
    return F.lit(float(cell_size)) * F.pow(F.lit(float(LEVEL_FACTOR)), level)


def _with_cells(df: DataFrame, geom: str, size: float, p: str, left: bool, top: int) -> DataFrame:
    """Box, own level and one row per (level, tag, cell) the row is indexed under.

    Left rows are indexed on their own level (tag ``own``) and on each coarser
    level up to ``top`` (tag ``inherited``); right rows on their own level
    under both tags and on every coarser level under ``own``.  Joining on
    (level, tag, cell) then pairs two rows exactly on the coarser of their
    two levels.
    """
    box = geo.bbox_columns(geom, prefix=p)
    boxed = df.filter(geo.has_parts(geom)).withColumns(box).filter(F.col(f"{p}xmin").isNotNull())
    boxed = boxed.withColumn(f"{p}level", _own_level(p, size))
    own = F.col(f"{p}level")
    levels = F.sequence(own, F.greatest(own, F.lit(top)))

    def entry(k, tag):
        return F.struct(k.alias("lv"), F.lit(tag).alias("tag"))

    if left:
        emit = F.transform(levels, lambda k: F.when(k == own, entry(k, OWN)).otherwise(entry(k, INHERITED)))
    else:
        emit = F.flatten(F.transform(levels, lambda k: F.when(
            k == own, F.array(entry(k, OWN), entry(k, INHERITED))).otherwise(F.array(entry(k, OWN)))))
    indexed = boxed.withColumn("_e", F.explode(emit)).withColumn("_lv", F.col("_e.lv")).withColumn(
        "_tag", F.col("_e.tag")).drop("_e")
    cs = _cell_size_at(F.col("_lv"), size)
    cx0, cx1 = F.floor(F.col(f"{p}xmin") / cs), F.floor(F.col(f"{p}xmax") / cs)
    cy0, cy1 = F.floor(F.col(f"{p}ymin") / cs), F.floor(F.col(f"{p}ymax") / cs)
    return indexed.withColumn("_cx", F.explode(F.sequence(cx0, cx1))).withColumn(
        "_cy", F.explode(F.sequence(cy0, cy1))
    )


def _fits(indexed: DataFrame, geom: str) -> bool:
    """Whether a side is small enough to broadcast with one copy of each row per cell."""
    rows, vertices = indexed.agg(F.count(F.lit(1)), F.sum(geo.vertex_count(geom))).first()
    return rows <= BROADCAST_MAX_ROWS and (vertices or 0) <= BROADCAST_MAX_VERTICES


def candidate_pairs(
    left: DataFrame,
    right: DataFrame,
    left_geom: str,
    right_geom: str,
    cell_size: float,
    broadcast_right: bool,
    right_top: int = LEVELS - 1,
) -> DataFrame:
    """Pairs whose closed boxes overlap, each exactly once.

    ``right_top`` is the coarsest level any right row lives on; left rows
    need no index entries above it.
    """
    lc = _with_cells(spread(left), left_geom, cell_size, "_l", True, right_top)
    rc = _with_cells(right, right_geom, cell_size, "_r", False, LEVELS - 1)
    if broadcast_right and _fits(rc, right_geom):
        rc = F.broadcast(rc)
    joined = lc.join(rc, ["_lv", "_tag", "_cx", "_cy"])
    overlap = (
        (F.col("_lxmin") <= F.col("_rxmax"))
        & (F.col("_rxmin") <= F.col("_lxmax"))
        & (F.col("_lymin") <= F.col("_rymax"))
        & (F.col("_rymin") <= F.col("_lymax"))
    )
    cs = _cell_size_at(F.col("_lv"), cell_size)
    home = (F.floor(F.greatest("_lxmin", "_rxmin") / cs) == F.col("_cx")) & (
        F.floor(F.greatest("_lymin", "_rymin") / cs) == F.col("_cy")
    )
    return joined.filter(overlap & home)


def _exact_filter(keys: Sequence[str], left_geom: str, right_geom: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            shapes = batch.column(_SHAPE).to_pylist()
            hit = exact.intersects_column(batch.column(left_geom), batch.column(right_geom), shapes)
            kept = batch.select(list(keys)).filter(pa.array(hit))
            if kept.num_rows:
                yield kept

    return run


def spatial_join(
    left: DataFrame,
    right: DataFrame,
    left_geom: str,
    right_geom: str,
    cell_size: float | None = None,
    broadcast_right: bool | None = None,
) -> DataFrame:
    """All pairs of left and right rows whose geometries intersect.

    Columns of both sides other than the geometries are returned, so their
    names must not clash.  Touching counts; a shape strictly inside a hole
    does not; NULL or empty geometry never pairs.
    """
    small, median, widest = profile_side(right, right_geom)
    broadcast_right = small if broadcast_right is None else broadcast_right
    if cell_size is None:
        cell_size = max(float(median or 1000.0), 1e-6)
    right_top = level_of_extent(widest or 0.0, cell_size)
    keys = [c for c in left.columns if c != left_geom] + [c for c in right.columns if c != right_geom]
    right = right.withColumn(_SHAPE, F.xxhash64(right_geom))
    pairs = candidate_pairs(left, right, left_geom, right_geom, cell_size, broadcast_right, right_top).select(
        *keys, _SHAPE, left_geom, right_geom
    )
    out_schema = T.StructType([f for f in pairs.schema.fields if f.name in keys])
    return pairs.mapInArrow(_exact_filter(keys, left_geom, right_geom), out_schema)


def spatial_semi_join(left: DataFrame, right: DataFrame, left_geom: str, right_geom: str,
                      key: Sequence[str], **kw) -> DataFrame:
    """Distinct left keys with at least one intersecting right row."""
    pairs = spatial_join(left.select(*key, left_geom), right, left_geom, right_geom, **kw)
    return pairs.select(*key).distinct()
