"""Geometry helpers as Catalyst expressions over the nested geometry struct.

All of these stay inside whole-stage code generation: they are field access,
``size``, ``flatten`` and array min/max, never Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from zoneflow.schemas import GEOM

SRID = 2056


def _c(g: Column | str) -> Column:
    return F.col(g) if isinstance(g, str) else g


def has_parts(g: Column | str) -> Column:
    """True when the geometry is neither NULL nor empty."""
    g = _c(g)
    return g.isNotNull() & g.getField("polys").isNotNull() & (F.size(g.getField("polys")) > 0)


def empty_to_null(g: Column | str) -> Column:
    """Empty geometries become NULL; the row stays."""
    g = _c(g)
    return F.when(has_parts(g), g).otherwise(F.lit(None).cast(GEOM))


def to_multi(g: Column | str) -> Column:
    """Every non-NULL geometry becomes a multipolygon with the same parts."""
    g = _c(g)
    return F.when(g.isNotNull(), g.withField("kind", F.lit("MultiPolygon")))


def single_polygon(part: Column, srid: int = SRID) -> Column:
    """Wrap one part (an array of rings) as a Polygon geometry."""
    return F.struct(
        F.lit("Polygon").alias("kind"),
        F.lit(srid).alias("srid"),
        F.array(part).alias("polys"),
    ).cast(GEOM)


def vertices(g: Column | str) -> Column:
    """All vertices of all rings of all parts as one array."""
    return F.flatten(F.flatten(_c(g).getField("polys")))


def vertex_count(g: Column | str) -> Column:
    g = _c(g)
    return F.when(g.isNotNull(), F.coalesce(F.size(vertices(g)), F.lit(0)))


def bbox_columns(g: Column | str, prefix: str = "") -> dict[str, Column]:
    """xmin, ymin, xmax, ymax of a geometry; NULL for NULL or empty ones."""
    pts = vertices(g)
    xs, ys = pts.getField("x"), pts.getField("y")
    return {
        f"{prefix}xmin": F.array_min(xs),
        f"{prefix}ymin": F.array_min(ys),
        f"{prefix}xmax": F.array_max(xs),
        f"{prefix}ymax": F.array_max(ys),
    }


def bbox_meets(box: dict[str, Column], xmin: float, ymin: float, xmax: float, ymax: float) -> Column:
    """Closed overlap test of a stored box against a window."""
    return (
        (box["xmin"] <= F.lit(xmax))
        & (box["xmax"] >= F.lit(xmin))
        & (box["ymin"] <= F.lit(ymax))
        & (box["ymax"] >= F.lit(ymin))
    )
