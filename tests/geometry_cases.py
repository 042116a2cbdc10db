"""Small hand-built geometries for tests."""

from __future__ import annotations


def ring(points):
    pts = [{"x": float(x), "y": float(y)} for x, y in points]
    if pts and pts[0] != pts[-1]:
        pts.append(dict(pts[0]))
    return pts


def square(x0, y0, x1, y1):
    return ring([(x0, y0), (x1, y0), (x1, y1), (x0, y1)])


def polygon(*rings):
    return {"kind": "Polygon", "srid": 2056, "polys": [list(rings)]}


def multipolygon(*parts):
    return {"kind": "MultiPolygon", "srid": 2056, "polys": [list(p) for p in parts]}


EMPTY = {"kind": "Polygon", "srid": 2056, "polys": []}
