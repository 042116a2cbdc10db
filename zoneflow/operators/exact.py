"""Exact intersection test of two polygon geometries, vectorised with NumPy.

A geometry's region is, per part, the points of its rings plus the points
inside by the even-odd rule over all rings of that part; the geometry is the
union over its parts.  Two regions share a point iff

* some edge of one meets some edge of the other (touching and collinear
  overlap included), or
* otherwise, some ring of one lies inside the other.  With no boundary
  contact a whole ring sits in one face of the other's boundary, so testing
  one vertex per ring, both ways, decides it.

Orientation signs use a floating-point filter and fall back to exact rational
arithmetic for the few nearly collinear cases, so touching boundaries are
decided on the stored coordinates exactly.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa

# Error bound of the floating-point orientation determinant, with headroom.
_ERRBOUND = 4.0e-16


class Geometry:
    """Edges and ring start points of one geometry, as flat NumPy arrays."""

    __slots__ = ("x1", "y1", "x2", "y2", "edge_part", "ring_x", "ring_y", "ring_part", "n_parts")

    def __init__(self, x1, y1, x2, y2, edge_part, ring_x, ring_y, ring_part, n_parts):
        self.x1, self.y1, self.x2, self.y2 = x1, y1, x2, y2
        self.edge_part = edge_part
        self.ring_x, self.ring_y, self.ring_part = ring_x, ring_y, ring_part
        self.n_parts = n_parts


class GeometryColumn:
    """Random access to the geometries of one Arrow geometry column."""

    def __init__(self, arr: pa.Array):
        if isinstance(arr, pa.ChunkedArray):
            arr = arr.combine_chunks()
        polys = arr.field("polys")
        self.valid = np.asarray(arr.is_valid().to_numpy(zero_copy_only=False), dtype=bool) & np.asarray(
            polys.is_valid().to_numpy(zero_copy_only=False), dtype=bool
        )
        self.part_off = np.asarray(polys.offsets.to_numpy())
        rings = polys.values
        self.ring_off = np.asarray(rings.offsets.to_numpy())
        verts = rings.values
        self.vert_off = np.asarray(verts.offsets.to_numpy())
        pts = verts.values
        self.x = np.asarray(pts.field("x").to_numpy(zero_copy_only=False), dtype=np.float64)
        self.y = np.asarray(pts.field("y").to_numpy(zero_copy_only=False), dtype=np.float64)

    def get(self, i: int) -> Geometry | None:
        if not self.valid[i]:
            return None
        p0, p1 = self.part_off[i], self.part_off[i + 1]
        if p1 <= p0:
            return None
        r0, r1 = self.ring_off[p0], self.ring_off[p1]
        starts = self.vert_off[r0:r1]
        ends = self.vert_off[r0 + 1:r1 + 1]
        sizes = ends - starts
        keep = sizes > 0
        if not keep.any():
            return None
        starts, ends, sizes = starts[keep], ends[keep], sizes[keep]
        ring_part = np.searchsorted(self.ring_off[p0:p1 + 1], np.arange(r0, r1)[keep], side="right") - 1
        # vertex indices of the kept rings, in order, and the ring each belongs to
        member = np.repeat(np.arange(sizes.size), sizes)
        ends_cum = np.cumsum(sizes)
        idx = np.arange(ends_cum[-1]) + np.repeat(starts - (ends_cum - sizes), sizes)
        # each vertex's successor on its ring; the last vertex closes back to the first
        nxt = idx + 1
        nxt[ends_cum - 1] = starts
        x, y = self.x, self.y
        return Geometry(
            x[idx], y[idx], x[nxt], y[nxt],
            ring_part[member].astype(np.int64),
            x[starts], y[starts], ring_part.astype(np.int64),
            p1 - p0,
        )


def _exact_sign(ax, ay, bx, by, cx, cy) -> int:
    ax, ay, bx, by, cx, cy = (Fraction(float(v)) for v in (ax, ay, bx, by, cx, cy))
    d = (ax - cx) * (by - cy) - (ay - cy) * (bx - cx)
    return (d > 0) - (d < 0)


def orient(ax, ay, bx, by, cx, cy) -> np.ndarray:
    """Sign of the turn a -> b -> c (+1 left, -1 right, 0 collinear), exactly."""
    left = (ax - cx) * (by - cy)
    right = (ay - cy) * (bx - cx)
    det = left - right
    bound = _ERRBOUND * (np.abs(left) + np.abs(right))
    sign = np.sign(det).astype(np.int8)
    unsure = (np.abs(det) <= bound) & (bound > 0)
    if unsure.any():
        idx = np.nonzero(unsure)
        b = np.broadcast_arrays(ax, ay, bx, by, cx, cy)
        for k in zip(*idx):
            sign[k] = _exact_sign(b[0][k], b[1][k], b[2][k], b[3][k], b[4][k], b[5][k])
    return sign


def _on_segment(ax, ay, bx, by, cx, cy) -> np.ndarray:
    """For collinear c: whether c lies within the closed box of segment ab."""
    return (
        (np.minimum(ax, bx) <= cx)
        & (cx <= np.maximum(ax, bx))
        & (np.minimum(ay, by) <= cy)
        & (cy <= np.maximum(ay, by))
    )


# Edges or points of one shape that are compared at a time, and pairs held in memory at once.
BLOCK = 1024
PAIRS = 1 << 21


def _edges_in_window(g: Geometry, xmin, ymin, xmax, ymax) -> np.ndarray:
    return (
        (np.minimum(g.x1, g.x2) <= xmax)
        & (np.maximum(g.x1, g.x2) >= xmin)
        & (np.minimum(g.y1, g.y2) <= ymax)
        & (np.maximum(g.y1, g.y2) >= ymin)
    )


def edges_meet(a: Geometry, b: Geometry) -> bool:
    """Whether any closed edge of ``a`` meets any closed edge of ``b``."""
    # only edges inside the overlap of the two boxes can meet
    xmin = max(min(a.x1.min(), a.x2.min()), min(b.x1.min(), b.x2.min()))
    xmax = min(max(a.x1.max(), a.x2.max()), max(b.x1.max(), b.x2.max()))
    ymin = max(min(a.y1.min(), a.y2.min()), min(b.y1.min(), b.y2.min()))
    ymax = min(max(a.y1.max(), a.y2.max()), max(b.y1.max(), b.y2.max()))
    if xmin > xmax or ymin > ymax:
        return False
    ka = _edges_in_window(a, xmin, ymin, xmax, ymax)
    kb = _edges_in_window(b, xmin, ymin, xmax, ymax)
    if not ka.any() or not kb.any():
        return False
    first, second = (np.stack([g.x1[k], g.y1[k], g.x2[k], g.y2[k]]) for g, k in ((a, ka), (b, kb)))
    first = first[:, np.argsort(np.minimum(first[0], first[2]), kind="stable")]
    for at in range(0, first.shape[1], BLOCK):
        block = first[:, at : at + BLOCK]
        near = (
            (np.minimum(second[0], second[2]) <= block[::2].max())
            & (np.maximum(second[0], second[2]) >= block[::2].min())
            & (np.minimum(second[1], second[3]) <= block[1::2].max())
            & (np.maximum(second[1], second[3]) >= block[1::2].min())
        )
        met = second[:, near]
        for k in range(0, met.shape[1], PAIRS // BLOCK):
            if _any_meet(block, met[:, k : k + PAIRS // BLOCK]):
                return True
    return False


def _any_meet(one: np.ndarray, other: np.ndarray) -> bool:
    """Whether any edge of one block meets any of the other; rows are x1, y1, x2, y2."""
    p1x, p1y, p2x, p2y = (v[:, None] for v in one)
    p3x, p3y, p4x, p4y = (v[None, :] for v in other)
    # cheap pairwise box test before any orientation
    boxes = (
        (np.minimum(p1x, p2x) <= np.maximum(p3x, p4x))
        & (np.minimum(p3x, p4x) <= np.maximum(p1x, p2x))
        & (np.minimum(p1y, p2y) <= np.maximum(p3y, p4y))
        & (np.minimum(p3y, p4y) <= np.maximum(p1y, p2y))
    )
    ii, jj = np.nonzero(boxes)
    if ii.size == 0:
        return False
    p1x, p1y, p2x, p2y = (v[:, 0][ii] for v in (p1x, p1y, p2x, p2y))
    p3x, p3y, p4x, p4y = (v[0, :][jj] for v in (p3x, p3y, p4x, p4y))
    d1 = orient(p3x, p3y, p4x, p4y, p1x, p1y)
    d2 = orient(p3x, p3y, p4x, p4y, p2x, p2y)
    d3 = orient(p1x, p1y, p2x, p2y, p3x, p3y)
    d4 = orient(p1x, p1y, p2x, p2y, p4x, p4y)
    proper = ((d1 * d2) < 0) & ((d3 * d4) < 0)
    if proper.any():
        return True
    touch = (
        ((d1 == 0) & _on_segment(p3x, p3y, p4x, p4y, p1x, p1y))
        | ((d2 == 0) & _on_segment(p3x, p3y, p4x, p4y, p2x, p2y))
        | ((d3 == 0) & _on_segment(p1x, p1y, p2x, p2y, p3x, p3y))
        | ((d4 == 0) & _on_segment(p1x, p1y, p2x, p2y, p4x, p4y))
    )
    return bool(touch.any())


def points_inside(px: np.ndarray, py: np.ndarray, g: Geometry) -> bool:
    """Whether any of the points is inside ``g`` by the even-odd rule of some part.

    For a point off every ring the parity is exact.  A point on a ring may
    count either way, and a true answer is still right there, since the
    ring belongs to the region; a false one leaves the contact to
    ``edges_meet``.
    """
    order = np.argsort(py, kind="stable")
    low, high = np.minimum(g.y1, g.y2), np.maximum(g.y1, g.y2)
    for at in range(0, len(order), BLOCK):
        block = order[at : at + BLOCK]
        level = np.flatnonzero((low <= py[block[-1]]) & (high >= py[block[0]]))
        counts = np.zeros((len(block), g.n_parts), dtype=np.int64)
        for k in range(0, len(level), PAIRS // BLOCK):
            _count_crossings(counts, px[block], py[block], g, level[k : k + PAIRS // BLOCK])
        if (counts % 2 == 1).any():
            return True
    return False


def _count_crossings(counts: np.ndarray, px: np.ndarray, py: np.ndarray, g: Geometry, edges: np.ndarray) -> None:
    """Add, per point and part, how many of the edges a ray from the point crosses."""
    x1, y1, x2, y2 = (v[edges][None, :] for v in (g.x1, g.y1, g.x2, g.y2))
    qx, qy = px[:, None], py[:, None]
    up = (y1 <= qy) & (qy < y2)
    down = (y2 <= qy) & (qy < y1)
    ii, jj = np.nonzero(up | down)
    if not ii.size:
        return
    s = orient(x1[0, jj], y1[0, jj], x2[0, jj], y2[0, jj], qx[ii, 0], qy[ii, 0])
    crossing = (up[ii, jj] & (s > 0)) | (down[ii, jj] & (s < 0))
    np.add.at(counts, (ii[crossing], g.edge_part[edges[jj[crossing]]]), 1)


def intersects(a: Geometry | None, b: Geometry | None) -> bool:
    """Whether the closed regions of two geometries share at least one point.

    Each test below only answers true when the regions do share a point, and
    together they are complete, so the cheap containment tests run first.
    """
    if a is None or b is None:
        return False
    if points_inside(a.ring_x, a.ring_y, b) or points_inside(b.ring_x, b.ring_y, a):
        return True
    return edges_meet(a, b)


def intersects_column(left: pa.Array, right: pa.Array, right_keys: list | None = None) -> np.ndarray:
    """Row-wise ``intersects`` of two aligned Arrow geometry columns.

    ``right_keys`` (one hashable key per row) lets repeated right geometries
    be prepared once per batch.
    """
    lc, rc = GeometryColumn(left), GeometryColumn(right)
    out = np.zeros(len(left), dtype=bool)
    cache: dict = {}
    for i in range(len(left)):
        if right_keys is None:
            g = rc.get(i)
        else:
            k = right_keys[i]
            if k not in cache:
                cache[k] = rc.get(i)
            g = cache[k]
        out[i] = intersects(lc.get(i), g)
    return out
