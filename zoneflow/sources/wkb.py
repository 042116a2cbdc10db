"""Well-known binary (WKB) encoding and decoding of the geometry column.

Both directions run as ``mapInArrow`` over Arrow batches: coordinates are
taken from, and rebuilt into, the flat Arrow child arrays with NumPy, and
only the per-geometry framing (a few integers) is handled in Python.

Encoding writes two-dimensional little-endian WKB without SRID: a 'Polygon'
with at most one part becomes type 3, anything else type 6 with each part a
complete type-3 polygon.  Decoding accepts both byte orders, maps type 3 to
'Polygon' and type 6 to 'MultiPolygon', and tags the SRID without any
reprojection.  Coordinates keep every bit in both directions.
"""

from __future__ import annotations

import struct
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from zoneflow.operators.worker import ship_by_value
from zoneflow.schemas import GEOM

POLYGON, MULTIPOLYGON = 3, 6
_ARROW_POINT = pa.struct([("x", pa.float64()), ("y", pa.float64())])
ARROW_GEOM = pa.struct(
    [
        ("kind", pa.string()),
        ("srid", pa.int32()),
        ("polys", pa.list_(pa.list_(pa.list_(_ARROW_POINT)))),
    ]
)


def _polygon_bytes(out: list, ring_off, vert_off, xy: bytes, part: int) -> None:
    r0, r1 = ring_off[part], ring_off[part + 1]
    out.append(b"\x01" + struct.pack("<II", POLYGON, r1 - r0))
    for r in range(r0, r1):
        v0, v1 = vert_off[r], vert_off[r + 1]
        out.append(struct.pack("<I", v1 - v0))
        out.append(xy[16 * v0: 16 * v1])


def encode_column(geoms: pa.Array) -> pa.Array:
    """WKB bytes for each geometry of an Arrow geometry column (NULL stays NULL)."""
    if isinstance(geoms, pa.ChunkedArray):
        geoms = geoms.combine_chunks()
    kinds = geoms.field("kind").to_pylist()
    valid = geoms.is_valid().to_numpy(zero_copy_only=False)
    polys = geoms.field("polys")
    polys_valid = polys.is_valid().to_numpy(zero_copy_only=False)
    part_off = polys.offsets.to_numpy()
    rings = polys.values
    ring_off = rings.offsets.to_numpy()
    verts = rings.values
    vert_off = verts.offsets.to_numpy()
    pts = verts.values
    n = len(pts)
    xy = np.empty(2 * n, dtype="<f8")
    xy[0::2] = pts.field("x").to_numpy(zero_copy_only=False)
    xy[1::2] = pts.field("y").to_numpy(zero_copy_only=False)
    xy_bytes = xy.tobytes()
    out = []
    for i in range(len(geoms)):
        if not valid[i]:
            out.append(None)
            continue
        p0, p1 = (part_off[i], part_off[i + 1]) if polys_valid[i] else (0, 0)
        chunks: list[bytes] = []
        if kinds[i] == "Polygon" and p1 - p0 <= 1:
            if p1 - p0 == 1:
                _polygon_bytes(chunks, ring_off, vert_off, xy_bytes, p0)
            else:
                chunks.append(b"\x01" + struct.pack("<II", POLYGON, 0))
        else:
            chunks.append(b"\x01" + struct.pack("<II", MULTIPOLYGON, p1 - p0))
            for p in range(p0, p1):
                _polygon_bytes(chunks, ring_off, vert_off, xy_bytes, p)
        out.append(b"".join(chunks))
    return pa.array(out, type=pa.binary())


class _Builder:
    def __init__(self):
        self.kind, self.valid = [], []
        self.part_off, self.ring_off, self.vert_off = [0], [0], [0]
        self.coords: list[np.ndarray] = []
        self.n_vert = 0

    def null(self):
        self.kind.append(None)
        self.valid.append(False)
        self.part_off.append(self.part_off[-1])

    def polygon(self, buf: bytes, pos: int) -> int:
        order = "<" if buf[pos] == 1 else ">"
        (typ,) = struct.unpack_from(order + "I", buf, pos + 1)
        if typ != POLYGON:
            raise ValueError(f"expected a polygon, found WKB type {typ}")
        (n_rings,) = struct.unpack_from(order + "I", buf, pos + 5)
        pos += 9
        for _ in range(n_rings):
            (n_pts,) = struct.unpack_from(order + "I", buf, pos)
            pos += 4
            c = np.frombuffer(buf, dtype=order + "f8", count=2 * n_pts, offset=pos)
            self.coords.append(c)
            self.n_vert += n_pts
            self.vert_off.append(self.n_vert)
            pos += 16 * n_pts
        self.ring_off.append(len(self.vert_off) - 1)
        return pos

    def geometry(self, buf: bytes):
        order = "<" if buf[0] == 1 else ">"
        (typ,) = struct.unpack_from(order + "I", buf, 1)
        if typ == POLYGON:
            (n_rings,) = struct.unpack_from(order + "I", buf, 5)
            if n_rings:
                self.polygon(buf, 0)
                self.part_off.append(self.part_off[-1] + 1)
            else:
                self.part_off.append(self.part_off[-1])
            self.kind.append("Polygon")
        elif typ == MULTIPOLYGON:
            (n_parts,) = struct.unpack_from(order + "I", buf, 5)
            pos = 9
            for _ in range(n_parts):
                pos = self.polygon(buf, pos)
            self.part_off.append(self.part_off[-1] + n_parts)
            self.kind.append("MultiPolygon")
        else:
            raise ValueError(f"unsupported WKB type {typ}")
        self.valid.append(True)

    def finish(self, srid: int) -> pa.Array:
        xy = np.concatenate(self.coords).astype(np.float64) if self.coords else np.empty(0)
        points = pa.StructArray.from_arrays(
            [pa.array(xy[0::2], pa.float64()), pa.array(xy[1::2], pa.float64())], fields=list(_ARROW_POINT)
        )
        verts = pa.ListArray.from_arrays(pa.array(self.vert_off, pa.int32()), points)
        rings = pa.ListArray.from_arrays(pa.array(self.ring_off, pa.int32()), verts)
        polys = pa.ListArray.from_arrays(pa.array(self.part_off, pa.int32()), rings)
        mask = pa.array([not v for v in self.valid], pa.bool_())
        n = len(self.valid)
        return pa.StructArray.from_arrays(
            [pa.array(self.kind, pa.string()), pa.array([srid] * n, pa.int32()), polys],
            fields=list(ARROW_GEOM),
            mask=mask,
        )


def decode_column(wkb: pa.Array, srid: int = 2056) -> pa.Array:
    """Geometries from WKB bytes, tagged with ``srid``; NULL stays NULL."""
    b = _Builder()
    for value in wkb.to_pylist():
        if value is None:
            b.null()
        else:
            b.geometry(value)
    return b.finish(srid)


def _encoder(key: str, geom: str, out: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), encode_column(batch.column(geom))], names=[key, out]
            )

    return run


def _decoder(key: str, col: str, out: str, srid: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), decode_column(batch.column(col), srid)], names=[key, out]
            )

    return run


def wkb_egress(df: DataFrame, key: str, geom: str, out: str = "wkb") -> DataFrame:
    """``(key, wkb)`` for every row: the geometry as well-known binary."""
    schema = T.StructType([df.select(key).schema[key], T.StructField(out, T.BinaryType())])
    return df.select(key, geom).mapInArrow(_encoder(key, geom, out), schema)


def wkb_ingest(df: DataFrame, key: str, col: str, out: str = "wkb_geometry", srid: int = 2056) -> DataFrame:
    """``(key, geometry)`` for every row, decoded from well-known binary."""
    schema = T.StructType([df.select(key).schema[key], T.StructField(out, GEOM)])
    return df.select(key, col).mapInArrow(_decoder(key, col, out, srid), schema)


ship_by_value(sys.modules[__name__])
