"""WKB and XML round trips are lossless."""

import datetime as dt
import struct

import pyarrow as pa
from pyspark.sql import functions as F

from tests.geometry_cases import EMPTY, multipolygon, polygon, square
from zoneflow import schemas
from zoneflow.sources import wkb, xml


def test_wkb_layout_little_endian():
    g = pa.array([polygon(square(0, 0, 1, 1)), EMPTY, None, multipolygon([square(0, 0, 1, 1)])])
    out = wkb.encode_column(g).to_pylist()
    assert out[0][:9] == b"\x01" + struct.pack("<II", 3, 1)
    assert struct.unpack_from("<I", out[0], 9)[0] == 5 and len(out[0]) == 13 + 5 * 16
    assert out[1] == b"\x01" + struct.pack("<II", 3, 0)
    assert out[2] is None
    assert out[3][:9] == b"\x01" + struct.pack("<II", 6, 1) and out[3][9:18] == b"\x01" + struct.pack("<II", 3, 1)


def test_wkb_decodes_big_endian():
    ring = [(0.0, 0.0), (1.0, 0.0), (0.0, 1.0), (0.0, 0.0)]
    poly = b"\x00" + struct.pack(">III", 3, 1, len(ring)) + b"".join(struct.pack(">dd", x, y) for x, y in ring)
    multi = b"\x00" + struct.pack(">II", 6, 1) + poly
    got = wkb.decode_column(pa.array([poly, multi, None], pa.binary())).to_pylist()
    assert got[0]["kind"] == "Polygon" and got[1]["kind"] == "MultiPolygon" and got[2] is None
    assert [(p["x"], p["y"]) for p in got[0]["polys"][0][0]] == ring
    assert got[1]["polys"] == got[0]["polys"] and got[0]["srid"] == 2056


def test_wkb_round_trip_on_odd_rows(spark, data_dir):
    from zoneflow.jobs import wkb_round_trip
    from zoneflow.sources.tables import read_table

    root = str(data_dir / "odd")
    src = read_table(spark, root, "legacy_zone_areal").select("ogc_fid", "wkb_geometry")
    back = wkb_round_trip(spark, root)
    expected = src.select(
        "ogc_fid",
        F.when(F.col("wkb_geometry").isNotNull(), F.struct(
            F.when((F.col("wkb_geometry.kind") == "Polygon") & (F.coalesce(F.size("wkb_geometry.polys"), F.lit(0)) <= 1),
                   F.lit("Polygon")).otherwise(F.lit("MultiPolygon")).alias("kind"),
            F.lit(2056).alias("srid"), F.col("wkb_geometry.polys").alias("polys"))).cast(schemas.GEOM).alias("wkb_geometry"),
    )
    assert back.count() == src.count()
    assert back.exceptAll(expected).count() == 0


def test_xml_round_trip_keeps_nulls_spaces_and_empty_lists(spark, tmp_path):
    # Made-up documents for the test: odd text, an empty string, NULLs and a binary payload.
    docs = spark.createDataFrame(
        [(1, "Rechtsvorschrift", " padded  ", "", "", "1 ", "SO", 5, dt.date(1999, 3, 1), "inKraft", "https://ä.example/x", b"\x00\x01"),
         (2, None, "a b", "zero​width", None, None, None, None, None, None, None, b""),
         (3, "<&>", "'\"", "über", None, None, None, None, dt.date(9999, 1, 1), None, "  ", None)],
        schemas.LEGAL_DOCUMENT)
    zones = spark.createDataFrame(
        [(1, None, polygon(square(2600000.123, 1200000.1, 2600001.7, 1200002.9)), "n", "de", "S1", None, None, True, 7),
         (2, "", EMPTY, None, None, None, None, None, None, None),
         (3, None, None, None, None, None, None, None, False, None),
         (4, None, {"kind": "Polygon", "srid": 2056, "polys": [[[], [{"x": 0.1, "y": 1 / 3}]]]}, None, None, None, None, None, None, 1)],
        schemas.PROTECTION_ZONE)
    folder = str(tmp_path / "xml")
    for name, df in (("legal_document", docs), ("protection_zone", zones)):
        xml.write_table(df, name, xml.table_folder(folder, name))
        back = xml.read_table(spark, name, xml.table_folder(folder, name))
        row = xml.compare(name, df, back).first()
        assert (row.rows_written, row.rows_read, row.rows_unmatched) == (3 if name == "legal_document" else 4,) * 2 + (0,)
