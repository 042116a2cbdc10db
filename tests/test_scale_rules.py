"""Results don't depend on settings, repeated attributes, rows of the other family or the size of a shape."""

import datetime as dt
import math

import pyarrow as pa
import pytest

from tests.geometry_cases import multipolygon, polygon, ring, square
from tests.test_migrate import _legacy, _zone_rows
from zoneflow import schemas
from zoneflow.operators.exact import intersects_column
from zoneflow.operators.spatial import spatial_join
from zoneflow.plans.migrate import migrate, migrate_one_family, migrate_sectors
from zoneflow.schemas import GEOM

ONE = multipolygon([square(0, 0, 1, 1)])
OPEN = dt.date(9999, 1, 1)


def _ids(family):
    return sorted((r.ogc_fid, r.partindex, r.t_id, r.astatus) for r in family.features.collect())


def test_ids_do_not_depend_on_the_number_of_partitions(spark):
    found = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("4", "16"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            found.append(_ids(migrate(_legacy(spark, _zone_rows())).zones))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1]


@pytest.mark.parametrize("family", ["zone", "areal"])
def test_a_family_alone_has_the_ids_of_the_full_migration(spark, family):
    full = migrate(_legacy(spark, _zone_rows()))
    alone = migrate_one_family(_legacy(spark, _zone_rows()), family)
    assert _ids(alone) == _ids(full.zones if family == "zone" else full.areals)


@pytest.mark.parametrize("family,stops", [("areal", "zone"), ("zone", "areal")])
def test_an_undated_row_stops_its_own_family_only(spark, family, stops):
    undated = (99, ONE, "SARE" if stops == "areal" else "GZ1", dt.date(2020, 1, 1), OPEN, 0, 15, None)
    legacy = _legacy(spark, [*_zone_rows(), undated])
    assert migrate_one_family(legacy, family).features.count() > 0
    with pytest.raises(Exception, match="rrb_date"):
        migrate_one_family(legacy, stops).features.collect()


def test_sector_codes_filter_and_remark(spark):
    day = dt.date(2020, 1, 1)
    inflow = [(1, ONE, "a", 1.0, "Zo", 0, OPEN, day), (2, ONE, "b", 1.0, "Zu", 0, OPEN, day),
              (3, ONE, "c", 0.5, "Zu", 0, OPEN, day), (4, ONE, "d", 1.0, "Zu", 1, OPEN, day)]
    protection = [(n, ONE, 2000, zone, "x", 1, day, OPEN, 0) for n, zone in ((1, "B"), (2, "O"), (3, "U"))]
    sectors, n = migrate_sectors(
        spark.createDataFrame(inflow, schemas.LEGACY_INFLOW_SECTOR),
        spark.createDataFrame(protection, schemas.LEGACY_PROTECTION_SECTOR),
    )
    rows = sorted((r.source_table, r.ogc_fid, r.typ, r.bemerkungen) for r in sectors.collect())
    assert n == 5 and rows == [
        ("gsab", 1, "UB", "Altdaten-FID (gsab): 1-1"), ("gsab", 2, "Ao", "Altdaten-FID (gsab): 2-1"),
        ("gsab", 3, "Au", "Altdaten-FID (gsab): 3-1"), ("gszustr", 1, "Zo", "Altdaten-FID (gszustr): 1-1"),
        ("gszustr", 2, "Zu", "Altdaten-FID (gszustr): 2-1"),
    ]


@pytest.mark.parametrize("near_first", [True, False])
def test_right_rows_with_equal_attributes_keep_their_own_shapes(spark, near_first):
    shapes = [("A", polygon(square(1, 1, 2, 2))), ("A", polygon(square(3, 3, 4, 4)))]
    left = spark.createDataFrame([(1, polygon(ring([(0, 0), (4, 0), (0, 4)])))], f"id bigint, g {GEOM.simpleString()}")
    right = spark.createDataFrame(shapes if near_first else shapes[::-1], f"name string, h {GEOM.simpleString()}")
    assert [tuple(r) for r in spatial_join(left, right, "g", "h", cell_size=100.0).collect()] == [(1, "A")]


def test_very_long_rings():
    def circle(x, radius, n=100_000):
        return polygon(ring([(x + radius * math.cos(2 * math.pi * i / n), radius * math.sin(2 * math.pi * i / n)) for i in range(n)]))

    vertex = pa.struct([("x", pa.float64()), ("y", pa.float64())])
    kind = pa.struct([("kind", pa.string()), ("srid", pa.int32()), ("polys", pa.list_(pa.list_(pa.list_(vertex))))])
    one = pa.array([circle(0, 10)] * 2, kind)
    other = pa.array([circle(19, 10), circle(21, 10)], kind)
    assert intersects_column(one, other).tolist() == [True, False]
