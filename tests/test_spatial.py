"""Spatial predicate and join: hand-worked shapes, closed forms and brute force."""

import itertools

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.geometry_cases import EMPTY, multipolygon, polygon, ring, square
from zoneflow.operators.exact import intersects_column
from zoneflow.operators.spatial import spatial_join
from zoneflow.schemas import GEOM

BASE = polygon(square(0, 0, 10, 10), square(4, 4, 6, 6))

# Shapes against the square (0,0)-(10,10) with the hole (4,4)-(6,6).
CASES = [
    ("contained", polygon(square(1, 1, 2, 2)), True),
    ("containing", polygon(square(-5, -5, 15, 15)), True),
    ("crossing without vertex inside", polygon(square(-1, 1, 11, 2)), True),
    ("sharing part of an edge", polygon(square(10, 2, 12, 4)), True),
    ("sharing one corner", polygon(square(10, 10, 12, 12)), True),
    ("in the hole touching its rim", polygon(square(4, 4, 5, 5)), True),
    ("strictly in the hole", polygon(square(4.5, 4.5, 5.5, 5.5)), False),
    ("only the boxes overlap", polygon(ring([(9, 12), (12, 9), (12, 12)])), False),
    ("vertex on an edge", polygon(ring([(10, 5), (12, 5), (12, 7)])), True),
    ("apart", polygon(square(11, 11, 12, 12)), False),
    ("second part inside", multipolygon([square(20, 20, 21, 21)], [square(1, 1, 2, 2)]), True),
    ("null", None, False),
    ("empty", EMPTY, False),
]


@pytest.mark.parametrize("name,shape,expected", CASES, ids=[c[0] for c in CASES])
def test_hand_worked_shapes(name, shape, expected):
    a = pa.array([BASE], type=pa.struct([("kind", pa.string()), ("srid", pa.int32()),
                                         ("polys", pa.list_(pa.list_(pa.list_(pa.struct([("x", pa.float64()), ("y", pa.float64())])))))]))
    b = pa.array([shape], type=a.type)
    assert bool(intersects_column(a, b)[0]) is expected
    assert bool(intersects_column(b, a)[0]) is expected


def _rect_meets(r, s):
    return r[0] <= s[2] and s[0] <= r[2] and r[1] <= s[3] and s[1] <= r[3]


def _tri_meets_square(x, y, w, a, b, size):
    """Closed form for the right triangle (x,y),(x+w,y),(x,y+w) against a square of side ``size``."""
    if not (x <= a + size and x + w >= a and y <= b + size and y + w >= b):
        return False
    return (max(a, x) - x) + (max(b, y) - y) <= w


coord = st.integers(min_value=-20, max_value=20)


@settings(max_examples=150, deadline=None)
@given(coord, coord, st.integers(1, 10), st.integers(1, 10), coord, coord, st.integers(1, 10), st.integers(1, 10))
def test_rectangles_match_closed_form(x0, y0, w0, h0, x1, y1, w1, h1):
    r, s = (x0, y0, x0 + w0, y0 + h0), (x1, y1, x1 + w1, y1 + h1)
    a = pa.array([polygon(square(*r))])
    b = pa.array([polygon(square(*s))])
    assert bool(intersects_column(a, b)[0]) == _rect_meets(r, s)


@settings(max_examples=150, deadline=None)
@given(coord, coord, st.integers(1, 10), coord, coord, st.integers(1, 10))
def test_triangles_match_closed_form(x, y, w, a, b, size):
    tri = pa.array([polygon(ring([(x, y), (x + w, y), (x, y + w)]))])
    sq = pa.array([polygon(square(a, b, a + size, b + size))])
    expected = _tri_meets_square(x, y, w, a, b, size)
    assert bool(intersects_column(tri, sq)[0]) == expected
    assert bool(intersects_column(sq, tri)[0]) == expected


def _frame(spark, rows, key):
    return spark.createDataFrame(rows, f"{key} bigint, g {GEOM.simpleString()}")


@pytest.mark.parametrize("cell", [0.7, 3.0, 25.0])
@pytest.mark.parametrize("broadcast", [True, False])
def test_join_equals_brute_force(spark, cell, broadcast):
    left = [(i, s) for i, (_, s, _) in enumerate(CASES)] + [(100, BASE), (101, polygon(square(30, 30, 31, 31)))]
    right = [(1, BASE), (2, polygon(square(9, 9, 40, 40))), (3, polygon(square(-3, -3, -1, -1))), (4, None), (5, EMPTY)]
    got = {
        (r["l"], r["r"])
        for r in spatial_join(_frame(spark, left, "l"), _frame(spark, right, "r").withColumnRenamed("g", "h"),
                              "g", "h", cell_size=cell, broadcast_right=broadcast).collect()
    }
    t = pa.array([g for _, g in left], type=pa.array([BASE]).type)
    expected = set()
    for (li, lg), (ri, rg) in itertools.product(left, right):
        if intersects_column(pa.array([lg], type=t.type), pa.array([rg], type=t.type))[0]:
            expected.add((li, ri))
    assert got == expected
    assert (100, 1) in got and (101, 2) in got


def test_join_is_symmetric(spark):
    left = [(i, s) for i, (_, s, _) in enumerate(CASES)]
    right = [(1, BASE), (2, polygon(square(9, 9, 40, 40)))]
    lr = {(r["l"], r["r"]) for r in spatial_join(_frame(spark, left, "l"), _frame(spark, right, "r").withColumnRenamed("g", "h"), "g", "h").collect()}
    rl = {(r["l"], r["r"]) for r in spatial_join(_frame(spark, right, "r"), _frame(spark, left, "l").withColumnRenamed("g", "h"), "g", "h").collect()}
    assert lr == rl


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_join_on_tables_equals_brute_force(spark, data_dir, folder):
    from zoneflow.jobs import feature_municipality_intersections
    from zoneflow.sources.tables import read_table

    root = str(data_dir / folder)
    got = {(r[0], r[1], r[2]) for r in feature_municipality_intersections(spark, root).collect()}
    feats = []
    for t in ("protection_zone", "reserve_areal", "sector_area"):
        feats += [(t, r["t_id"], r["geometrie"]) for r in read_table(spark, root, t).select("t_id", "geometrie").collect()]
    muni = read_table(spark, root, "municipality").select("t_id", "geometrie").collect()
    geom_type = read_table(spark, root, "municipality").select(F.col("geometrie")).toArrow().schema.field(0).type

    def arr(g):
        return pa.array([g.asDict(recursive=True) if g is not None else None], type=geom_type)

    def box(g):
        pts = [v for part in (g.polys or []) for r in part for v in r] if g is not None else []
        return (min(v.x for v in pts), min(v.y for v in pts), max(v.x for v in pts), max(v.y for v in pts)) if pts else None

    muni_boxes = [(m, box(m["geometrie"])) for m in muni]
    expected = set()
    for t, fid, g in feats:
        fb = box(g)
        if fb is None:
            continue
        for m, mb in muni_boxes:
            # boxes that do not overlap cannot meet; every other pair gets the exact test
            if mb and fb[0] <= mb[2] and mb[0] <= fb[2] and fb[1] <= mb[3] and mb[1] <= fb[3]:
                if intersects_column(arr(g), arr(m["geometrie"]))[0]:
                    expected.add((t, fid, m["t_id"]))
    assert got == expected


def test_join_plan_has_no_cartesian_product(spark, capsys):
    left = _frame(spark, [(1, BASE)], "l")
    right = _frame(spark, [(2, BASE)], "r").withColumnRenamed("g", "h")
    for broadcast in (True, False):
        spatial_join(left, right, "g", "h", cell_size=5.0, broadcast_right=broadcast).explain()
        plan = capsys.readouterr().out
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "MapInArrow" in plan and ("BroadcastHashJoin" in plan) == broadcast


@pytest.mark.parametrize("broadcast", [True, False])
def test_join_with_shapes_on_coarser_grid_levels(spark, broadcast):
    # with cells of 0.5, boxes of 100 live one level up and boxes of 1000 two levels up
    left = [(1, polygon(square(0, 0, 1, 1))), (2, polygon(square(-50, -50, 50, 50))),
            (3, polygon(square(-500, -500, 500, 500), square(-400, -400, 400, 400))),
            (4, polygon(square(450, 0, 451, 1))), (5, polygon(square(200, 200, 201, 201))),
            (6, polygon(ring([(-600, 0), (600, 1), (-600, 2)])))]
    right = [(10, polygon(square(0.5, 0.5, 2, 2))), (11, polygon(square(-300, -300, 300, 300))),
             (12, polygon(square(-2000, -2000, 2000, 2000), square(-1000, -1000, 1000, 1000))),
             (13, polygon(square(449, -1, 452, 0))), (14, polygon(square(199, 199, 200, 200)))]
    got = {
        (r["l"], r["r"])
        for r in spatial_join(_frame(spark, left, "l"), _frame(spark, right, "r").withColumnRenamed("g", "h"),
                              "g", "h", cell_size=0.5, broadcast_right=broadcast).collect()
    }
    t = pa.array([BASE]).type
    expected = {
        (li, ri)
        for (li, lg), (ri, rg) in itertools.product(left, right)
        if intersects_column(pa.array([lg], type=t), pa.array([rg], type=t))[0]
    }
    assert got == expected
    assert {(2, 10), (2, 11), (4, 13), (5, 14), (6, 11)} <= got
    assert (3, 11) not in got and (1, 12) not in got  # strictly inside a hole


def test_shuffle_path_equals_broadcast_path_on_tables(spark, data_dir):
    from zoneflow.plans import reports
    from zoneflow.schemas import MODEL_TABLES
    from zoneflow.sources.tables import read_table, read_tables

    root = str(data_dir / "sf0.01")
    model = read_tables(spark, root, MODEL_TABLES)
    mun = read_table(spark, root, "municipality")
    broadcast = reports.feature_municipality_intersections(model, mun, broadcast_right=True)
    shuffled = reports.feature_municipality_intersections(model, mun, broadcast_right=False, cell_size=3000.0)
    assert broadcast.count() == shuffled.count() > 0
    assert broadcast.exceptAll(shuffled).count() == 0


def _hull(points):
    """Convex hull (monotone chain), counter-clockwise, without repeating the first point."""
    pts = sorted(set(points))
    if len(pts) <= 2:
        return pts

    def cross(o, a, b):
        return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])

    lower, upper = [], []
    for p in pts:
        while len(lower) >= 2 and cross(lower[-2], lower[-1], p) <= 0:
            lower.pop()
        lower.append(p)
    for p in reversed(pts):
        while len(upper) >= 2 and cross(upper[-2], upper[-1], p) <= 0:
            upper.pop()
        upper.append(p)
    return lower[:-1] + upper[:-1]


def _convex_meet(a, b):
    """Separating-axis test for closed convex polygons, in exact integers."""
    for poly in (a, b):
        for i in range(len(poly)):
            (x1, y1), (x2, y2) = poly[i], poly[(i + 1) % len(poly)]
            nx, ny = y2 - y1, x1 - x2
            pa = [nx * x + ny * y for x, y in a]
            pb = [nx * x + ny * y for x, y in b]
            if max(pa) < min(pb) or max(pb) < min(pa):
                return False
    return True


point = st.tuples(st.integers(-12, 12), st.integers(-12, 12))


@settings(max_examples=300, deadline=None)
@given(st.lists(point, min_size=3, max_size=8), st.lists(point, min_size=3, max_size=8))
def test_convex_polygons_match_separating_axes(pa_pts, pb_pts):
    a, b = _hull(pa_pts), _hull(pb_pts)
    if len(a) < 3 or len(b) < 3:
        return
    ga = pa.array([polygon(ring(a))])
    gb = pa.array([polygon(ring(b))], type=ga.type)
    expected = _convex_meet(a, b)
    assert bool(intersects_column(ga, gb)[0]) == expected
    assert bool(intersects_column(gb, ga)[0]) == expected
