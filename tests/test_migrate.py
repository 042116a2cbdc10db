"""Migration on hand-worked legacy rows and its laws on the test tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.geometry_cases import EMPTY, multipolygon, polygon, square
from zoneflow import schemas
from zoneflow.functions.text import UNMAPPED_ZONE
from zoneflow.operators import documents as docs_ops
from zoneflow.plans.migrate import migrate
from zoneflow.sources.tables import read_tables


def _zone_rows():
    one = [square(0, 0, 1, 1)]
    two = multipolygon([square(0, 0, 1, 1)], [square(2, 2, 3, 3)])
    d = dt.date
    # ogc_fid, geometry, zone, archive, rrbnr, rrb_date
    rows = [
        (1, two, "GZ1", 0, 10, d(1999, 3, 1)),
        (2, multipolygon(one), "GZ2B", 0, 10, d(1999, 6, 1)),
        (3, multipolygon(one), " GZ3 ", 0, 10, d(2001, 1, 1)),
        (4, multipolygon(one), "SARE", 0, 10, d(1999, 3, 1)),
        (5, multipolygon(one), "SARE ", 0, 11, d(2000, 12, 31)),
        (6, multipolygon(one), None, 0, 12, d(2005, 1, 1)),
        (7, multipolygon(one), "GZ1", 1, 13, d(2005, 1, 1)),
        (8, EMPTY, "GZ2", 0, 14, d(2005, 1, 1)),
        (9, multipolygon(one), "GZ3", 0, None, d(2006, 1, 1)),
    ]
    return [(f, g, z, d(2020, 1, 1), d(9999, 1, 1), a, nr, rd) for f, g, z, a, nr, rd in rows]


def _legacy(spark, zone_rows):
    return {
        "legacy_zone_areal": spark.createDataFrame(zone_rows, schemas.LEGACY_ZONE_AREAL),
        "legacy_inflow_sector": spark.createDataFrame([], schemas.LEGACY_INFLOW_SECTOR),
        "legacy_protection_sector": spark.createDataFrame([], schemas.LEGACY_PROTECTION_SECTOR),
    }


@pytest.fixture(scope="module")
def hand_worked(spark):
    return migrate(_legacy(spark, _zone_rows()))


def test_hand_worked_counts(hand_worked):
    t = {k: v.count() for k, v in hand_worked.model_tables().items()}
    assert t == {
        "legal_status": 6, "reserve_areal": 1, "protection_zone": 6, "legal_document": 18,
        "sector_area": 0, "areal_document_link": 3, "zone_document_link": 18,
    }
    assert hand_worked.next_id == 53


def test_hand_worked_zones(hand_worked):
    zones = {(r.ogc_fid, r.partindex): r for r in hand_worked.zones.features.collect()}
    assert set(zones) == {(1, 1), (1, 2), (2, 1), (3, 1), (5, 1), (9, 1)}
    assert zones[(1, 1)].typ == "S1" and zones[(1, 2)].bemerkungen == "Altdaten-FID: 1-2"
    assert zones[(2, 1)].typ == "S2" and zones[(2, 1)].istaltrechtlich
    assert zones[(3, 1)].typ == "S3" and not zones[(3, 1)].istaltrechtlich
    assert zones[(5, 1)].typ == UNMAPPED_ZONE and zones[(5, 1)].istaltrechtlich
    assert zones[(9, 1)].rrb_id == "2006"
    assert zones[(1, 1)].astatus == zones[(2, 1)].astatus != zones[(3, 1)].astatus
    assert zones[(1, 1)].geometrie.kind == "Polygon" and zones[(1, 1)].geometrie.srid == 2056


def test_hand_worked_status_and_documents(hand_worked):
    status = {(r.family, r.rrb_id): r for r in hand_worked.zones.status.unionByName(hand_worked.areals.status).collect()}
    assert status[("zone", "1999$10")].rechtskraftdatum == dt.date(1999, 6, 1)
    assert status[("areal", "1999$10")].rechtskraftdatum == dt.date(1999, 3, 1)
    assert ("zone", "2005$14") in status
    docs = hand_worked.zones.documents.filter(F.col("rrb_id") == "2005$14").collect()
    assert sorted((d.kind, d.art, d.titel, d.offiziellenr) for d in docs) == [
        (1, "Rechtsvorschrift", "Regierungsratsbeschluss", "14"),
        (2, "Rechtsvorschrift", "Schutzzonenreglement", None),
        (3, "Hinweis", "Schutzzonenplan", None),
    ]


def test_hand_worked_decree_export(hand_worked):
    t = hand_worked.model_tables()
    rows = docs_ops.decree_export(t["zone_document_link"], t["legal_document"]).collect()
    assert len(rows) == 12
    assert [r.rrb_nr for r in rows][:3] == ["1999/10"] * 3
    assert [r.titel for r in rows][:3] == ["Regierungsratsbeschluss", "Schutzzonenplan", "Schutzzonenreglement"]


def test_links_point_at_own_family_and_decree(hand_worked):
    t = hand_worked.model_tables()
    links = hand_worked.zones.links.join(
        hand_worked.zones.documents.select(F.col("t_id").alias("rechtsvorschrift"), F.col("rrb_id").alias("doc_rrb"), "kind"),
        ["rechtsvorschrift", "kind"],
    )
    assert links.count() == 18 and links.filter(F.col("rrb_id") != F.col("doc_rrb")).count() == 0
    areal_docs = {r.t_id for r in hand_worked.areals.documents.collect()}
    assert {r.rechtsvorschrift for r in t["areal_document_link"].collect()} <= areal_docs


def test_null_decree_date_fails(spark):
    rows = _zone_rows() + [(10, multipolygon([square(0, 0, 1, 1)]), "GZ1", dt.date(2020, 1, 1), dt.date(9999, 1, 1), 0, 99, None)]
    with pytest.raises(Exception, match="without rrb_date"):
        migrate(_legacy(spark, rows))


def test_ids_unique_across_tables_and_stable(spark, data_dir):
    legacy = read_tables(spark, str(data_dir / "sf0.01"), schemas.LEGACY_TABLES)
    first = migrate(legacy).model_tables()
    ids = None
    for df in first.values():
        ids = df.select("t_id") if ids is None else ids.unionByName(df.select("t_id"))
    n, distinct, lo, hi = ids.agg(F.count("*"), F.countDistinct("t_id"), F.min("t_id"), F.max("t_id")).first()
    assert n == distinct and lo == 1 and hi == n
    shuffled = {k: v.repartition(7) for k, v in legacy.items()}
    again = migrate(shuffled).model_tables()
    for name in first:
        assert first[name].exceptAll(again[name]).count() == 0


def test_three_documents_per_status_and_links_per_feature(spark, data_dir):
    legacy = read_tables(spark, str(data_dir / "sf0.01"), schemas.LEGACY_TABLES)
    m = migrate(legacy)
    for fam in (m.zones, m.areals):
        per_status = fam.documents.groupBy("rrb_id").count()
        assert per_status.filter(F.col("count") != 3).count() == 0
        assert per_status.count() == fam.n_status
        per_feature = fam.links.groupBy("feature").count()
        assert per_feature.filter(F.col("count") != 3).count() == 0
        assert per_feature.count() == fam.n_features


def test_skip_mode_leaves_undated_rows_out(spark):
    rows = _zone_rows() + [(10, multipolygon([square(0, 0, 1, 1)]), "GZ1", dt.date(2020, 1, 1), dt.date(9999, 1, 1), 0, 99, None)]
    m = migrate(_legacy(spark, rows), missing_dates="skip")
    assert m.zones.n_features == 6 and m.zones.n_status == 5
    assert m.next_id == 53


def test_count_messages(hand_worked):
    from zoneflow.plans.migrate import count_messages

    msgs = count_messages(hand_worked.counts(hand_worked.model_tables()))
    assert "zones: 6 Zeilen in [gszone] eingefuegt." in msgs
    assert "areals: 3 Zeilen in [rechtsvorschriftgwsareal] eingefuegt." in msgs
    assert msgs[0] == "sectors: 0 Zeilen in [gsbereich] eingefuegt."
