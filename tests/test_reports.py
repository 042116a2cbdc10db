"""Order, views and laws of the reports that SQL cannot state."""

import json

import pytest

from zoneflow import jobs, schemas
from zoneflow.plans import publication
from zoneflow.sources import tables as io


def test_decree_export_is_ordered_by_label_then_type(spark, data_dir):
    rows = jobs.decree_export(spark, str(data_dir / "sf0.01")).collect()
    keys = [((r.rrb_nr is None, r.rrb_nr or ""), (r.titel is None, r.titel or "")) for r in rows]
    assert rows and keys == sorted(keys)


def test_publication_view_is_the_table_as_json(spark, data_dir):
    root = str(data_dir / "sf0.01")
    table = {r.t_id: r for r in jobs.publication_table(spark, root).collect()}
    view = jobs.publication_view(spark, root)
    assert spark.table(publication.PUBLICATION_VIEW).count() == len(table)
    for r in view.collect():
        docs = json.loads(r.dokumente)
        expected = table[r.t_id].dokumente
        assert [d["t_id"] for d in docs] == [d.t_id for d in expected]
        assert all(set(d) == {"t_id", "art", "titel", "offiziellertitel", "offiziellenr", "publiziertab", "textimweb"}
                   for d in docs)
        for d, e in zip(docs, expected):
            assert d["titel"] == e.titel and d["textimweb"] == e.textimweb
            assert d["publiziertab"] == (e.publiziertab.isoformat() if e.publiziertab else None)


@pytest.mark.parametrize("job", [jobs.publication_table, jobs.zone_publication_view])
def test_published_dates_and_documents_are_those_of_the_model(spark, data_dir, job):
    root = str(data_dir / "sf0.001")
    model = {n: io.read_table(spark, root, n).drop("geometrie").collect() for n in schemas.MODEL_TABLES if n != "sector_area"}
    dates = {r.t_id: r.rechtskraftdatum for r in model["legal_status"]}
    titles = {r.t_id: r.titel for r in model["legal_document"]}
    tables = [("protection_zone", "zone_document_link", "schutzzone")]
    if job is jobs.publication_table:
        tables.append(("reserve_areal", "areal_document_link", "areal"))
    expected = {}
    for features, links, key in tables:
        for f in model[features]:
            linked = sorted({x.rechtsvorschrift for x in model[links] if x[key] == f.t_id} & set(titles))
            expected[f.t_id] = (dates.get(f.astatus), [(d, titles[d]) for d in linked])
    found = job(spark, root).select("t_id", "rechtskraftdatum", "dokumente").collect()
    assert {r.t_id: (r.rechtskraftdatum, [(d.t_id, d.titel) for d in r.dokumente]) for r in found} == expected
    assert any(docs for _, docs in expected.values()) and len(found) == len(expected)


def test_zone_view_wording_and_registration(spark, data_dir):
    view = jobs.zone_publication_view(spark, str(data_dir / "sf0.01"))
    pairs = view.select("istaltrechtlich", "istaltrechtlich_text").distinct().collect()
    words = {(r.istaltrechtlich, r.istaltrechtlich_text) for r in pairs}
    assert words <= {(True, publication.YES), (False, publication.NO), (None, None)}
    assert spark.table(publication.ZONE_VIEW).count() == view.count()
    ids = [r.t_id for r in view.select("t_id").collect()]
    assert len(ids) == len(set(ids))


def test_incomplete_pairs_name_exactly_the_unfinished_municipalities(spark, data_dir):
    root = str(data_dir / "sf0.01")
    pairs = {r.municipality for r in jobs.incomplete_feature_municipalities(spark, root).collect()}
    status = jobs.municipality_status(spark, root).collect()
    assert pairs == {r.t_id for r in status if not r.done}
    assert len({r.aktualisiert_um for r in status}) == 1


def test_migrated_report_equals_brute_force(spark, data_dir):
    import pyarrow as pa

    from zoneflow.operators.exact import intersects_column
    from zoneflow.sources.tables import read_table

    root = str(data_dir / "sf0.001")
    got = {r.t_id: r.done for r in jobs.migrated_municipality_status(spark, root).collect()}
    legacy = read_table(spark, root, "legacy_zone_areal").filter("archive = 0 AND zone IS NOT NULL").collect()
    parts = [{"kind": "Polygon", "srid": 2056, "polys": [p]}
             for r in legacy if r.wkb_geometry is not None
             for p in (r.wkb_geometry.asDict(recursive=True)["polys"] or [])]
    munis = read_table(spark, root, "municipality").select("t_id", "geometrie").collect()
    gtype = read_table(spark, root, "municipality").select("geometrie").toArrow().schema.field(0).type

    def box(g):
        pts = [v for ring in (g["polys"] or []) for r in ring for v in r]
        return (min(v["x"] for v in pts), min(v["y"] for v in pts), max(v["x"] for v in pts), max(v["y"] for v in pts))

    part_boxes = [(p, box(p)) for p in parts]
    for m in munis:
        mg = m.geometrie.asDict(recursive=True)
        mb = box(mg)
        hit = any(
            b[0] <= mb[2] and mb[0] <= b[2] and b[1] <= mb[3] and mb[1] <= b[3]
            and intersects_column(pa.array([p], type=gtype), pa.array([mg], type=gtype))[0]
            for p, b in part_boxes
        )
        assert got[m.t_id] == (not hit), m.t_id
