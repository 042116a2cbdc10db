"""Transfer documents, and edits held against a migration, on small rows and on the given tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.geometry_cases import EMPTY, multipolygon, polygon, square
from zoneflow import jobs, schemas
from zoneflow.plans import edits, reports
from zoneflow.sources import transfer_xml
from zoneflow.sources.tables import conform, read_tables


def head(body):
    return f'<TRANSFER><HEADERSECTION SENDER="a"/><!-- x --><DATASECTION><BASKET BID="1">{body}'


def test_complete_objects_of_documents_in_any_state(spark):
    doc = '<legal_document TID="{}"><titel>{}</titel><gemeinde> 7 </gemeinde><dokument>aGk=</dokument></legal_document>'
    files = [
        (1, head(doc.format(5, "old") + doc.format(6, "<![CDATA[a < b & </titel>]]>") + "<other TID='1'/>")),
        (2, head(doc.format(5, "caf&#233; &amp; &#x42;") + '<legal_document TID="8"><titel>cut o')),
        (3, head(doc.format(9, "first") + doc.format(9, "") + "</wrong>" + doc.format(10, "behind an error"))),
        (4, None), (5, ""), (6, "no xml"),
    ]
    found = transfer_xml.latest(transfer_xml.read_objects(spark.createDataFrame(files, "file_no bigint, content string")))
    rows = {r.t_id: r for r in transfer_xml.to_table(found, "legal_document").collect()}
    assert {k: r.titel for k, r in rows.items()} == {5: "café & B", 6: "a < b & </titel>", 9: ""}
    assert rows[5].gemeinde == 7 and bytes(rows[5].dokument) == b"hi" and rows[5].art is None


@pytest.mark.parametrize("size", [20_000, 1 << 24])
def test_exported_documents_are_read_back_alike(spark, data_dir, size):
    model = read_tables(spark, str(data_dir / "odd"), schemas.MODEL_TABLES)
    docs = transfer_xml.documents(model, size).cache()
    assert docs.count() > 20 or size > 20_000
    found = transfer_xml.latest(transfer_xml.read_objects(docs)).cache()
    for name in schemas.MODEL_TABLES:
        want = Counter(map(repr, model[name].where("t_id is not null").distinct().collect()))
        assert Counter(map(repr, transfer_xml.to_table(found, name).collect())) == want


def test_delivered_documents_fill_the_model(spark, data_dir):
    got = {r.table_name: r for r in jobs.xml_transfer_import(spark, str(data_dir / "sf0.01")).collect()}
    assert got["legal_document"].rows > 0 and all(r.rows <= r.objects for r in got.values())


def test_edited_features_beside_migrated_ones(spark, data_dir):
    root = str(data_dir / "sf0.01")
    legacy = read_tables(spark, root, schemas.LEGACY_TABLES)
    fresh = edits.with_lineage(edits.migrated_features(legacy)).where("feature_table = 'protection_zone'")
    zones = fresh.orderBy("lineage").limit(4).collect()
    row = lambda t_id, r, **new: {"t_id": t_id, **(r.asDict(recursive=True) | new)}
    edited = [row(1, zones[0]), row(2, zones[1], typ=None), row(3, zones[1]), row(4, zones[2], bemerkungen=zones[2].bemerkungen + "0"),
              row(5, zones[3], bemerkungen=None), row(6, zones[3], bemerkungen=zones[3].bemerkungen + " edited")]
    held = conform(spark.createDataFrame(edited, "t_id bigint, bemerkungen string, typ string, istaltrechtlich boolean, geometrie " + schemas.GEOM.simpleString()), schemas.PROTECTION_ZONE)
    model = {n: held if n == "protection_zone" else spark.createDataFrame([], s) for n, s in schemas.MODEL_TABLES.items()}
    rows = edits.refresh_differences(legacy, model).collect()
    assert {r.t_id: r.change for r in rows if r.t_id} == {1: "same", 2: "overwritten", 3: "same", 4: "lost", 5: "lost", 6: "overwritten"}
    total = edits.migrated_features(legacy).count()
    assert sum(r.change == "added" for r in rows) == total - 3 and len(rows) == total - 3 + 6


def test_texts_of_the_same_decree_are_restored(spark):
    docs = [(1, "Regierungsratsbeschluss", "A", "u", "7"), (2, "Plan", "P", None, None), (3, "Plan", "P", None, None), (4, "Reglement", "R", "x", None),
            (5, "Reglement", "r", "x", None), (6, "Bild", None, None, None)]
    document = spark.createDataFrame(docs, "t_id bigint, titel string, offiziellertitel string, textimweb string, offiziellenr string").withColumn("publiziertab", F.lit("1999-02-03").cast("date"))
    links = spark.createDataFrame([(i, i, 50) for i in range(1, 7)], schemas.ZONE_DOCUMENT_LINK)
    model = {"legal_document": conform(document, schemas.LEGAL_DOCUMENT), "zone_document_link": links, "areal_document_link": spark.createDataFrame([], schemas.AREAL_DOCUMENT_LINK)}
    new = [(f, "1999$7", t) for f, t in [("zone", "Regierungsratsbeschluss"), ("zone", "Plan"), ("zone", "Reglement"), ("zone", "Bild"), ("areal", "Plan")]]
    migrated = spark.createDataFrame(new, "family string, rrb_id string, titel string").withColumns({"offiziellertitel": F.lit(None).cast("string"), "textimweb": F.lit(None).cast("string")})
    got = {(r.family, r.titel): (r.offiziellertitel, r.textimweb, r.outcome) for r in edits.restore_document_texts(migrated, model).collect()}
    assert got == {("zone", "Regierungsratsbeschluss"): ("A", "u", "restored"), ("zone", "Plan"): ("P", None, "restored"), ("zone", "Reglement"): (None, None, "ambiguous"),
                   ("zone", "Bild"): (None, None, "missing"), ("areal", "Plan"): (None, None, "missing")}


def test_register_counts_features_once(spark):
    towns = spark.createDataFrame([(1, "West", 11, polygon(square(0, 0, 10, 10))), (2, "East", 12, polygon(square(10, 0, 20, 10)))], schemas.MUNICIPALITY)
    shapes = lambda rows, schema: conform(spark.createDataFrame(rows, "t_id bigint, geometrie " + schemas.GEOM.simpleString()), schema)
    link = lambda rows, schema: spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], schema)
    model = {
        "protection_zone": shapes([(21, polygon(square(8, 1, 10, 2))), (22, multipolygon([square(1, 1, 2, 2)])), (23, EMPTY)], schemas.PROTECTION_ZONE),
        "reserve_areal": shapes([(21, polygon(square(15, 1, 16, 2)))], schemas.RESERVE_AREAL),
        "legal_document": conform(spark.createDataFrame([(31, "a"), (32, "b")], "t_id bigint, titel string"), schemas.LEGAL_DOCUMENT),
        "zone_document_link": link([(31, 21), (31, 21), (31, 22), (32, 23), (99, 21), (None, 21), (31, None)], schemas.ZONE_DOCUMENT_LINK),
        "areal_document_link": link([(31, 21)], schemas.AREAL_DOCUMENT_LINK),
    }
    got = {(r.municipality, r.document): (r.n_zones, r.n_areals) for r in reports.municipality_document_register(model, towns).collect()}
    assert got == {(1, 31): (2, 0), (2, 31): (1, 1)}


def test_decree_export_is_returned_in_order(spark, data_dir):
    rows = [(r.rrb_nr, r.titel) for r in jobs.decree_export(spark, str(data_dir / "sf0.01")).collect()]
    last = lambda v: (v is None, (v or "").encode())
    assert rows and rows == sorted(rows, key=lambda r: (last(r[0]), last(r[1])))


def test_migrated_documents_keep_their_number(spark, data_dir):
    root = str(data_dir / "sf0.01")
    got = jobs.restore_document_texts(spark, root)
    assert got.count() == jobs.decree_documents(spark, root).count() and got.where("outcome is null").isEmpty()
