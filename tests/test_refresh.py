"""A refresh replaces the whole target or nothing; references and child rows follow their tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.test_migrate import _legacy, _zone_rows
from zoneflow import jobs, schemas
from zoneflow.plans.refresh import refresh_areals, refresh_keeping_edits, refresh_model
from zoneflow.sources.tables import VersionedTables


def _model(store):
    return {n: sorted(map(str, store.read(n).collect())) for n in schemas.MODEL_TABLES}


def test_a_failed_refresh_leaves_the_model_as_it_was(spark, tmp_path):
    store, legacy = VersionedTables(spark, str(tmp_path)), _legacy(spark, _zone_rows())
    refresh_model(spark, legacy, store.root)
    first = _model(store)
    rows = {r.table_name: (r.rows_before, r.rows_after) for r in refresh_model(spark, legacy, store.root).collect()}
    assert _model(store) == first and all(a == b for a, b in rows.values())
    undated = [(*r[:7], None) if r[0] == 4 else r for r in _zone_rows()]
    for run in (lambda x: refresh_model(spark, x, store.root), lambda x: refresh_areals(spark, x["legacy_zone_areal"], store.root)):
        with pytest.raises(Exception, match="rrb_date"):
            run(_legacy(spark, undated))
    assert _model(store) == first and len(list(tmp_path.glob("v=*"))) == 2


def test_areals_alone_leave_the_zones(spark, tmp_path):
    store, legacy = VersionedTables(spark, str(tmp_path)), _legacy(spark, _zone_rows())
    refresh_model(spark, legacy, store.root)
    before = _model(store)
    rows = {r.table_name: tuple(r)[1:] for r in refresh_areals(spark, legacy["legacy_zone_areal"], store.root).collect()}
    after = _model(store)
    assert rows["reserve_areal"] == (1, 1, 1) and rows["areal_document_link"] == (3, 3, 3)
    assert all(after[n] == before[n] for n in ("protection_zone", "sector_area", "zone_document_link"))
    assert set(before["legal_status"]) < set(after["legal_status"]) and rows["legal_document"][1] == 3


def test_edits_outlive_a_refresh(spark, tmp_path):
    store, rows = VersionedTables(spark, str(tmp_path)), _zone_rows()
    refresh_model(spark, _legacy(spark, rows), store.root)
    held = store.snapshot(schemas.MODEL_TABLES)
    drawn = held["protection_zone"].limit(1).withColumns({"t_id": F.lit(900).cast("bigint"), "bemerkungen": F.lit("drawn by hand")})
    edited = held["protection_zone"].withColumn("typ", F.lit("kantonal")).unionByName(drawn)
    # An editor left one link only on the first zone of decree 1999/10.
    zones = {r.bemerkungen: r for r in edited.collect()}
    first = min((z for n, z in zones.items() if n in ("Altdaten-FID: 1-1", "Altdaten-FID: 1-2", "Altdaten-FID: 2-1")), key=lambda z: z.t_id)
    decree = held["legal_document"].where("titel = 'Regierungsratsbeschluss'").select(F.col("t_id").alias("rechtsvorschrift"))
    links = held["zone_document_link"]
    fewer = links.where(F.col("schutzzone") != first.t_id).unionByName(links.where(F.col("schutzzone") == first.t_id).join(decree, "rechtsvorschrift", "left_semi"))
    store.publish({"protection_zone": edited, "zone_document_link": fewer})
    before = _model(store)

    now = [(*r[:5], 1, *r[6:]) if r[0] in (1, 2) else r for r in rows]  # rows 1 and 2 are archived
    like = dict(zip((r[0] for r in rows), rows))
    new = [(20, *like[1][1:]), (21, *like[3][1:6], 77, dt.date(2010, 1, 1)), (22, *like[4][1:6], 77, dt.date(2010, 1, 1))]
    got = {r.table_name: tuple(r)[1:] for r in refresh_keeping_edits(spark, _legacy(spark, now + new), store.root).collect()}
    assert got == {
        "legal_status": (6, 0, 2, 8), "legal_document": (18, 0, 6, 24), "sector_area": (0, 0, 0, 0),
        "protection_zone": (7, 3, 3, 7), "zone_document_link": (16, 7, 5, 14),
        "reserve_areal": (1, 0, 1, 2), "areal_document_link": (3, 0, 3, 6),
    }
    after = _model(store)
    assert set(before["legal_document"]) < set(after["legal_document"]) and set(before["reserve_areal"]) < set(after["reserve_areal"])
    fresh = {r.bemerkungen: r for r in store.read("protection_zone").collect()}
    assert fresh["drawn by hand"].t_id == 900 and fresh["Altdaten-FID: 3-1"] == zones["Altdaten-FID: 3-1"]
    assert [fresh[f"Altdaten-FID: 20-{i}"].astatus for i in (1, 2)] == [first.astatus] * 2
    assert fresh["Altdaten-FID: 21-1"].astatus in {r.t_id for r in store.read("legal_status").where("rechtskraftdatum = '2010-01-01'").collect()}
    keys = [r.t_id for t in store.snapshot(schemas.MODEL_TABLES).values() for r in t.select("t_id").collect()]
    assert len(keys) == len(set(keys))

    version = store.current()
    refresh_keeping_edits(spark, _legacy(spark, now + new), store.root)
    assert store.current() == version and _model(store) == after
    undated = [(23, *like[1][1:7], None)]
    with pytest.raises(Exception, match="rrb_date"):
        refresh_keeping_edits(spark, _legacy(spark, now + undated), store.root)
    assert store.current() == version


def test_a_snapshot_holds_one_state_of_all_tables(spark, tmp_path):
    store = VersionedTables(spark, str(tmp_path))
    assert store.snapshot(schemas.MODEL_TABLES) == {}
    link = lambda n: spark.createDataFrame([(n, n, n)], schemas.ZONE_DOCUMENT_LINK)
    names = ("zone_document_link", "areal_document_link")
    areal = lambda n: link(n).withColumnRenamed("schutzzone", "areal")
    store.publish(dict(zip(names, (link(1), areal(1)))))
    old = store.snapshot(names)
    store.publish(dict(zip(names, (link(2), areal(2)))))
    store.publish({"zone_document_link": link(3)})
    assert [old[n].first().t_id for n in names] == [1, 1]
    assert [store.snapshot(names)[n].first().t_id for n in names] == [3, 2]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_references_and_children_match_their_tables(spark, data_dir, scale):
    root = str(data_dir / scale)
    known = {r.t_id for r in spark.read.parquet(f"{root}/legal_document.parquet").collect()}
    refs = spark.read.parquet(f"{root}/document_reference.parquet").collect()
    want = sorted((r.t_id, r.ursprung, r.hinweis) for r in refs if {r.ursprung, r.hinweis} <= known)
    got = jobs.related_documents(spark, root).collect()
    assert sorted((r.reference, r.document, r.related) for r in got if r.direction == "note") == want
    assert sorted((r.reference, r.related, r.document) for r in got if r.direction == "origin") == want
    texts = [r for r in spark.read.parquet(f"{root}/localised_text.parquet").collect() if r.parent_document in known]
    nested = jobs.nest_children(spark, root).collect()
    assert {r.t_id for r in nested} == known
    assert sorted(t.t_id for r in nested for t in r.texts) == sorted(t.t_id for t in texts)
