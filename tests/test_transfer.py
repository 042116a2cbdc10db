"""Promotion and staging are full refreshes: a rerun leaves the same tables."""

from zoneflow import schemas
from zoneflow.plans import transfer
from zoneflow.sources import tables as io


def test_promote_twice_replaces_the_first_copy(spark, data_dir, tmp_path):
    root = str(data_dir / "sf0.001")
    model = io.read_tables(spark, root, schemas.MODEL_TABLES)
    target = str(tmp_path / "edit")
    first = transfer.promote(spark, model, target).first().next_id
    second = transfer.promote(spark, model, target).first().next_id
    assert first == second
    for name, df in model.items():
        copied = io.VersionedTables(spark, target).read(name)
        assert copied.count() == df.count()
        assert copied.exceptAll(df).count() == 0


def test_extract_rerun_gives_same_staging(spark, data_dir, tmp_path):
    root = str(data_dir / "sf0.001")
    legacy = io.read_tables(spark, root, schemas.LEGACY_TABLES)
    staging = str(tmp_path / "staging")
    once = transfer.extract_legacy(spark, legacy, staging).collect()
    twice = transfer.extract_legacy(spark, legacy, staging).collect()
    assert sorted(map(repr, once)) == sorted(map(repr, twice))
    kinds = {r.wkb_geometry.kind for r in twice if r.wkb_geometry is not None}
    assert kinds == {"MultiPolygon"}


def test_versions_are_published_together_or_not_at_all(spark, tmp_path):
    store = io.VersionedTables(spark, str(tmp_path / "model"))
    assert store.current() is None
    rows = spark.createDataFrame([(1, "inKraft", None, None, None, None, None)], schemas.LEGAL_STATUS)
    first = store.begin()
    store.write(first, "legal_status", rows)
    store.commit(first, ["legal_status"])
    assert store.current() == first
    # a run that stops after writing but before committing stays invisible
    second = store.begin()
    store.write(second, "legal_status", rows.unionByName(rows))
    assert store.current() == first
    assert store.read("legal_status").count() == 1
    store.commit(second, ["legal_status"])
    assert store.current() == second and store.read("legal_status").count() == 2


def test_created_and_cleared_tables_are_empty(spark, tmp_path):
    store = io.VersionedTables(spark, str(tmp_path / "model"))
    tables = {n: schemas.MODEL_TABLES[n] for n in ("legal_status", "legal_document")}
    rows = spark.createDataFrame([(1, "inKraft", None, None, None, None, None)], schemas.LEGAL_STATUS)
    first = store.publish({"legal_status": rows})
    store.create(tables)
    assert [store.read(n).count() for n in tables] == [1, 0]
    store.clear(tables)
    assert [store.read(n).count() for n in tables] == [0, 0]
    assert store.read("legal_status", first).count() == 1
