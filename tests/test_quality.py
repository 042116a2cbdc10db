"""Each rule finds its planted defects and passes clean rows."""

import datetime as dt

from pyspark.sql import functions as F

from zoneflow import schemas
from zoneflow.operators import quality


def _docs(spark, rows):
    full = [
        (t, art, titel, otitel, None, None, "SO", gem, dt.date(2000, 1, 1), "inKraft", url, None)
        for t, art, titel, otitel, gem, url in rows
    ]
    return spark.createDataFrame(full, schemas.LEGAL_DOCUMENT)


def _keys(df):
    return sorted((r.t_id, r.column_name, r.rule, r.severity, r.value) for r in df.collect())


def test_not_null_one_row_per_null_column(spark):
    docs = _docs(spark, [(1, "Hinweis", "Schutzzonenplan", "a", 5, "http://x"), (2, None, None, None, 5, "")])
    got = _keys(quality.check_not_null(docs, "legal_document", quality.NOT_NULL["legal_document"]))
    assert got == [(2, "art", "not_null", "error", None), (2, "offiziellertitel", "not_null", "warning", None),
                   (2, "titel", "not_null", "error", None)]


def test_unique_reports_every_holder_and_ignores_null(spark):
    docs = _docs(spark, [(1, "a", "b", "T", 1, "u"), (2, "a", "b", "T", 1, "u "), (3, "a", "b", None, 1, "u"),
                         (4, "a", "b", None, 1, None)])
    assert _keys(quality.check_unique(docs, "legal_document", "textimweb")) == [
        (1, "textimweb", "unique", "error", "u"), (3, "textimweb", "unique", "error", "u")]
    assert _keys(quality.check_unique(docs, "legal_document", "offiziellertitel", quality.WARNING)) == [
        (1, "offiziellertitel", "unique", "warning", "T"), (2, "offiziellertitel", "unique", "warning", "T")]


def test_references_skip_null_and_report_dangling(spark):
    status = spark.createDataFrame([(10, "inKraft", None, None, None, None, None)], schemas.LEGAL_STATUS)
    zones = spark.createDataFrame(
        [(1, None, None, None, None, "S1", None, None, True, 10), (2, None, None, None, None, "S1", None, None, True, 11),
         (3, None, None, None, None, "S1", None, None, True, None)], schemas.PROTECTION_ZONE)
    assert _keys(quality.check_references(zones, "protection_zone", "astatus", status)) == [
        (2, "astatus", "reference", "error", "11")]


def test_codes_compare_exactly(spark):
    codes = spark.createDataFrame([("zone_type", 0, "S1", 0, False, "Zone S1", None)], schemas.CODE_LIST)
    zones = spark.createDataFrame(
        [(1, None, None, None, None, "S1", None, None, True, 1), (2, None, None, None, None, "S1 ", None, None, True, 1),
         (3, None, None, None, None, "s1", None, None, True, 1), (4, None, None, None, None, None, None, None, True, 1)],
        schemas.PROTECTION_ZONE)
    assert [k[0] for k in _keys(quality.check_codes(zones, "protection_zone", "typ", codes))] == [2, 3]


def test_range_url_and_cantonal_type(spark):
    docs = _docs(spark, [(1, "a", "b", "t", 0, "https://x"), (2, "a", "b", "t", 9999, "HTTPS://x"),
                         (3, "a", "b", "t", 10000, " https://x"), (4, "a", "b", "t", None, "httpfoo"),
                         (5, "a", "b", "t", 1, "www.x"), (6, "a", "b", "t", 1, None)])
    assert [k[0] for k in _keys(quality.check_range(docs, "legal_document", "gemeinde", 1, 9999))] == [1, 3]
    assert [k[0] for k in _keys(quality.check_url(docs))] == [2, 3, 5]
    zones = spark.createDataFrame(
        [(1, None, None, None, None, "kantonal", "S3P a", None, True, 1),
         (2, None, None, None, None, "kantonal", None, None, True, 1),
         (3, None, None, None, None, "S1", None, None, True, 1),
         (4, None, None, None, None, "S1", "x_NULL_y", None, True, 1),
         (5, None, None, None, None, "S1", "S3P", None, True, 1),
         (6, None, None, None, None, None, "S3P", None, True, 1),
         (7, None, None, None, None, "Kantonal", None, None, True, 1)], schemas.PROTECTION_ZONE)
    assert [k[0] for k in _keys(quality.check_cantonal_type(zones))] == [2, 5, 6]


def test_validator_switches(spark, data_dir):
    from zoneflow.sources.tables import read_tables

    root = str(data_dir / "sf0.01")
    tables = read_tables(spark, root, list(schemas.MODEL_TABLES) + list(schemas.LEGACY_TABLES) + ["code_list"])
    codes = tables["code_list"]
    shipped = quality.validate_model(tables, codes)
    assert shipped.filter((F.col("rule") == "reference") & (F.col("column_name") == "rechtsvorschrift")).count() == 0
    assert shipped.filter(F.col("rule") == "multiplicity").count() == 0
    strict = quality.validate_model(tables, codes, quality.ValidatorSettings())
    assert strict.filter(F.col("rule") == "multiplicity").count() == quality.all_multiplicity(tables).count()
    assert strict.count() >= shipped.count()
    off = quality.validate_model(tables, codes, quality.ValidatorSettings(enabled=False))
    assert off.count() == 0 and off.schema.simpleString() == shipped.schema.simpleString()
