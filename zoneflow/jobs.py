"""Job entry points: each reads a folder of Parquet tables and runs one job.

Every function takes ``(spark, root)``, where ``root`` holds one
``<table>.parquet`` folder per table, and returns a DataFrame.  Jobs that
write (staging, migration, promotion, publication, XML transfer) write into a
fresh folder under the session's shared checkpoint folder and return what
they wrote, read back from storage.
"""

from __future__ import annotations

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow import schemas
from zoneflow.operators import documents as docs_ops
from zoneflow.operators import quality, relations
from zoneflow.plans import areas, edits, maps, publication, reports, transfer
from zoneflow.plans import migrate as migration
from zoneflow.plans.migrate import Migration, count_messages, migrate
from zoneflow.session import new_run_folder, stage
from zoneflow.sources import tables as io
from zoneflow.sources import transfer_xml
from zoneflow.sources import wkb as wkb_codec
from zoneflow.sources import xml as xml_codec


log = logging.getLogger("zoneflow")


def _legacy(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return io.read_tables(spark, root, schemas.LEGACY_TABLES)


def _model(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return io.read_tables(spark, root, schemas.MODEL_TABLES)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return io.read_table(spark, root, name)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _migration(spark: SparkSession, root: str) -> Migration:
    return migrate(_legacy(spark, root))


def _write_and_read(spark: SparkSession, df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


# --- extraction and migration ------------------------------------------------


def extract_legacy(spark: SparkSession, root: str) -> DataFrame:
    """Current legacy rows, normalised, replacing three staging tables."""
    return transfer.extract_legacy(spark, _legacy(spark, root), new_run_folder(spark, "staging"))


def migrate_sectors(spark: SparkSession, root: str) -> DataFrame:
    """Model sectors from the inflow and protection sectors; writes the sector table."""
    legacy = _legacy(spark, root)
    folder = new_run_folder(spark, "sectors")
    built, _ = migration.migrate_sectors(legacy["legacy_inflow_sector"], legacy["legacy_protection_sector"])
    sectors = _write_and_read(spark, built, f"{folder}/sector_parts.parquet")
    io.conform(sectors, schemas.SECTOR_AREA).write.parquet(io.table_path(folder, "sector_area"))
    return sectors


def _write_family(spark: SparkSession, root: str, family: str) -> DataFrame:
    fam = migration.migrate_one_family(_legacy(spark, root), family)
    feature_table, link_table, link_key = (
        ("protection_zone", "zone_document_link", "schutzzone")
        if family == "zone"
        else ("reserve_areal", "areal_document_link", "areal")
    )
    written = {
        "legal_status": fam.status,
        feature_table: fam.features,
        "legal_document": fam.documents,
        link_table: fam.links.withColumnRenamed("feature", link_key),
    }
    folder = new_run_folder(spark, f"{family}s")
    for name, df in written.items():
        io.conform(df, schemas.MODEL_TABLES[name]).write.parquet(io.table_path(folder, name))
    fam.release()
    return fam.features


def migrate_zones(spark: SparkSession, root: str) -> DataFrame:
    """Protection zones from the legacy zone rows; writes the zone family's four tables."""
    return _write_family(spark, root, "zone")


def migrate_areals(spark: SparkSession, root: str) -> DataFrame:
    """Reserve areals from the legacy areal rows; writes the areal family's four tables."""
    return _write_family(spark, root, "areal")


def missing_decree_dates(spark: SparkSession, root: str) -> DataFrame:
    """Current zone and areal rows that a migration would stop on."""
    return migration.missing_decree_dates(_table(spark, root, "legacy_zone_areal"))


def decree_status(spark: SparkSession, root: str) -> DataFrame:
    m = _migration(spark, root)
    cols = ["family", "rrb_id", "rrbnr", "rechtsstatus", "rechtskraftdatum", "t_id"]
    return m.zones.status.select(cols).unionByName(m.areals.status.select(cols))


def decree_documents(spark: SparkSession, root: str) -> DataFrame:
    m = _migration(spark, root)
    return m.zones.documents.unionByName(m.areals.documents)


def feature_document_links(spark: SparkSession, root: str) -> DataFrame:
    m = _migration(spark, root)
    return m.zones.links.unionByName(m.areals.links)


def _publish_migration(m: Migration, store: io.VersionedTables) -> dict[str, DataFrame]:
    """Write the migrated model as a new version and return its tables as written."""
    try:
        version = store.publish(m.model_tables())
    finally:
        m.release()
    return {name: store.read(name, version) for name in schemas.MODEL_TABLES}


def migrate_all(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh of the seven model tables, published together; rows per step and target."""
    m = _migration(spark, root)
    counts = m.counts(_publish_migration(m, io.VersionedTables(spark, new_run_folder(spark, "model"))))
    for msg in count_messages(counts):
        log.info(msg)
    return spark.createDataFrame(counts, "step string, target string, n_rows bigint")


def promote_model(spark: SparkSession, root: str) -> DataFrame:
    """Copy the model into a cleared edit target with keys unchanged; report the next free key."""
    return transfer.promote(spark, _model(spark, root), new_run_folder(spark, "edit"))


# --- quality -----------------------------------------------------------------


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.all_not_null(_model(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return quality.all_unique({**_model(spark, root), **_legacy(spark, root)})


def check_references(spark: SparkSession, root: str) -> DataFrame:
    return quality.all_references(_model(spark, root))


def check_codes(spark: SparkSession, root: str) -> DataFrame:
    return quality.all_codes(_model(spark, root), _table(spark, root, "code_list"))


def check_range(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_range(_table(spark, root, "legal_document"), "legal_document", "gemeinde", 1, 9999)


def check_url(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_url(_table(spark, root, "legal_document"))


def check_cantonal_type(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_cantonal_type(_table(spark, root, "protection_zone"))


def check_code_lists(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_code_lists(_table(spark, root, "code_list"))


def validate_model(spark: SparkSession, root: str) -> DataFrame:
    """All rules under the shipped settings, written as one violation table."""
    tables = {**_model(spark, root), **_legacy(spark, root)}
    found = quality.validate_model(tables, _table(spark, root, "code_list"))
    return _write_and_read(spark, found, f"{new_run_folder(spark, 'violations')}/violations.parquet")


def features_without_documents(spark: SparkSession, root: str) -> DataFrame:
    return quality.all_multiplicity(_model(spark, root))


def validate_migrated_model(spark: SparkSession, root: str) -> DataFrame:
    """Violations per rule of a freshly migrated model."""
    written = _publish_migration(_migration(spark, root), io.VersionedTables(spark, new_run_folder(spark, "model")))
    tables = {**written, **_legacy(spark, root)}
    found = quality.validate_model(tables, _table(spark, root, "code_list"))
    return found.groupBy("table_name", "column_name", "rule", "severity").agg(F.count(F.lit(1)).alias("n"))


# --- relations and labels ----------------------------------------------------


def decode_feature_codes(spark: SparkSession, root: str) -> DataFrame:
    return relations.decode_model_codes(_model(spark, root), _table(spark, root, "code_list"))


def feature_status_lookup(spark: SparkSession, root: str) -> DataFrame:
    return relations.feature_status_lookup(_model(spark, root))


def document_labels(spark: SparkSession, root: str) -> DataFrame:
    return relations.document_labels(_table(spark, root, "legal_document"))


def feature_labels(spark: SparkSession, root: str) -> DataFrame:
    return relations.feature_labels(_model(spark, root))


def status_labels(spark: SparkSession, root: str) -> DataFrame:
    return relations.status_labels(_table(spark, root, "legal_status"))


def sorted_listings(spark: SparkSession, root: str) -> DataFrame:
    return relations.sorted_listings(_model(spark, root))


def num_docs(spark: SparkSession, root: str) -> DataFrame:
    return docs_ops.num_docs(_table(spark, root, "protection_zone"), _table(spark, root, "zone_document_link"))


def zone_documents(spark: SparkSession, root: str) -> DataFrame:
    return reports.zone_documents(_model(spark, root))


def related_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's notes, and every note's documents."""
    refs = spark.read.schema(schemas.DOCUMENT_REFERENCE).parquet(io.table_path(root, "document_reference"))
    return relations.related_documents(_table(spark, root, "legal_document"), refs)


def nest_children(spark: SparkSession, root: str) -> DataFrame:
    """Documents with their localised texts and further cantons as ordered lists."""
    texts = spark.read.schema(schemas.LOCALISED_TEXT).parquet(io.table_path(root, "localised_text"))
    cantons = spark.read.schema(schemas.FURTHER_CANTON).parquet(io.table_path(root, "further_canton"))
    docs = _table(spark, root, "legal_document").select("t_id", "titel", "offiziellertitel", "kanton")
    with_texts = relations.nest_children(docs, texts, "parent_document", "texts", ["alanguage", "atext"])
    return relations.nest_children(with_texts, cantons, "dokument_weiterekantone", "further_cantons", ["avalue"])


# --- reports -----------------------------------------------------------------


def feature_document_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.feature_document_counts(_model(spark, root))


def incomplete_features(spark: SparkSession, root: str) -> DataFrame:
    return reports.incomplete_features(_model(spark, root))


def decree_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the documents of every decree in order, and return them in that order."""
    written = _write_and_read(spark, reports.decree_export(_model(spark, root)), f"{new_run_folder(spark, 'decrees')}/decree_export.parquet")
    return written.orderBy(*docs_ops.export_order())


def municipality_status(spark: SparkSession, root: str) -> DataFrame:
    return reports.municipality_status(_model(spark, root), _table(spark, root, "municipality"))


def incomplete_feature_municipalities(spark: SparkSession, root: str) -> DataFrame:
    return reports.incomplete_feature_municipalities(_model(spark, root), _table(spark, root, "municipality"))


def feature_municipality_intersections(spark: SparkSession, root: str) -> DataFrame:
    return reports.feature_municipality_intersections(_model(spark, root), _table(spark, root, "municipality"))


def migrated_decree_export(spark: SparkSession, root: str) -> DataFrame:
    """Decree export over freshly migrated zones, before any editing."""
    zones = migration.migrate_one_family(_legacy(spark, root), "zone")
    links = zones.links.withColumnRenamed("feature", "schutzzone")
    return docs_ops.decree_export(
        io.conform(links, schemas.ZONE_DOCUMENT_LINK), io.conform(zones.documents, schemas.LEGAL_DOCUMENT)
    )


def migrated_municipality_status(spark: SparkSession, root: str, as_of: datetime.datetime | None = None) -> DataFrame:
    """Municipality report over a freshly migrated model, whose documents lack titles and URLs."""
    written = _publish_migration(_migration(spark, root), io.VersionedTables(spark, new_run_folder(spark, "model")))
    return reports.municipality_status(written, _table(spark, root, "municipality"), as_of)


# --- publication -------------------------------------------------------------


def publication_table(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the publication table of zones and areals."""
    table = publication.publication_table(_model(spark, root))
    return _write_and_read(spark, table, f"{new_run_folder(spark, 'publication')}/zone_areal.parquet")


def publication_view(spark: SparkSession, root: str) -> DataFrame:
    return publication.publication_view(publication.publication_table(_model(spark, root)))


def zone_publication_view(spark: SparkSession, root: str) -> DataFrame:
    return publication.zone_publication_view(_model(spark, root))


# --- maps and geometry encodings ---------------------------------------------


def bbox_window_filter(spark: SparkSession, root: str) -> DataFrame:
    return maps.features_in_window(_model(spark, root))


def layer_extent(spark: SparkSession, root: str) -> DataFrame:
    model, legacy = _model(spark, root), _legacy(spark, root)
    tables = {name: (legacy[name], "wkb_geometry") for name in schemas.LEGACY_TABLES}
    tables.update({name: (model[name], "geometrie") for name in maps.FEATURE_TABLES})
    tables["municipality"] = (_table(spark, root, "municipality"), "geometrie")
    return maps.layer_extents(tables)


def wkb_export(spark: SparkSession, root: str) -> DataFrame:
    return wkb_codec.wkb_egress(_table(spark, root, "legacy_zone_areal"), "ogc_fid", "wkb_geometry")


def wkb_round_trip(spark: SparkSession, root: str) -> DataFrame:
    encoded = wkb_codec.wkb_egress(_table(spark, root, "legacy_zone_areal"), "ogc_fid", "wkb_geometry")
    return wkb_codec.wkb_ingest(encoded, "ogc_fid", "wkb")


# --- XML transfer ------------------------------------------------------------


def xml_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write the model as XML records, read it back, count unmatched rows per table."""
    model = _model(spark, root)
    folder = new_run_folder(spark, "xml")
    xml_codec.export_model(model, folder)
    back = xml_codec.import_model(spark, folder)
    return _union([xml_codec.compare(name, model[name], back[name]) for name in schemas.MODEL_TABLES])


def xml_transfer_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the model as transfer documents, a folder for each, and return them."""
    folder = new_run_folder(spark, "transfer")
    made = _write_and_read(spark, transfer_xml.documents(_model(spark, root)), f"{folder}/documents.parquet")
    made.select("file_no", "content").write.partitionBy("file_no").option("compression", "none").text(f"{folder}/xml")
    return made


def xml_transfer_import(spark: SparkSession, root: str) -> DataFrame:
    """Load the delivered transfer documents into seven new model tables; per table the objects delivered and loaded."""
    files = spark.read.schema("file_no bigint, content string").parquet(io.table_path(root, "transfer_file"))
    objects = stage(transfer_xml.read_objects(files))
    newest = stage(transfer_xml.latest(objects))
    store = io.VersionedTables(spark, new_run_folder(spark, "transfer-in"))
    version = store.publish({name: transfer_xml.to_table(newest, name) for name in schemas.MODEL_TABLES})
    loaded = _union([store.read(n, version).select(F.lit(n).alias("table_name")) for n in schemas.MODEL_TABLES])
    delivered = objects.groupBy(F.col("object_table").alias("table_name")).agg(F.count(F.lit(1)).alias("objects"))
    return delivered.join(loaded.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows")), "table_name")


# --- edits over a migration --------------------------------------------------


def refresh_differences(spark: SparkSession, root: str) -> DataFrame:
    return edits.refresh_differences(_legacy(spark, root), _model(spark, root))


def restore_document_texts(spark: SparkSession, root: str) -> DataFrame:
    """Migrate the documents and write them with the titles and addresses that editors had entered."""
    m = _migration(spark, root)
    restored = edits.restore_document_texts(m.zones.documents.unionByName(m.areals.documents), _model(spark, root))
    folder = new_run_folder(spark, "restored")
    written = _write_and_read(spark, restored, f"{folder}/restored_texts.parquet")
    m.release()
    io.conform(written, schemas.LEGAL_DOCUMENT).write.parquet(io.table_path(folder, "legal_document"))
    return written.select("family", "rrb_id", "rrbnr", "kind", "titel", "offiziellertitel", "textimweb", "outcome")


def municipality_document_register(spark: SparkSession, root: str) -> DataFrame:
    return reports.municipality_document_register(_model(spark, root), _table(spark, root, "municipality"))


# --- protected ground --------------------------------------------------------


def municipality_protected_area(spark: SparkSession, root: str) -> DataFrame:
    return areas.municipality_protected_area(_table(spark, root, "municipality"), _table(spark, root, "protection_zone"))


def decree_overlaps(spark: SparkSession, root: str) -> DataFrame:
    return areas.decree_overlaps(_table(spark, root, "protection_zone"))


def protection_history(spark: SparkSession, root: str) -> DataFrame:
    return areas.protection_history(_table(spark, root, "legacy_zone_areal"))
