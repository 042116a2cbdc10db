"""Refreshing a published model in place: as a whole, its reserve areals alone, or only what the legacy tables changed.

The target is a folder of versioned tables that the caller names.  New tables
are written beside the old ones and published by one commit record, so a
reader sees the old model or the new one, and a run that fails changes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow import schemas
from zoneflow.operators import documents as docs_ops
from zoneflow.operators.joins import join_small
from zoneflow.operators.keys import assign_ids, next_id
from zoneflow.plans import edits
from zoneflow.plans.migrate import Family, migrate, migrate_family
from zoneflow.session import stage
from zoneflow.sources.tables import VersionedTables, conform

#: The link table of each feature table that has documents, and its column that names the feature.
LINKS = {"protection_zone": ("zone_document_link", "schutzzone"), "reserve_areal": ("areal_document_link", "areal")}


def _rows(store: VersionedTables) -> dict[str, int]:
    """Rows of every model table that the target holds now."""
    held = store.snapshot(schemas.MODEL_TABLES)
    return {n: held[n].count() if n in held else 0 for n in schemas.MODEL_TABLES}


def refresh_model(spark: SparkSession, legacy: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Migrate the legacy tables and put the result in place of the model at ``target``.

    Returns one row per table with the rows it held before and holds now.
    """
    store = VersionedTables(spark, target)
    before = _rows(store)
    migration = migrate(legacy)
    try:
        store.publish(migration.model_tables())
    finally:
        migration.release()
    after = _rows(store)
    rows = [(n, before[n], after[n]) for n in schemas.MODEL_TABLES]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint")


def refresh_areals(spark: SparkSession, legacy_zone_areal: DataFrame, target: str) -> DataFrame:
    """Replace the reserve areals and their links at ``target`` by freshly migrated ones.

    Their new status and document rows are added; all other rows stay, also
    those that only removed areals used.  New keys follow the largest one in
    the target.  Returns the rows removed, added and now held, per table.
    """
    store = VersionedTables(spark, target)
    held = store.snapshot(schemas.MODEL_TABLES)
    before = _rows(store)
    start = next_id(list(held.values())).first()[0] or 1
    areals = migrate_family(legacy_zone_areal, "areal", start)
    new = {
        "reserve_areal": areals.features,
        "areal_document_link": areals.links.withColumnRenamed("feature", "areal"),
        "legal_status": areals.status,
        "legal_document": areals.documents,
    }
    new = {n: conform(df, schemas.MODEL_TABLES[n]) for n, df in new.items()}
    kept = ("legal_status", "legal_document")
    try:
        store.publish({n: held[n].unionByName(df) if n in kept else df for n, df in new.items()})
    finally:
        areals.release()
    after = _rows(store)
    removed = {n: before[n] if n in new and n not in kept else 0 for n in before}
    rows = [(n, removed[n], after[n] - before[n] + removed[n], after[n]) for n in before]
    return spark.createDataFrame(rows, "table_name string, rows_removed bigint, rows_added bigint, rows_after bigint")


def _one_sided(edited: DataFrame, fresh: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """The lineages that only ``edited`` rows have, and those that only ``fresh`` ones have."""
    def named(rows: DataFrame, side: str) -> DataFrame:
        return rows.select(edits.lineage(table).alias("lineage")).where("lineage is not null").distinct().withColumn(side, F.lit(True))

    both = named(edited, "old").join(named(fresh, "new"), "lineage", "full")
    alone = stage(both.where("old is null or new is null"))
    return alone.where("old").select("lineage"), alone.where("new").select("lineage")


def _without_links_of(links: DataFrame, feature: str, lost: DataFrame, kept: DataFrame) -> DataFrame:
    """Link rows but for those of ``lost`` features; a key that a kept feature shares keeps its links."""
    keys = lost.select(F.col("t_id").alias(feature)).distinct()
    gone = stage(keys.join(kept.select(F.col("t_id").alias(feature)), feature, "left_anti"))
    return join_small(links, gone, feature, "left_anti")


def _with_donor(added: DataFrame, features: DataFrame, links: DataFrame, docs: DataFrame) -> DataFrame:
    """``(t_id, rrb_id, donor)``: each added feature with the first edited one (``t_id``, ``astatus``) of its decree, or NULL."""
    named = docs_ops.decree_zones(links.select(F.col("feature").alias("schutzzone"), "rechtsvorschrift"), docs)
    held = features.select(F.col("t_id").alias("zone"), F.struct("t_id", "astatus").alias("donor"))
    donors = named.join(held, "zone").groupBy("rrb_nr").agg(F.min("donor").alias("donor"))
    labelled = added.select("t_id", "rrb_id", F.replace("rrb_id", F.lit("$"), F.lit("/")).alias("rrb_nr"))
    return stage(labelled.join(donors, "rrb_nr", "left").drop("rrb_nr"))


def _documented(
    family: Family, added: DataFrame, features: DataFrame, links: DataFrame, docs: DataFrame, start: int
) -> tuple[dict[str, DataFrame], int]:
    """Added features of one family with what documents them, and the first key left free.

    A feature takes over the status and links of an edited feature of its
    decree; only without any do new status, document and link rows come in.
    """
    dressed = _with_donor(added, features, links, docs)
    known, alone = dressed.where("donor is not null"), dressed.where("donor is null")
    copied = known.select(F.col("t_id").alias("copy"), F.col("donor.t_id").alias("feature")).join(links, "feature")
    copied = stage(copied.select(F.col("copy").alias("feature"), "rechtsvorschrift", F.col("t_id").alias("link")))
    numbered = assign_ids(copied, ["feature", "link", "rechtsvorschrift"], start)
    own = join_small(family.links, alone.select(F.col("t_id").alias("feature")), "feature", "left_semi")
    columns = ["t_id", "rechtsvorschrift", "feature"]
    decrees = stage(alone.select("rrb_id").distinct())
    status = F.when(F.col("donor").isNull(), F.col("astatus")).otherwise(F.col("donor.astatus"))
    rows = {
        # Polygons move once: ``added`` was chosen from these rows by a join of its own.
        "features": join_small(family.features, dressed.select("t_id", "donor"), "t_id").withColumn("astatus", status),
        "links": stage(numbered.df.select(columns).unionByName(own.select(columns))),
        "status": join_small(family.status, decrees, "rrb_id", "left_semi"),
        "documents": join_small(family.documents, decrees, "rrb_id", "left_semi"),
    }
    return rows, start + numbered.count


def refresh_keeping_edits(spark: SparkSession, legacy: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Bring the model at ``target`` up to date with the legacy tables and keep what editors changed.

    Features are matched by the legacy row and part that their remark names.
    Those whose legacy row is no longer current go, with their links; current
    ones that the model lacks come in; all others stay as they are, and so do
    features that name no legacy row.  Only tables that change are written,
    and they are published together.  Returns the rows before, removed, added
    and now held, per table.
    """
    store = VersionedTables(spark, target)
    held = store.snapshot(schemas.MODEL_TABLES)
    before = {n: df.count() for n, df in held.items()}
    migration = migrate(legacy, next_id(list(held.values())).first()[0] or 1)
    fresh = {"protection_zone": migration.zones, "reserve_areal": migration.areals}
    kept, added, free = dict(held), {n: [] for n in held}, migration.next_id
    try:
        for table in edits.FEATURES:
            rows = fresh[table].features if table in fresh else migration.sectors
            lost, new = _one_sided(held[table], rows, table)
            marked = held[table].withColumn("lineage", edits.lineage(table))
            kept[table] = join_small(marked, lost, "lineage", "left_anti").drop("lineage")
            rows = join_small(rows.withColumn("lineage", edits.lineage(table)), new, "lineage", "left_semi")
            if table in LINKS:
                name, feature = LINKS[table]
                gone = join_small(marked, lost, "lineage", "left_semi")
                kept[name] = _without_links_of(held[name], feature, gone, kept[table])
                links = held[name].withColumnRenamed(feature, "feature")
                made, free = _documented(fresh[table], rows, held[table], links, held["legal_document"], free)
                added[name].append(made["links"].withColumnRenamed("feature", feature))
                added["legal_status"].append(made["status"])
                added["legal_document"].append(made["documents"])
                rows = made["features"]
            added[table].append(rows)
        n_kept = {n: before[n] if kept[n] is held[n] else kept[n].count() for n in held}
        n_added = {n: sum(df.count() for df in added[n]) for n in held}
        changed = {}
        for n in held:
            if n_added[n] or n_kept[n] < before[n]:
                changed[n] = kept[n]
                for df in added[n]:
                    changed[n] = changed[n].unionByName(conform(df, schemas.MODEL_TABLES[n]))
        if changed:
            store.publish(changed)
    finally:
        migration.release()
    after = _rows(store)
    rows = [(n, before[n], before[n] - n_kept[n], n_added[n], after[n]) for n in schemas.MODEL_TABLES]
    return spark.createDataFrame(
        rows, "table_name string, rows_before bigint, rows_removed bigint, rows_added bigint, rows_after bigint"
    )
