"""What a migration would do to the edited model, and what of the edits it can carry over."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.functions import text
from zoneflow.operators import documents as docs_ops
from zoneflow.plans import migrate

#: How a feature's remark begins that names the legacy row and part it came from.
LINEAGE = r"^Altdaten-FID: [0-9]+-[0-9]+"
SECTOR_LINEAGE = r"^Altdaten-FID \((?:gszustr|gsab)\): [0-9]+-[0-9]+"

FEATURES = {"protection_zone": LINEAGE, "reserve_areal": LINEAGE, "sector_area": SECTOR_LINEAGE}
_COMPARED = ["bemerkungen", "typ", "geometrie", "istaltrechtlich"]


def migrated_features(legacy: Mapping[str, DataFrame]) -> DataFrame:
    """The features that a migration makes of the legacy rows, without keys; rows without decree date included."""
    current = migrate.current_rows(legacy["legacy_zone_areal"])
    zones = migrate.zone_rows(current).select(
        "ogc_fid", F.lit("protection_zone").alias("feature_table"), text.recode(F.col("zone"), text.ZONE_CODES, text.UNMAPPED_ZONE).alias("typ"),
        text.old_law_flag(F.col("rrb_date")).alias("istaltrechtlich"), F.lit(None).cast("string").alias("source"), "wkb_geometry",
    )
    areals = migrate.areal_rows(current).select(
        "ogc_fid", F.lit("reserve_areal").alias("feature_table"), F.lit(text.AREAL_TYPE).alias("typ"),
        F.lit(False).alias("istaltrechtlich"), F.lit(None).cast("string").alias("source"), "wkb_geometry",
    )
    sectors = migrate.sector_rows(legacy["legacy_inflow_sector"], legacy["legacy_protection_sector"]).select(
        "ogc_fid", F.lit("sector_area").alias("feature_table"), "typ", F.lit(None).cast("boolean").alias("istaltrechtlich"),
        F.col("source_table").alias("source"), "wkb_geometry",
    )
    rows = zones.unionByName(areals).unionByName(sectors)
    parts = migrate.dump_parts(rows, "wkb_geometry", ["ogc_fid", "feature_table", "typ", "istaltrechtlich", "source"])
    own, sourced = (text.lineage_note(F.col("ogc_fid"), F.col("partindex"), s) for s in (None, F.col("source")))
    return parts.select("feature_table", F.when(F.col("source").isNull(), own).otherwise(sourced).alias("bemerkungen"), *_COMPARED[1:])


def lineage(table: str) -> Column:
    """The legacy row and part that the remark of a row of ``table`` names, or NULL."""
    return F.nullif(F.regexp_extract("bemerkungen", FEATURES[table], 0), F.lit(""))


def with_lineage(features: DataFrame) -> DataFrame:
    """Adds ``lineage``, the legacy row and part that the remark names, or NULL."""
    found = F.lit(None).cast("string")
    for table in FEATURES:
        found = F.when(F.col("feature_table") == table, lineage(table)).otherwise(found)
    return features.withColumn("lineage", found)


def refresh_differences(legacy: Mapping[str, DataFrame], model: Mapping[str, DataFrame]) -> DataFrame:
    """Every feature of the edited model and of a migration, beside its partner: added, lost, same or overwritten.

    Partners have the same lineage; features that share one all meet each other.
    """
    edited = None
    for table in FEATURES:
        flag = F.lit(None).cast("boolean") if table == "sector_area" else F.col("istaltrechtlich")
        own = model[table].select(F.lit(table).alias("feature_table"), "t_id", *_COMPARED[:3], flag.alias("istaltrechtlich"))
        edited = own if edited is None else edited.unionByName(own)
    side = lambda df, name: with_lineage(df).select(F.struct("*").alias(name), "feature_table", "lineage")
    both = side(edited, "old").join(side(migrated_features(legacy), "new"), ["feature_table", "lineage"], "full")
    equal = F.lit(True)
    for column in _COMPARED:
        equal = equal & F.col(f"old.{column}").eqNullSafe(F.col(f"new.{column}"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "lost").when(equal, "same").otherwise("overwritten")
    return both.select(
        "feature_table", "lineage", F.col("old.t_id").alias("t_id"), change.alias("change"),
        F.col("old.typ").alias("typ_edited"), F.col("new.typ").alias("typ_new"),
    )


def edited_texts(model: Mapping[str, DataFrame]) -> DataFrame:
    """``(family, label, titel, n_texts, texts)``: the distinct titles and addresses that a decree's documents carry."""
    docs, found = model["legal_document"], None
    areal_links = model["areal_document_link"].withColumnRenamed("areal", "schutzzone")
    for family, links in (("zone", model["zone_document_link"]), ("areal", areal_links)):
        kept = docs.select(F.col("t_id").alias("document"), "titel", F.struct("offiziellertitel", "textimweb").alias("texts"))
        own = docs_ops.sibling_documents(links, docs).join(kept, "document").select(
            F.lit(family).alias("family"), F.col("rrb_nr").alias("label"), "titel", "texts"
        )
        found = own if found is None else found.unionByName(own)
    known = found.where("texts.offiziellertitel is not null or texts.textimweb is not null").distinct()
    return known.groupBy("family", "label", "titel").agg(F.count(F.lit(1)).alias("n_texts"), F.min("texts").alias("texts"))


def restore_document_texts(documents: DataFrame, model: Mapping[str, DataFrame]) -> DataFrame:
    """Freshly migrated ``documents`` with the title and address that editors had entered for the same decree.

    ``outcome`` tells whether there was one such pair (``restored``), none
    (``missing``) or several (``ambiguous``); only one pair is taken over.
    """
    labelled = documents.withColumn("label", F.replace("rrb_id", F.lit("$"), F.lit("/")))
    found = labelled.join(edited_texts(model), ["family", "label", "titel"], "left")
    single = F.col("n_texts") == 1
    return found.withColumns({
        "offiziellertitel": F.when(single, F.col("texts.offiziellertitel")),
        "textimweb": F.when(single, F.col("texts.textimweb")),
        "outcome": F.when(single, "restored").when(F.col("n_texts").isNull(), "missing").otherwise("ambiguous"),
    }).drop("label", "n_texts", "texts")
