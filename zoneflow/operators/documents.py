"""Joins and counts between features, link tables and documents.

Link tables are the large side here and a few documents (general notes, a
decree covering many zones) are hot keys.  Every join is a plain equi-join:
Catalyst broadcasts a side whose statistics are small, and AQE splits skewed
shuffle partitions otherwise.  Aggregations keep partial (map-side)
aggregation, and distinct counts use Spark's two-level distinct aggregation
rather than collecting sets, so a hot feature never gathers into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.functions import text

HINT = "Hinweis"
DECREE = "Regierungsratsbeschluss"

DOCUMENT_FIELDS = ["t_id", "art", "titel", "offiziellertitel", "offiziellenr", "publiziertab", "textimweb"]


def binding_documents(docs: DataFrame) -> DataFrame:
    """Documents with ``art <> 'Hinweis'``; NULL art is excluded, ``'hinweis'`` kept."""
    return docs.filter(F.col("art") != F.lit(HINT))


def decrees_only(docs: DataFrame) -> DataFrame:
    return docs.filter(F.col("titel") == F.lit(DECREE))


def feature_links(zone_links: DataFrame, areal_links: DataFrame) -> DataFrame:
    """Both link tables as ``(family, link_id, feature, document)``."""
    z = zone_links.select(
        F.lit("zone").alias("family"),
        F.col("t_id").alias("link_id"),
        F.col("schutzzone").alias("feature"),
        F.col("rechtsvorschrift").alias("document"),
    )
    a = areal_links.select(
        F.lit("areal").alias("family"),
        F.col("t_id").alias("link_id"),
        F.col("areal").alias("feature"),
        F.col("rechtsvorschrift").alias("document"),
    )
    return z.unionByName(a)


def linked_documents(links: DataFrame, docs: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Follow link rows to their documents; NULL or missing documents drop out."""
    fields = fields or DOCUMENT_FIELDS
    d = docs.select(F.col("t_id").alias("document"), *[c for c in fields if c != "t_id"])
    return links.join(d, "document")


def document_counts(links: DataFrame, docs: DataFrame) -> DataFrame:
    """Per family and feature: binding link rows, distinct titles, distinct URLs."""
    kept = linked_documents(
        links.filter(F.col("feature").isNotNull()),
        binding_documents(docs),
        ["t_id", "offiziellertitel", "textimweb"],
    )
    return kept.groupBy("family", "feature").agg(
        F.count(F.lit(1)).alias("doc_count"),
        F.count_distinct("offiziellertitel").alias("title_count"),
        F.count_distinct("textimweb").alias("url_count"),
    )


def count_mismatch(counts: DataFrame) -> DataFrame:
    """Features whose link count differs from their distinct titles or URLs."""
    return counts.filter(
        (F.col("doc_count") != F.col("title_count")) | (F.col("doc_count") != F.col("url_count"))
    )


def num_docs(zones: DataFrame, zone_links: DataFrame) -> DataFrame:
    """Link rows per zone, every kind of link included; 0 without links."""
    per_zone = zone_links.groupBy(F.col("schutzzone").alias("t_id")).agg(F.count(F.lit(1)).alias("_n"))
    return zones.select("t_id").join(per_zone, "t_id", "left").select(
        "t_id", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("num_docs")
    )


def decree_zones(zone_links: DataFrame, docs: DataFrame) -> DataFrame:
    """Distinct ``(rrb_nr, zone)``: zones linked to a decree document of that label."""
    decrees = decrees_only(docs).select(
        F.col("t_id").alias("rechtsvorschrift"),
        text.decree_label(F.col("publiziertab"), F.col("offiziellenr")).alias("rrb_nr"),
    )
    return (
        zone_links.filter(F.col("schutzzone").isNotNull())
        .join(decrees, "rechtsvorschrift")
        .select("rrb_nr", F.col("schutzzone").alias("zone"))
        .distinct()
    )


def sibling_documents(zone_links: DataFrame, docs: DataFrame) -> DataFrame:
    """Distinct ``(rrb_nr, document)``: every document linked to a zone of the decree."""
    zones = decree_zones(zone_links, docs)
    hops = zone_links.filter(F.col("rechtsvorschrift").isNotNull()).select(
        F.col("schutzzone").alias("zone"), F.col("rechtsvorschrift").alias("document")
    )
    return zones.join(hops, "zone").select("rrb_nr", "document").distinct()


EXPORT_COLUMNS = ["rrb_nr", "titel", "textimweb", "offiziellertitel", "publiziertab", "offiziellenr", "art", "rechtsstatus"]

def export_order() -> list[Column]:
    return [F.col("rrb_nr").asc_nulls_last(), F.col("titel").asc_nulls_last()]


def decree_export(zone_links: DataFrame, docs: DataFrame) -> DataFrame:
    """Per decree label, every document of its zones, ordered by label and type."""
    pairs = sibling_documents(zone_links, docs)
    d = docs.select(F.col("t_id").alias("document"), *[c for c in EXPORT_COLUMNS if c != "rrb_nr"])
    return (
        pairs.join(d, "document")
        .select(*EXPORT_COLUMNS)
        .orderBy(*export_order())
    )


def document_lists(links: DataFrame, docs: DataFrame) -> DataFrame:
    """Per family and feature: the distinct linked documents, sorted by key."""
    entries = linked_documents(links.filter(F.col("feature").isNotNull()), docs).select(
        "family", "feature", F.struct(F.col("document").alias("t_id"), *DOCUMENT_FIELDS[1:]).alias("doc")
    )
    return (
        entries.distinct()
        .groupBy("family", "feature")
        .agg(F.array_sort(F.collect_list("doc")).alias("dokumente"))
    )
