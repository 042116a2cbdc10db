"""Reports on the edited model: document completeness per feature and municipality.

The municipality report aggregates before it joins: document counts per
feature are computed first, only incomplete features keep their geometry, and
only those enter the spatial join with the municipalities.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.functions import text
from zoneflow.operators import documents as docs_ops
from zoneflow.operators.joins import join_small
from zoneflow.operators.spatial import spatial_join
from zoneflow.session import stage


def feature_document_counts(model: dict[str, DataFrame]) -> DataFrame:
    links = docs_ops.feature_links(model["zone_document_link"], model["areal_document_link"])
    return docs_ops.document_counts(links, model["legal_document"])


def feature_geometries(model: dict[str, DataFrame]) -> DataFrame:
    """Zones and areals as ``(typ, t_id, geometrie)``."""
    z = model["protection_zone"].select(F.lit("zone").alias("typ"), "t_id", "geometrie")
    a = model["reserve_areal"].select(F.lit("areal").alias("typ"), "t_id", "geometrie")
    return z.unionByName(a)


def _incomplete(model: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    # the counts are kept: the size check and the join both read them
    bad = docs_ops.count_mismatch(feature_document_counts(model)).select(
        F.col("family").alias("typ"), F.col("feature").alias("t_id"), "doc_count", "title_count", "url_count"
    ).persist()
    joined = join_small(feature_geometries(model), bad, ["typ", "t_id"]).select(
        "typ", "t_id", "doc_count", "title_count", "url_count", "geometrie"
    )
    return joined, bad


def incomplete_features(model: dict[str, DataFrame]) -> DataFrame:
    """Existing zones and areals whose binding documents lack distinct titles or URLs."""
    return _incomplete(model)[0]


def municipality_pairs(features: DataFrame, municipalities: DataFrame, feature_cols: list[str],
                       **kw) -> DataFrame:
    """Intersecting (feature, municipality) pairs; features carry ``feature_cols`` and ``geometrie``."""
    left = features.select(*feature_cols, F.col("geometrie").alias("_fgeom"))
    right = municipalities.select(
        F.col("t_id").alias("municipality"), "bfs_gemeindenummer", F.col("geometrie").alias("_mgeom")
    )
    return spatial_join(left, right, "_fgeom", "_mgeom", **kw)


def _staged_incomplete(model: dict[str, DataFrame]) -> DataFrame:
    """Incomplete features, checkpointed: the spatial join reads them several times
    (partition count, candidates), and their counts come from aggregations that
    should run once."""
    joined, bad = _incomplete(model)
    staged = stage(joined.select("typ", "t_id", "geometrie"))
    bad.unpersist()
    return staged


def incomplete_feature_municipalities(model: dict[str, DataFrame], municipalities: DataFrame, **kw) -> DataFrame:
    inc = _staged_incomplete(model).select(F.col("typ"), F.col("t_id").alias("feature"), "geometrie")
    return municipality_pairs(inc, municipalities, ["typ", "feature"], **kw).select("typ", "feature", "municipality")


def flag_unmatched(all_rows: DataFrame, hits: DataFrame, key: str, flag: str) -> DataFrame:
    """Left join to distinct hit keys; ``flag`` is true where nothing matched."""
    marks = hits.select(F.col(key), F.lit(True).alias("_hit")).distinct()
    return all_rows.join(marks, key, "left").withColumn(flag, F.col("_hit").isNull()).drop("_hit")


def municipality_status_from(incomplete: DataFrame, municipalities: DataFrame,
                             as_of: datetime.datetime | None = None, **kw) -> DataFrame:
    """One row per municipality; ``done`` is false iff it meets an incomplete feature."""
    pairs = municipality_pairs(incomplete, municipalities, ["typ", "t_id"], **kw)
    hit = pairs.select(F.col("municipality").alias("t_id"))
    flagged = flag_unmatched(municipalities, hit, "t_id", "done")
    return flagged.select(
        "t_id",
        "gemeindename",
        "done",
        text.run_timestamp(as_of).alias("aktualisiert_um"),
        "bfs_gemeindenummer",
        "geometrie",
    )


def municipality_status(model: dict[str, DataFrame], municipalities: DataFrame,
                        as_of: datetime.datetime | None = None, **kw) -> DataFrame:
    return municipality_status_from(_staged_incomplete(model), municipalities, as_of, **kw)


def feature_municipality_intersections(model: dict[str, DataFrame], municipalities: DataFrame, **kw) -> DataFrame:
    """Every (feature table, feature, municipality) whose areas meet."""
    feats = (
        model["protection_zone"].select(F.lit("protection_zone").alias("feature_table"), F.col("t_id").alias("feature"), "geometrie")
        .unionByName(model["reserve_areal"].select(F.lit("reserve_areal").alias("feature_table"), F.col("t_id").alias("feature"), "geometrie"))
        .unionByName(model["sector_area"].select(F.lit("sector_area").alias("feature_table"), F.col("t_id").alias("feature"), "geometrie"))
    )
    return municipality_pairs(feats, municipalities, ["feature_table", "feature"], **kw).select(
        "feature_table", "feature", "municipality", "bfs_gemeindenummer"
    )


def decree_export(model: dict[str, DataFrame]) -> DataFrame:
    return docs_ops.decree_export(model["zone_document_link"], model["legal_document"])


def zone_documents(model: dict[str, DataFrame]) -> DataFrame:
    """Link rows with their documents, as the editing forms list them."""
    links = docs_ops.feature_links(model["zone_document_link"], model["areal_document_link"])
    return docs_ops.linked_documents(links, model["legal_document"]).select(
        "family", "link_id", "feature", "document", "art", "titel", "offiziellertitel", "offiziellenr",
        "publiziertab", "textimweb",
    )


REGISTER_COLUMNS = ["art", "titel", "offiziellertitel", "offiziellenr", "publiziertab", "rechtsstatus", "textimweb"]


def municipality_document_register(model: dict[str, DataFrame], municipalities: DataFrame, **kw) -> DataFrame:
    """Documents that govern each municipality: those linked to a zone or areal that meets it.

    ``n_zones`` and ``n_areals`` count the features that connect the two.
    """
    features = feature_geometries(model).select("typ", F.col("t_id").alias("feature"), "geometrie")
    met = municipality_pairs(features, municipalities, ["typ", "feature"], **kw).select("typ", "feature", "municipality")
    links = docs_ops.feature_links(model["zone_document_link"], model["areal_document_link"])
    links = links.where("feature is not null and document is not null").select(F.col("family").alias("typ"), "feature", "document").distinct()
    counted = met.join(links, ["typ", "feature"]).groupBy("municipality", "document").agg(
        F.count_if(F.col("typ") == "zone").alias("n_zones"), F.count_if(F.col("typ") == "areal").alias("n_areals")
    )
    docs = model["legal_document"].select(F.col("t_id").alias("document"), *REGISTER_COLUMNS)
    named = municipalities.select(F.col("t_id").alias("municipality"), "gemeindename", "bfs_gemeindenummer")
    return counted.join(docs, "document").join(named, "municipality").select(
        "municipality", "document", "gemeindename", "bfs_gemeindenummer", *REGISTER_COLUMNS, "n_zones", "n_areals"
    )
