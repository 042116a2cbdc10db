"""Lookups and relations the editing forms show: code labels, parent rows,
document references, nested child rows, display labels and list order."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.functions import text
from zoneflow.operators.keys import positions
from zoneflow.operators.quality import CODED


def decode_codes(df: DataFrame, table: str, column: str, codes: DataFrame) -> DataFrame:
    """Every row with its code and the code's label (NULL when unknown); code lists are broadcast."""
    labels = F.broadcast(
        codes.select(F.col("ilicode").alias("_code"), F.col("dispname").alias("_label"))
        .groupBy("_code")
        .agg(F.max("_label").alias("_label"))
    )
    return df.select(F.col("t_id"), F.col(column).alias("code")).join(
        labels, F.col("code") == F.col("_code"), "left"
    ).select(
        F.lit(table).alias("table_name"),
        "t_id",
        F.lit(column).alias("column_name"),
        "code",
        F.col("_label").alias("dispname"),
    )


def decode_model_codes(model: Mapping[str, DataFrame], code_list: DataFrame) -> DataFrame:
    frames = [
        decode_codes(model[t], t, c, code_list.filter(F.col("liste") == F.lit(lst))) for t, c, lst in CODED
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def resolve_reference(df: DataFrame, fk: str, parent: DataFrame, columns: Sequence[str],
                      found: str = "found") -> DataFrame:
    """Left join to the parent row named by ``fk``; ``found`` tells whether it exists."""
    p = parent.select(F.col("t_id").alias("_pk"), F.lit(True).alias("_found"), *columns)
    return df.join(p, F.col(fk) == F.col("_pk"), "left").withColumn(
        found, F.coalesce(F.col("_found"), F.lit(False))
    ).drop("_pk", "_found")


def feature_status_lookup(model: Mapping[str, DataFrame]) -> DataFrame:
    feats = model["protection_zone"].select(F.lit("zone").alias("typ"), "t_id", "astatus").unionByName(
        model["reserve_areal"].select(F.lit("areal").alias("typ"), "t_id", "astatus")
    )
    return resolve_reference(
        feats, "astatus", model["legal_status"], ["rechtsstatus", "rechtskraftdatum"], "status_found"
    ).select("typ", "t_id", "astatus", "status_found", "rechtsstatus", "rechtskraftdatum")


def related_documents(docs: DataFrame, refs: DataFrame) -> DataFrame:
    """Document references in both directions.

    One row per reference and direction: ``direction`` 'note' goes from an
    origin document to its note, 'origin' from the note back to its origin.
    ``related_*`` columns describe the document the row leads to.
    """
    edges = refs.filter(F.col("ursprung").isNotNull() & F.col("hinweis").isNotNull()).select(
        F.col("t_id").alias("reference"), "ursprung", "hinweis"
    )
    both = edges.select(
        "reference", F.col("ursprung").alias("document"), F.col("hinweis").alias("related"), F.lit("note").alias("direction")
    ).unionByName(
        edges.select(
            "reference", F.col("hinweis").alias("document"), F.col("ursprung").alias("related"),
            F.lit("origin").alias("direction"),
        )
    )
    d = docs.select("t_id", "art", "titel", "offiziellertitel")
    known = d.select(F.col("t_id").alias("document"))
    target = d.select(
        F.col("t_id").alias("related"),
        F.col("art").alias("related_art"),
        F.col("titel").alias("related_titel"),
        F.col("offiziellertitel").alias("related_offiziellertitel"),
    )
    return both.join(known, "document", "left_semi").join(target, "related").select(
        "reference", "direction", "document", "related", "related_art", "related_titel", "related_offiziellertitel"
    )


def nest_children(parent: DataFrame, children: DataFrame, fk: str, name: str,
                  fields: Sequence[str], order: str = "t_seq") -> DataFrame:
    """Attach child rows as an ordered list; parents without children get ``[]``.

    Children are aggregated per parent first (partial aggregation), then one
    left join attaches the lists.
    """
    lists = (
        children.filter(F.col(fk).isNotNull())
        .groupBy(F.col(fk).alias("_parent"))
        .agg(F.array_sort(F.collect_list(F.struct(F.col(order), F.col("t_id"), *[F.col(f) for f in fields]))).alias("_kids"))
    )
    return parent.join(lists, F.col("t_id") == F.col("_parent"), "left").withColumn(
        name, F.coalesce(F.col("_kids"), F.array().cast(lists.schema["_kids"].dataType))
    ).drop("_parent", "_kids")


def document_labels(docs: DataFrame) -> DataFrame:
    return docs.select(
        "t_id", text.document_label(F.col("abkuerzung"), F.col("titel"), F.col("offiziellenr"), F.col("t_id")).alias("label")
    )


def feature_labels(model: Mapping[str, DataFrame]) -> DataFrame:
    z = model["protection_zone"].select(
        F.lit("protection_zone").alias("table_name"), "t_id", text.zone_label(F.col("typ"), F.col("t_id")).alias("label")
    )
    a = model["reserve_areal"].select(
        F.lit("reserve_areal").alias("table_name"), "t_id", F.col("t_id").cast("string").alias("label")
    )
    s = model["sector_area"].select(
        F.lit("sector_area").alias("table_name"), "t_id", text.sector_label(F.col("typ"), F.col("t_id")).alias("label")
    )
    return z.unionByName(a).unionByName(s)


def status_labels(status: DataFrame) -> DataFrame:
    return status.select("t_id", text.status_label(F.col("rechtskraftdatum"), F.col("rechtsstatus")).alias("label"))


# Default order of each editing list: (table, sort column).
LISTING_ORDER = [
    ("legal_document", "publiziertab"),
    ("sector_area", "bemerkungen_lang"),
    ("protection_zone", "t_id"),
    ("legal_status", "rechtskraftdatum"),
]


def listing_order(key: str) -> list[Column]:
    """Ascending, NULL keys last, ties broken by ``t_id``."""
    return [F.col(key).asc_nulls_last(), F.col("t_id").asc_nulls_last()]


def sorted_listing(df: DataFrame, table: str, key: str) -> DataFrame:
    return positions(df.select("t_id", key), listing_order(key)).select(
        F.lit(table).alias("table_name"), "t_id", "position"
    )


def sorted_listings(model: Mapping[str, DataFrame]) -> DataFrame:
    frames = [sorted_listing(model[t], t, k) for t, k in LISTING_ORDER]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
