"""Publication layers: zones and areals with effective date and documents.

Document lists are built per feature from the link tables (distinct
documents, sorted by key); effective dates come from a left join to the status
table.  Both meet the features in one join.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zoneflow.operators import documents as docs_ops
from zoneflow.schemas import DOCUMENT_ENTRY

PUBLICATION_VIEW = "zone_areal_publication"
ZONE_VIEW = "zone_publication"

YES, NO = "ja", "nein"


def _empty_docs() -> F.Column:
    return F.array().cast(T.ArrayType(DOCUMENT_ENTRY))


def _with_date_and_documents(features: DataFrame, family: str, model: Mapping[str, DataFrame]) -> DataFrame:
    """``features`` with ``rechtskraftdatum`` and ``dokumente``.

    Both are joined to the keys alone, so that many features of one status
    move no geometry; the features are joined once, on their own key.
    """
    status = model["legal_status"].select(F.col("t_id").alias("_s"), "rechtskraftdatum")
    links = docs_ops.feature_links(model["zone_document_link"], model["areal_document_link"])
    lists = docs_ops.document_lists(links, model["legal_document"]).where(F.col("family") == family)
    lists = lists.select(F.col("feature").alias("_f"), F.col("dokumente").cast(T.ArrayType(DOCUMENT_ENTRY)))
    keys = features.select(F.col("t_id").alias("_t"), F.col("astatus").alias("_a")).distinct()
    about = keys.join(status, F.col("_a") == F.col("_s"), "left").join(lists, F.col("_t") == F.col("_f"), "left")
    about = about.select("_t", "_a", "rechtskraftdatum", F.coalesce("dokumente", _empty_docs()).alias("dokumente"))
    own = F.col("t_id").eqNullSafe(F.col("_t")) & F.col("astatus").eqNullSafe(F.col("_a"))
    return features.join(about, own).drop("_t", "_a")


def compliance(istaltrechtlich) -> F.Column:
    """Whether a feature follows current law: taken as "not decided under the old law"."""
    return ~istaltrechtlich


def publication_table(model: Mapping[str, DataFrame]) -> DataFrame:
    """One row per zone and areal: type, compliance, effective date, documents, polygon."""
    frames = []
    for family, table in (("zone", "protection_zone"), ("areal", "reserve_areal")):
        f = model[table].select("t_id", "typ", "istaltrechtlich", "astatus", "geometrie")
        f = _with_date_and_documents(f, family, model)
        frames.append(
            f.select(
                "t_id",
                "typ",
                compliance(F.col("istaltrechtlich")).alias("gesetzeskonform"),
                "rechtskraftdatum",
                "dokumente",
                F.col("geometrie").alias("apolygon"),
            )
        )
    return frames[0].unionByName(frames[1])


def publication_view(table: DataFrame, name: str = PUBLICATION_VIEW) -> DataFrame:
    """The publication table with its document list as JSON text, registered as a view."""
    view = table.select(
        "t_id",
        "typ",
        "gesetzeskonform",
        "rechtskraftdatum",
        F.to_json(F.col("dokumente"), {"ignoreNullFields": "false"}).alias("dokumente"),
        "apolygon",
    )
    view.createOrReplaceTempView(name)
    return view


def zone_publication_view(model: Mapping[str, DataFrame], yes: str = YES, no: str = NO,
                          name: str = ZONE_VIEW) -> DataFrame:
    """Zones with old-law flag and wording, effective date and documents; registered as a view."""
    z = model["protection_zone"].select("t_id", "typ", "istaltrechtlich", "astatus", "geometrie")
    z = _with_date_and_documents(z, "zone", model)
    view = z.select(
        "t_id",
        "typ",
        "istaltrechtlich",
        F.when(F.col("istaltrechtlich"), F.lit(yes)).when(~F.col("istaltrechtlich"), F.lit(no)).alias(
            "istaltrechtlich_text"
        ),
        "rechtskraftdatum",
        "dokumente",
        "geometrie",
    )
    view.createOrReplaceTempView(name)
    return view
