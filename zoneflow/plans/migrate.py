"""Migration of the legacy polygon tables into the normalised model.

The plan per family (zones, areals):

1. keep current rows of the family (``archive = 0``, split on the untrimmed
   zone code) and fail on a kept row without decree date;
2. group the rows, before any geometry work, into one in-force status per
   decree: ``groupBy(rrb_id, rrbnr).max(rrb_date)`` with map-side combine, so a
   decree holding a large share of rows is no hot spot;
3. build a key table with one small row per legacy row: its part count, the
   first id of its parts (``assign_ids`` weighted by the part count) and its
   status id (equi-join on ``rrb_id``; broadcast when the counted status table
   is small, otherwise a shuffle join that AQE splits on skew);
4. join the key table back to the geometry rows once and split every
   geometry into one row per polygon part (``posexplode``): part ids are the
   row's first id plus the part position, so the geometry is shuffled at most
   once and not at all while the key table fits a broadcast;
5. derive the three documents per status and the three links per part
   arithmetically from the ids, links straight from the key table, so neither
   needs a join, a numbering pass or the geometry.

Ids depend only on the rows, so recomputing any of these frames gives the same
ids; the key tables are checkpointed anyway, since both the feature and the
link writes read them and recomputing them would scan the geometry again.

Ids follow one key space: sectors first, then per family a block of statuses,
parts, documents (3 per status) and links (3 per part).
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow import schemas
from zoneflow.functions import geometry as geo
from zoneflow.functions import text
from zoneflow.operators.keys import assign_ids
from zoneflow.session import stage
from zoneflow.sources.tables import conform

# A status or key table up to this many rows is broadcast to the larger side.
BROADCAST_ROWS = 1_000_000

# Document kinds created for every decree: (kind, art, titel, carries the number).
DOCUMENT_KINDS = (
    (1, "Rechtsvorschrift", "Regierungsratsbeschluss", True),
    (2, "Rechtsvorschrift", "Schutzzonenreglement", False),
    (3, "Hinweis", "Schutzzonenplan", False),
)

NULL_DATE_MESSAGE = "legacy zone or areal row without rrb_date: the decree status needs a date"


def current_rows(df: DataFrame) -> DataFrame:
    """Rows with ``archive = 0``; a NULL archive drops the row."""
    return df.filter(F.col("archive") == 0)


def in_canton(df: DataFrame) -> DataFrame:
    """Inflow sectors lying wholly in the canton: ``im_kanton`` exactly 1.0 (NULL drops the row)."""
    return df.filter(F.col("im_kanton") == F.lit(1.0))


def zone_rows(df: DataFrame) -> DataFrame:
    """Zone family: ``zone <> 'SARE'`` untrimmed, so ``'SARE '`` is a zone and NULL is lost."""
    return df.filter(F.col("zone") != F.lit("SARE"))


def areal_rows(df: DataFrame) -> DataFrame:
    """Areal family: ``zone = 'SARE'`` exactly."""
    return df.filter(F.col("zone") == F.lit("SARE"))


def require_decree_date(df: DataFrame) -> DataFrame:
    """Fail the job on any row without ``rrb_date`` (checked lazily, row by row)."""
    return df.filter(
        F.when(F.col("rrb_date").isNull(), F.raise_error(F.lit(NULL_DATE_MESSAGE))).otherwise(F.lit(True))
    )


def dump_parts(df: DataFrame, geom: str, keep: list[str]) -> DataFrame:
    """One row per polygon part, ``partindex`` 1-based; NULL or empty geometry gives none."""
    exploded = df.select(*keep, F.posexplode(F.col(geom).getField("polys")).alias("_pos", "_part"))
    return exploded.select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias("partindex"),
        geo.single_polygon(F.col("_part")).alias("geometrie"),
    )


def missing_decree_dates(legacy_zone_areal: DataFrame) -> DataFrame:
    """Current zone and areal rows without decree date: the rows that stop a migration."""
    rows = current_rows(legacy_zone_areal).filter(F.col("zone").isNotNull() & F.col("rrb_date").isNull())
    return rows.select(
        F.when(F.col("zone") == F.lit("SARE"), F.lit("areal")).otherwise(F.lit("zone")).alias("family"),
        "ogc_fid",
        "zone",
        "rrbnr",
        "new_date",
    )


def with_decree_key(df: DataFrame) -> DataFrame:
    return df.withColumn("rrb_id", text.decree_key(F.col("rrb_date"), F.col("rrbnr")))


def decree_groups(kept: DataFrame, family: str) -> DataFrame:
    """One in-force status per distinct ``(rrb_id, rrbnr)``, dated by its latest decree date."""
    return (
        kept.groupBy("rrb_id", "rrbnr")
        .agg(F.max("rrb_date").alias("rechtskraftdatum"))
        .select(
            F.lit(family).alias("family"),
            "rrb_id",
            "rrbnr",
            F.lit(text.IN_FORCE).alias("rechtsstatus"),
            "rechtskraftdatum",
        )
    )


def expand_documents(status: DataFrame, doc_base: int, status_base: int) -> DataFrame:
    """Three documents per status; ids follow the status id arithmetically."""
    kinds = F.array(
        *[
            F.struct(
                F.lit(k).alias("kind"),
                F.lit(art).alias("art"),
                F.lit(titel).alias("titel"),
                (F.col("rrbnr").cast("string") if numbered else F.lit(None).cast("string")).alias("offiziellenr"),
            )
            for k, art, titel, numbered in DOCUMENT_KINDS
        ]
    )
    return status.select(
        "family",
        "rrb_id",
        "rrbnr",
        F.col("t_id").alias("_sid"),
        F.col("rechtskraftdatum").alias("publiziertab"),
        F.inline(kinds),
    ).select(
        "family",
        "rrb_id",
        "rrbnr",
        "kind",
        (F.lit(doc_base) + F.lit(3) * (F.col("_sid") - F.lit(status_base)) + F.col("kind") - 1)
        .cast("bigint")
        .alias("t_id"),
        "art",
        "titel",
        "offiziellenr",
        F.lit(text.CANTON).alias("kanton"),
        F.lit(text.IN_FORCE).alias("rechtsstatus"),
        "publiziertab",
        F.lit(None).cast("string").alias("offiziellertitel"),
        F.lit(None).cast("string").alias("textimweb"),
    )


def link_documents(row_keys: DataFrame, family: str, link_base: int, feature_base: int,
                   doc_base: int, status_base: int) -> DataFrame:
    """Three links per part, to the three documents of its decree, from the key table alone."""
    kinds = F.array(*[F.lit(k) for k, *_ in DOCUMENT_KINDS])
    parts = row_keys.select(
        "ogc_fid", "rrb_id", "first_id", "astatus",
        F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1)).alias("_pos"),
    )
    return parts.select(
        F.lit(family).alias("family"),
        "ogc_fid",
        (F.col("_pos") + 1).cast("int").alias("partindex"),
        F.explode(kinds).alias("kind"),
        "rrb_id",
        (F.col("first_id") + F.col("_pos")).alias("_fid"),
        F.col("astatus").alias("_sid"),
    ).select(
        "family",
        "ogc_fid",
        "partindex",
        F.col("kind").cast("int").alias("kind"),
        "rrb_id",
        (F.lit(link_base) + F.lit(3) * (F.col("_fid") - F.lit(feature_base)) + F.col("kind") - 1)
        .cast("bigint")
        .alias("t_id"),
        (F.lit(doc_base) + F.lit(3) * (F.col("_sid") - F.lit(status_base)) + F.col("kind") - 1)
        .cast("bigint")
        .alias("rechtsvorschrift"),
        F.col("_fid").cast("bigint").alias("feature"),
    )


@dataclass
class Family:
    """The four tables one family contributes, with their block layout."""

    name: str
    status: DataFrame
    features: DataFrame
    documents: DataFrame
    links: DataFrame
    n_status: int
    n_features: int
    start: int
    held: tuple[DataFrame, ...] = ()

    @property
    def next_start(self) -> int:
        return self.start + 4 * self.n_status + 4 * self.n_features

    def release(self) -> None:
        """Drop the frames kept in memory for this family's writes."""
        for df in self.held:
            df.unpersist()


def _small(df: DataFrame, rows: int) -> DataFrame:
    """Broadcast a side whose counted size is below the bound."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def part_count(geom: str) -> F.Column:
    """Polygon parts of a geometry; 0 for NULL or empty ones."""
    return F.coalesce(F.size(F.col(geom).getField("polys")), F.lit(0))


def migrate_family(legacy_zone_areal: DataFrame, family: str, start: int, missing_dates: str = "fail") -> Family:
    """Build status, features, documents and links of one family from the legacy table.

    ``missing_dates`` decides what a kept row without decree date does:
    ``"fail"`` stops the job, ``"skip"`` leaves the row out (list such rows
    with ``missing_decree_dates`` first).
    """
    rows = current_rows(legacy_zone_areal)
    rows = zone_rows(rows) if family == "zone" else areal_rows(rows)
    if missing_dates == "skip":
        dated = rows.filter(F.col("rrb_date").isNotNull())
    elif missing_dates == "fail":
        dated = require_decree_date(rows)
    else:
        raise ValueError(f"missing_dates must be 'fail' or 'skip', not {missing_dates!r}")
    kept = with_decree_key(dated)

    # kept in memory (spilling to disk): counting, numbering and the status and
    # document writes all read the groups, which otherwise rescan the legacy table
    groups = decree_groups(kept, family).persist()
    numbered_status = assign_ids(groups, ["rrb_id", "rrbnr"], start)
    status = numbered_status.df
    n_status = numbered_status.count
    feature_base = start + n_status

    counted = (
        kept.select("ogc_fid", "rrb_id", part_count("wkb_geometry").alias("n_parts"))
        .filter(F.col("n_parts") > 0)
        .persist()
    )
    numbered = assign_ids(counted, ["ogc_fid"], feature_base, id_col="first_id", weight="n_parts")
    status_keys = _small(status.select("rrb_id", F.col("t_id").alias("astatus")), n_status)
    row_keys = stage(numbered.df.join(status_keys, "rrb_id"))
    counted.unpersist()
    n_features = numbered.count

    if family == "zone":
        typ = text.recode(F.col("zone"), text.ZONE_CODES, text.UNMAPPED_ZONE)
        old_law = text.old_law_flag(F.col("rrb_date"))
    else:
        typ = F.lit(text.AREAL_TYPE)
        old_law = F.lit(False)
    geo_rows = kept.select("ogc_fid", typ.alias("typ"), old_law.alias("istaltrechtlich"), "wkb_geometry")
    joined = geo_rows.join(_small(row_keys.select("ogc_fid", "rrb_id", "first_id", "astatus"), numbered.rows), "ogc_fid")
    parts = dump_parts(joined, "wkb_geometry", ["ogc_fid", "rrb_id", "typ", "istaltrechtlich", "first_id", "astatus"])
    features = parts.select(
        "ogc_fid",
        "partindex",
        (F.col("first_id") + F.col("partindex") - 1).cast("bigint").alias("t_id"),
        "typ",
        "istaltrechtlich",
        text.lineage_note(F.col("ogc_fid"), F.col("partindex")).alias("bemerkungen"),
        F.lit(text.LANGUAGE).alias("bemerkungen_lang"),
        "rrb_id",
        "astatus",
        "geometrie",
    )

    doc_base = feature_base + n_features
    link_base = doc_base + 3 * n_status
    documents = expand_documents(status, doc_base, start)
    links = link_documents(row_keys, family, link_base, feature_base, doc_base, start)
    return Family(family, status, features, documents, links, n_status, n_features, start, (groups,))


def ids_of_family(legacy_zone_areal: DataFrame, family: str) -> int:
    """How many ids the dated rows of a family take, counted without building its tables."""
    rows = current_rows(legacy_zone_areal)
    rows = zone_rows(rows) if family == "zone" else areal_rows(rows)
    dated = with_decree_key(rows.filter(F.col("rrb_date").isNotNull()))
    n_features = dated.agg(F.sum(part_count("wkb_geometry"))).first()[0] or 0
    return 4 * (decree_groups(dated, family).count() + n_features)


def migrate_one_family(legacy: dict[str, DataFrame], family: str, start: int = 1) -> Family:
    """One family alone, with the ids it gets in a full migration.

    Rows of the other family are only counted, so they can't stop it.
    """
    sectors = sector_rows(legacy["legacy_inflow_sector"], legacy["legacy_protection_sector"])
    start += sectors.agg(F.sum(part_count("wkb_geometry"))).first()[0] or 0
    if family == "areal":
        start += ids_of_family(legacy["legacy_zone_areal"], "zone")
    return migrate_family(legacy["legacy_zone_areal"], family, start)


def sector_rows(inflow: DataFrame, protection: DataFrame) -> DataFrame:
    """Current inflow (fully inside the canton) and protection sectors with recoded types."""
    gszustr = in_canton(current_rows(inflow)).select(
        F.lit("gszustr").alias("source_table"),
        "ogc_fid",
        text.recode(F.col("typ"), text.INFLOW_CODES, text.UNMAPPED_TYP).alias("typ"),
        "wkb_geometry",
    )
    gsab = current_rows(protection).select(
        F.lit("gsab").alias("source_table"),
        "ogc_fid",
        text.recode(F.col("zone"), text.PROTECTION_CODES, text.UNMAPPED_ZONE).alias("typ"),
        "wkb_geometry",
    )
    return gszustr.unionByName(gsab)


def migrate_sectors(inflow: DataFrame, protection: DataFrame, start: int = 1) -> tuple[DataFrame, int]:
    """Single-polygon sectors with recoded types, lineage remark and dense ids; also the ids used."""
    rows = sector_rows(inflow, protection)
    keys = ["source_table", "ogc_fid"]
    counted = (
        rows.select(*keys, part_count("wkb_geometry").alias("n_parts")).filter(F.col("n_parts") > 0).persist()
    )
    numbered = assign_ids(counted, keys, start, id_col="first_id", weight="n_parts")
    row_keys = stage(numbered.df.select(*keys, "first_id"))
    counted.unpersist()
    parts = dump_parts(rows.join(_small(row_keys, numbered.rows), keys), "wkb_geometry", [*keys, "typ", "first_id"])
    sectors = parts.select(
        "source_table",
        "ogc_fid",
        "partindex",
        (F.col("first_id") + F.col("partindex") - 1).cast("bigint").alias("t_id"),
        "typ",
        text.lineage_note(F.col("ogc_fid"), F.col("partindex"), F.col("source_table")).alias("bemerkungen"),
        F.lit(text.LANGUAGE).alias("bemerkungen_lang"),
        "geometrie",
    )
    return sectors, numbered.count


@dataclass
class Migration:
    sectors: DataFrame
    n_sectors: int
    zones: Family
    areals: Family

    @property
    def next_id(self) -> int:
        return self.areals.next_start

    def release(self) -> None:
        """Drop the frames kept in memory once the tables are written."""
        self.zones.release()
        self.areals.release()

    def model_tables(self) -> dict[str, DataFrame]:
        """The seven model tables in their declared shapes."""
        z, a = self.zones, self.areals
        return {
            "legal_status": conform(z.status.unionByName(a.status), schemas.LEGAL_STATUS),
            "reserve_areal": conform(a.features, schemas.RESERVE_AREAL),
            "protection_zone": conform(z.features, schemas.PROTECTION_ZONE),
            "legal_document": conform(z.documents.unionByName(a.documents), schemas.LEGAL_DOCUMENT),
            "sector_area": conform(self.sectors, schemas.SECTOR_AREA),
            "areal_document_link": conform(a.links.withColumnRenamed("feature", "areal"), schemas.AREAL_DOCUMENT_LINK),
            "zone_document_link": conform(z.links.withColumnRenamed("feature", "schutzzone"), schemas.ZONE_DOCUMENT_LINK),
        }

    def counts(self, written: Mapping[str, DataFrame]) -> list[tuple[str, str, int]]:
        """Rows per step and target, counted in the model tables that were ``written``."""
        areal = F.col("t_id") >= self.areals.start  # areals take the last keys
        shared = {
            target: written[table].agg(F.count_if(~areal), F.count_if(areal)).first()
            for target, table in (("status", "legal_status"), ("document", "legal_document"))
        }
        rows = [("sectors", "sector", written["sector_area"].count())]
        families = (("zones", "protection_zone", "zone_document_link"), ("areals", "reserve_areal", "areal_document_link"))
        for i, (step, features, links) in enumerate(families):
            rows += [
                (step, "status", shared["status"][i]),
                (step, "feature", written[features].count()),
                (step, "document", shared["document"][i]),
                (step, "link", written[links].count()),
            ]
        return rows


# Label of each written target in the count messages, per step.
MESSAGE_LABELS = {
    ("sectors", "sector"): "gsbereich",
    ("zones", "status"): "status",
    ("zones", "feature"): "gszone",
    ("zones", "document"): "dokument",
    ("zones", "link"): "rechtsvorschriftgwszone",
    ("areals", "status"): "status",
    ("areals", "feature"): "gwsareal",
    ("areals", "document"): "dokument",
    ("areals", "link"): "rechtsvorschriftgwsareal",
}


def count_messages(counts: list[tuple[str, str, int]]) -> list[str]:
    """One message per written target: ``<step>: <n> Zeilen in [<label>] eingefuegt.``"""
    return [f"{step}: {n} Zeilen in [{MESSAGE_LABELS.get((step, target), target)}] eingefuegt."
            for step, target, n in counts]


def migrate(legacy: dict[str, DataFrame], start: int = 1, missing_dates: str = "fail") -> Migration:
    """Sectors, then zones, then areals, in one key space starting at ``start``."""
    sectors, n_sectors = migrate_sectors(legacy["legacy_inflow_sector"], legacy["legacy_protection_sector"], start)
    zones = migrate_family(legacy["legacy_zone_areal"], "zone", start + n_sectors, missing_dates)
    areals = migrate_family(legacy["legacy_zone_areal"], "areal", zones.next_start, missing_dates)
    return Migration(sectors, n_sectors, zones, areals)
