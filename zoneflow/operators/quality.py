"""Data-quality rules as table-wide checks.

Every rule returns violations in one shape,
``(table_name, t_id, column_name, rule, severity, value)``, so rules union
into one table.  Checks are single passes or anti/semi joins:

* not-null rules over many columns are one scan that explodes the list of
  NULL columns per row;
* uniqueness groups values (map-side partial counts) and semi-joins the
  duplicated values back, instead of a window that would gather a hot value
  into one task;
* references are left anti joins from non-NULL child keys to parent keys;
* code lists are tiny and broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.schemas import VIOLATION

ERROR = "error"
WARNING = "warning"


def violations(df: DataFrame, table: str, id_col: str, column: str, rule: str, severity: str,
               value: Column | None = None) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"),
        F.col(id_col).cast("bigint").alias("t_id"),
        F.lit(column).alias("column_name"),
        F.lit(rule).alias("rule"),
        F.lit(severity).alias("severity"),
        (value if value is not None else F.lit(None)).cast("string").alias("value"),
    )


def check_not_null(df: DataFrame, table: str, columns: Mapping[str, str], id_col: str = "t_id") -> DataFrame:
    """One violation per row and required column holding NULL; ``columns`` maps column to severity."""
    flagged = F.array_compact(
        F.array(
            *[
                F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("c"), F.lit(sev).alias("s")))
                for c, sev in columns.items()
            ]
        )
    )
    exploded = df.select(F.col(id_col).alias("_id"), F.explode(flagged).alias("_v"))
    return exploded.select(
        F.lit(table).alias("table_name"),
        F.col("_id").cast("bigint").alias("t_id"),
        F.col("_v.c").alias("column_name"),
        F.lit("not_null").alias("rule"),
        F.col("_v.s").alias("severity"),
        F.lit(None).cast("string").alias("value"),
    )


def check_unique(df: DataFrame, table: str, column: str, severity: str = ERROR, id_col: str = "t_id") -> DataFrame:
    """Every row whose non-NULL value in ``column`` occurs in at least two rows."""
    values = df.select(F.col(id_col).alias("_id"), F.col(column).alias("_v")).filter(F.col("_v").isNotNull())
    dupes = values.groupBy("_v").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select("_v")
    holders = values.join(dupes, "_v", "left_semi")
    return violations(holders, table, "_id", column, "unique", severity, F.col("_v"))


def check_unique_columns(df: DataFrame, table: str, columns: Sequence[tuple[str, str]],
                         id_col: str = "t_id") -> DataFrame:
    """``check_unique`` for several columns of one table in a single pass.

    Each row contributes one ``(column, value)`` pair per checked column; one
    grouping finds the values held more than once and one semi join returns
    their holders.  Values are compared as their text, which for keys and
    strings is exact.
    """
    pairs = df.select(
        F.col(id_col).alias("_id"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v"), F.lit(sev).alias("s"))
                    for c, sev in columns
                ]
            )
        ).alias("_p"),
    ).select("_id", F.col("_p.c").alias("_c"), F.col("_p.v").alias("_v"), F.col("_p.s").alias("_s"))
    pairs = pairs.filter(F.col("_v").isNotNull())
    dupes = pairs.groupBy("_c", "_v").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select("_c", "_v")
    holders = pairs.join(dupes, ["_c", "_v"], "left_semi")
    return holders.select(
        F.lit(table).alias("table_name"),
        F.col("_id").cast("bigint").alias("t_id"),
        F.col("_c").alias("column_name"),
        F.lit("unique").alias("rule"),
        F.col("_s").alias("severity"),
        F.col("_v").alias("value"),
    )


def check_references(child: DataFrame, table: str, fk: str, parent: DataFrame, parent_key: str = "t_id",
                     id_col: str = "t_id") -> DataFrame:
    """Child rows whose non-NULL ``fk`` matches no parent key."""
    keys = parent.select(F.col(parent_key).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    dangling = child.filter(F.col(fk).isNotNull()).join(keys, F.col(fk) == F.col("_k"), "left_anti")
    return violations(dangling, table, id_col, fk, "reference", ERROR, F.col(fk))


def check_codes(df: DataFrame, table: str, column: str, codes: DataFrame, id_col: str = "t_id") -> DataFrame:
    """Non-NULL values that are no ``ilicode`` of the given code list (exact comparison)."""
    valid = F.broadcast(codes.select(F.col("ilicode").alias("_code")).distinct())
    bad = df.filter(F.col(column).isNotNull()).join(valid, F.col(column) == F.col("_code"), "left_anti")
    return violations(bad, table, id_col, column, "code", ERROR, F.col(column))


def check_range(df: DataFrame, table: str, column: str, lo: int, hi: int, id_col: str = "t_id") -> DataFrame:
    """Non-NULL values outside ``lo .. hi`` (inclusive)."""
    bad = df.filter(F.col(column).isNotNull() & ~F.col(column).between(lo, hi))
    return violations(bad, table, id_col, column, "range", ERROR, F.col(column))


def check_url(docs: DataFrame, table: str = "legal_document", column: str = "textimweb") -> DataFrame:
    """Warn on non-NULL URLs not starting with ``http`` (case-sensitive)."""
    bad = docs.filter(F.col(column).isNotNull() & ~F.col(column).startswith("http"))
    return violations(bad, table, "t_id", column, "url", WARNING, F.col(column))


def check_cantonal_type(zones: DataFrame, table: str = "protection_zone") -> DataFrame:
    """Cantonal zones need an S3P type name; other zones none (``_NULL_`` text counts as none)."""
    v = F.coalesce(F.col("kantonaletypbezeichnung"), F.lit("_NULL_"))
    cantonal = F.coalesce(F.col("typ").contains("kantonal"), F.lit(False))
    passes = F.when(cantonal, v.contains("S3P")).otherwise(v.contains("_NULL_"))
    bad = zones.filter(~passes)
    return violations(bad, table, "t_id", "kantonaletypbezeichnung", "cantonal_type", ERROR,
                      F.col("kantonaletypbezeichnung"))


def check_multiplicity(features: DataFrame, table: str, links: DataFrame, fk: str) -> DataFrame:
    """Features that no link row names (the link's document may be missing)."""
    linked = links.select(F.col(fk).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    lonely = features.join(linked, F.col("t_id") == F.col("_k"), "left_anti")
    return violations(lonely, table, "t_id", "documents", "multiplicity", ERROR)


def check_code_lists(codes: DataFrame) -> DataFrame:
    """Label fields present and ``itfcode`` unique within each list."""
    required = ["ilicode", "inactive", "dispname"]
    flagged = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]))
    nulls = codes.select("liste", "itfcode", "ilicode", F.explode(flagged).alias("column_name")).select(
        "liste", "itfcode", "ilicode", "column_name", F.lit("not_null").alias("rule"), F.lit(ERROR).alias("severity")
    )
    keyed = codes.filter(F.col("itfcode").isNotNull())
    dupes = keyed.groupBy("liste", "itfcode").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    unique = keyed.join(dupes.select("liste", "itfcode"), ["liste", "itfcode"], "left_semi").select(
        "liste", "itfcode", "ilicode", F.lit("itfcode").alias("column_name"), F.lit("unique").alias("rule"),
        F.lit(ERROR).alias("severity"),
    )
    return nulls.unionByName(unique)


# --- the model's rules -------------------------------------------------------

NOT_NULL = {
    "legal_status": {"t_id": ERROR, "rechtsstatus": ERROR, "rechtskraftdatum": ERROR},
    "protection_zone": {"t_id": ERROR, "typ": ERROR, "istaltrechtlich": ERROR, "astatus": ERROR, "bemerkungen_lang": ERROR},
    "reserve_areal": {"t_id": ERROR, "typ": ERROR, "istaltrechtlich": ERROR, "astatus": ERROR},
    "sector_area": {"t_id": ERROR, "typ": ERROR, "bemerkungen_lang": ERROR},
    "legal_document": {
        "t_id": ERROR, "art": ERROR, "titel": ERROR, "publiziertab": ERROR, "rechtsstatus": ERROR,
        "textimweb": ERROR, "offiziellertitel": WARNING,
    },
    "zone_document_link": {"t_id": ERROR, "rechtsvorschrift": ERROR, "schutzzone": ERROR},
    "areal_document_link": {"t_id": ERROR, "rechtsvorschrift": ERROR, "areal": ERROR},
}

# (table, column, severity, key column reported as t_id)
UNIQUE = [
    *[(t, "t_id", ERROR, "t_id") for t in NOT_NULL],
    ("legacy_zone_areal", "ogc_fid", ERROR, "ogc_fid"),
    ("legacy_inflow_sector", "ogc_fid", ERROR, "ogc_fid"),
    ("legacy_protection_sector", "ogc_fid", ERROR, "ogc_fid"),
    ("legal_document", "textimweb", ERROR, "t_id"),
    ("legal_document", "offiziellertitel", WARNING, "t_id"),
]

# (child table, foreign key, parent table, association the key belongs to)
REFERENCES = [
    ("protection_zone", "astatus", "legal_status", None),
    ("reserve_areal", "astatus", "legal_status", None),
    ("zone_document_link", "rechtsvorschrift", "legal_document", "zone_documents"),
    ("areal_document_link", "rechtsvorschrift", "legal_document", "areal_documents"),
    ("zone_document_link", "schutzzone", "protection_zone", None),
    ("areal_document_link", "areal", "reserve_areal", None),
]

# (table, column, code list)
CODED = [
    ("protection_zone", "typ", "zone_type"),
    ("reserve_areal", "typ", "areal_type"),
    ("sector_area", "typ", "sector_type"),
    ("legal_document", "art", "document_kind"),
    ("legal_document", "titel", "document_title"),
    ("legal_status", "rechtsstatus", "legal_status"),
    ("legal_document", "rechtsstatus", "legal_status"),
]

# Document associations: (name, link table, feature key, feature table)
ASSOCIATIONS = [
    ("zone_documents", "zone_document_link", "schutzzone", "protection_zone"),
    ("areal_documents", "areal_document_link", "areal", "reserve_areal"),
]


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def all_not_null(model: Mapping[str, DataFrame]) -> DataFrame:
    return _union([check_not_null(model[t], t, cols) for t, cols in NOT_NULL.items()])


def all_unique(tables: Mapping[str, DataFrame]) -> DataFrame:
    """All uniqueness rules, one pass per table."""
    by_table: dict[tuple[str, str], list[tuple[str, str]]] = {}
    for t, c, sev, idc in UNIQUE:
        by_table.setdefault((t, idc), []).append((c, sev))
    return _union([check_unique_columns(tables[t], t, cols, idc) for (t, idc), cols in by_table.items()])


def all_references(model: Mapping[str, DataFrame], skip_associations: Sequence[str] = ()) -> DataFrame:
    return _union(
        [
            check_references(model[child], child, fk, model[parent])
            for child, fk, parent, assoc in REFERENCES
            if assoc is None or assoc not in skip_associations
        ]
    )


def all_codes(model: Mapping[str, DataFrame], code_list: DataFrame) -> DataFrame:
    return _union(
        [check_codes(model[t], t, c, code_list.filter(F.col("liste") == F.lit(lst))) for t, c, lst in CODED]
    )


def all_multiplicity(model: Mapping[str, DataFrame], associations: Sequence[str] | None = None) -> DataFrame:
    chosen = [a for a in ASSOCIATIONS if associations is None or a[0] in associations]
    return _union([check_multiplicity(model[ft], ft, model[lt], fk) for _, lt, fk, ft in chosen])


@dataclass
class ValidatorSettings:
    """Validation switches: a global one and, per document association, target and multiplicity."""

    enabled: bool = True
    target_off: set[str] = field(default_factory=set)
    multiplicity_off: set[str] = field(default_factory=set)


# As shipped: both document associations have the target and multiplicity checks off.
SHIPPED = ValidatorSettings(
    enabled=True,
    target_off={"zone_documents", "areal_documents"},
    multiplicity_off={"zone_documents", "areal_documents"},
)


def validate_model(tables: Mapping[str, DataFrame], code_list: DataFrame,
                   settings: ValidatorSettings = SHIPPED) -> DataFrame:
    """All rules in one violation table, honouring the validator switches."""
    frames = [
        all_not_null(tables),
        all_unique(tables),
        all_references(tables, sorted(settings.target_off)),
        all_codes(tables, code_list),
        check_range(tables["legal_document"], "legal_document", "gemeinde", 1, 9999),
        check_url(tables["legal_document"]),
        check_cantonal_type(tables["protection_zone"]),
    ]
    wanted = [a for a, *_ in ASSOCIATIONS if a not in settings.multiplicity_off]
    if wanted:
        frames.append(all_multiplicity(tables, wanted))
    if not settings.enabled:
        return code_list.sparkSession.createDataFrame([], VIOLATION)
    return _union(frames)
