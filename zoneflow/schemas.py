"""Declared Spark schemas of every table the library reads or writes.

Tables are always read with these schemas, never inferred, so a changed source
file fails loudly instead of silently changing types.  Parquet reads make every
column nullable; the quality operators check what the model requires.
"""

from __future__ import annotations

from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])

# Geometry: parts > rings > vertices.  Ring 0 of a part is its shell, later
# rings are holes, rings are closed.  srid 2056 is planar metres.
GEOM = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("srid", T.IntegerType()),
        T.StructField("polys", T.ArrayType(T.ArrayType(T.ArrayType(POINT)))),
    ]
)


def _s(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


S, L, I, D, B, DT, SH = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.DoubleType(),
    T.BooleanType(),
    T.DateType(),
    T.ShortType(),
)

LEGACY_ZONE_AREAL = _s(
    ("ogc_fid", L),
    ("wkb_geometry", GEOM),
    ("zone", S),
    ("new_date", DT),
    ("archive_date", DT),
    ("archive", SH),
    ("rrbnr", I),
    ("rrb_date", DT),
)

LEGACY_INFLOW_SECTOR = _s(
    ("ogc_fid", L),
    ("wkb_geometry", GEOM),
    ("name", S),
    ("im_kanton", D),
    ("typ", S),
    ("archive", SH),
    ("archive_date", DT),
    ("new_date", DT),
)

LEGACY_PROTECTION_SECTOR = _s(
    ("ogc_fid", L),
    ("wkb_geometry", GEOM),
    ("erf_datum", I),
    ("zone", S),
    ("erfasser", S),
    ("symbol", I),
    ("new_date", DT),
    ("archive_date", DT),
    ("archive", SH),
)

LEGAL_STATUS = _s(
    ("t_id", L),
    ("rechtsstatus", S),
    ("rechtskraftdatum", DT),
    ("bemerkungen", S),
    ("bemerkungen_lang", S),
    ("kantonalerstatus", S),
    ("kantonalerstatus_lang", S),
)

PROTECTION_ZONE = _s(
    ("t_id", L),
    ("identifikator", S),
    ("geometrie", GEOM),
    ("bemerkungen", S),
    ("bemerkungen_lang", S),
    ("typ", S),
    ("kantonaletypbezeichnung", S),
    ("kantonaletypbezeichnung_lang", S),
    ("istaltrechtlich", B),
    ("astatus", L),
)

RESERVE_AREAL = _s(
    ("t_id", L),
    ("identifikator", S),
    ("geometrie", GEOM),
    ("bemerkungen", S),
    ("bemerkungen_lang", S),
    ("typ", S),
    ("istaltrechtlich", B),
    ("astatus", L),
)

SECTOR_AREA = _s(
    ("t_id", L),
    ("identifikator", S),
    ("geometrie", GEOM),
    ("typ", S),
    ("kantonaletypbezeichnung", S),
    ("kantonaletypbezeichnung_lang", S),
    ("bemerkungen", S),
    ("bemerkungen_lang", S),
)

LEGAL_DOCUMENT = _s(
    ("t_id", L),
    ("art", S),
    ("titel", S),
    ("offiziellertitel", S),
    ("abkuerzung", S),
    ("offiziellenr", S),
    ("kanton", S),
    ("gemeinde", I),
    ("publiziertab", DT),
    ("rechtsstatus", S),
    ("textimweb", S),
    ("dokument", T.BinaryType()),
)

ZONE_DOCUMENT_LINK = _s(("t_id", L), ("rechtsvorschrift", L), ("schutzzone", L))
AREAL_DOCUMENT_LINK = _s(("t_id", L), ("rechtsvorschrift", L), ("areal", L))

MUNICIPALITY = _s(("t_id", L), ("gemeindename", S), ("bfs_gemeindenummer", I), ("geometrie", GEOM))

CODE_LIST = _s(
    ("liste", S),
    ("itfcode", I),
    ("ilicode", S),
    ("seq", I),
    ("inactive", B),
    ("dispname", S),
    ("description", S),
)

# Child tables of the normalised document model.
DOCUMENT_REFERENCE = _s(("t_id", L), ("t_ili_tid", S), ("ursprung", L), ("hinweis", L))
LOCALISED_TEXT = _s(("t_id", L), ("t_seq", I), ("alanguage", S), ("atext", S), ("parent", L))
FURTHER_CANTON = _s(("t_id", L), ("t_seq", I), ("avalue", S), ("dokument_weiterekantone", L))

LEGACY_TABLES = {
    "legacy_zone_areal": LEGACY_ZONE_AREAL,
    "legacy_inflow_sector": LEGACY_INFLOW_SECTOR,
    "legacy_protection_sector": LEGACY_PROTECTION_SECTOR,
}

# The seven model tables, in the order a promotion copies them.
MODEL_TABLES = {
    "legal_status": LEGAL_STATUS,
    "reserve_areal": RESERVE_AREAL,
    "protection_zone": PROTECTION_ZONE,
    "legal_document": LEGAL_DOCUMENT,
    "sector_area": SECTOR_AREA,
    "areal_document_link": AREAL_DOCUMENT_LINK,
    "zone_document_link": ZONE_DOCUMENT_LINK,
}

OTHER_TABLES = {"municipality": MUNICIPALITY, "code_list": CODE_LIST}

ALL_TABLES = {**LEGACY_TABLES, **MODEL_TABLES, **OTHER_TABLES}

# Staging copy of the three legacy tables, one shape for all of them.
STAGING = _s(
    ("source_table", S),
    ("ogc_fid", L),
    ("wkb_geometry", GEOM),
    ("zone", S),
    ("typ", S),
    ("name", S),
    ("im_kanton", D),
    ("erf_datum", I),
    ("erfasser", S),
    ("symbol", I),
    ("rrbnr", I),
    ("rrb_date", DT),
    ("new_date", DT),
    ("archive_date", DT),
    ("archive", SH),
)

VIOLATION = _s(
    ("table_name", S),
    ("t_id", L),
    ("column_name", S),
    ("rule", S),
    ("severity", S),
    ("value", S),
)

DOCUMENT_ENTRY = _s(
    ("t_id", L),
    ("art", S),
    ("titel", S),
    ("offiziellertitel", S),
    ("offiziellenr", S),
    ("publiziertab", DT),
    ("textimweb", S),
)


# Child rows and references of the model, with keys of their own.
DOCUMENT_REFERENCE = "t_id bigint, t_ili_tid string, ursprung bigint, hinweis bigint"
LOCALISED_TEXT = (
    "t_id bigint, t_seq bigint, alanguage string, atext string, parent_document bigint, parent_zone bigint, "
    "parent_areal bigint, parent_sector bigint, parent_status bigint"
)
FURTHER_CANTON = "t_id bigint, t_seq bigint, avalue string, dokument_weiterekantone bigint"
