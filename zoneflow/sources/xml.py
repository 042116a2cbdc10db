"""XML transfer of the model: one record per row, keys as identifiers.

Each model table is written as its own folder of XML part files with Spark's
XML source.  A record element is named after the model class
(``Model.Topic.Class``), carries the row's ``t_id`` as its ``TID`` attribute
and every foreign key as a child element with a ``REF`` attribute.  The
geometry follows the transfer format's surface structure (surface >
boundary > polyline > coord) with explicit counts, so empty lists and NULL
stay distinct; the binary document payload travels as base64 text.

Reading uses declared schemas and keeps surrounding white space, so the
round trip returns every value unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zoneflow import schemas

MODEL = "PlanerischerGewaesserschutz_LV95_V1_1"

# Model table -> (transfer class, foreign keys as (column, referenced class)).
CLASSES = {
    "legal_status": (f"{MODEL}.GWSZonen.Status", []),
    "reserve_areal": (f"{MODEL}.GWSZonen.GWSAreal", [("astatus", "Status")]),
    "protection_zone": (f"{MODEL}.GWSZonen.GWSZone", [("astatus", "Status")]),
    "legal_document": (f"{MODEL}.GWSZonen.Dokument", []),
    "sector_area": (f"{MODEL}.GSBereiche.GSBereich", []),
    "areal_document_link": (
        f"{MODEL}.GWSZonen.RechtsvorschriftGWSAreal",
        [("rechtsvorschrift", "Rechtsvorschrift"), ("areal", "GWSAreal")],
    ),
    "zone_document_link": (
        f"{MODEL}.GWSZonen.RechtsvorschriftGWSZone",
        [("rechtsvorschrift", "Rechtsvorschrift"), ("schutzzone", "GWSZone")],
    ),
}

_COORD = T.StructType([T.StructField("C1", T.DoubleType()), T.StructField("C2", T.DoubleType())])
_POLYLINE = T.StructType([T.StructField("_n", T.IntegerType()), T.StructField("COORD", T.ArrayType(_COORD))])
_BOUNDARY = T.StructType([T.StructField("POLYLINE", _POLYLINE)])
_SURFACE = T.StructType([T.StructField("_n", T.IntegerType()), T.StructField("BOUNDARY", T.ArrayType(_BOUNDARY))])
XML_GEOM = T.StructType(
    [
        T.StructField("_kind", T.StringType()),
        T.StructField("_srid", T.IntegerType()),
        T.StructField("_n", T.IntegerType()),
        T.StructField("SURFACE", T.ArrayType(_SURFACE)),
    ]
)
_REF = T.StructType([T.StructField("_REF", T.LongType())])


def _geom_to_xml(g: Column) -> Column:
    def ring(r):
        coords = F.transform(r, lambda p: F.struct(p["x"].alias("C1"), p["y"].alias("C2")))
        return F.struct(F.struct(F.size(r).alias("_n"), coords.alias("COORD")).alias("POLYLINE"))

    def part(p):
        return F.struct(F.size(p).alias("_n"), F.transform(p, ring).alias("BOUNDARY"))

    polys = g["polys"]
    return F.when(
        g.isNotNull(),
        F.struct(
            g["kind"].alias("_kind"),
            g["srid"].alias("_srid"),
            F.size(polys).alias("_n"),
            F.transform(polys, part).alias("SURFACE"),
        ),
    )


def _or_empty(arr: Column, n: Column, element: T.DataType) -> Column:
    """The array, or an empty one where the count says 0 and the XML has no element."""
    return F.when(n == 0, F.array().cast(T.ArrayType(element))).otherwise(arr)


def _geom_from_xml(g: Column) -> Column:
    def ring(b):
        line = b["POLYLINE"]
        pts = F.transform(line["COORD"], lambda c: F.struct(c["C1"].alias("x"), c["C2"].alias("y")))
        return _or_empty(pts, line["_n"], schemas.POINT)

    def part(s):
        return _or_empty(F.transform(s["BOUNDARY"], ring), s["_n"], T.ArrayType(schemas.POINT))

    polys = F.when(g["_n"].isNotNull(), _or_empty(F.transform(g["SURFACE"], part), g["_n"],
                                                  T.ArrayType(T.ArrayType(schemas.POINT))))
    return F.when(
        g.isNotNull(),
        F.struct(g["_kind"].alias("kind"), g["_srid"].alias("srid"), polys.alias("polys")),
    ).cast(schemas.GEOM)


def to_records(df: DataFrame, table: str) -> DataFrame:
    """Rows of a model table as transfer records (attributes prefixed ``_``)."""
    _, refs = CLASSES[table]
    ref_cols = {c: name for c, name in refs}
    cols = []
    for f in schemas.MODEL_TABLES[table].fields:
        if f.name == "t_id":
            cols.append(F.col("t_id").alias("_TID"))
        elif f.name in ref_cols:
            cols.append(F.when(F.col(f.name).isNotNull(), F.struct(F.col(f.name).alias("_REF"))).alias(ref_cols[f.name]))
        elif isinstance(f.dataType, T.BinaryType):
            cols.append(F.base64(F.col(f.name)).alias(f.name))
        elif f.dataType == schemas.GEOM:
            cols.append(_geom_to_xml(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(cols)


def record_schema(table: str) -> T.StructType:
    _, refs = CLASSES[table]
    ref_cols = {c: name for c, name in refs}
    fields = []
    for f in schemas.MODEL_TABLES[table].fields:
        if f.name == "t_id":
            fields.append(T.StructField("_TID", T.LongType()))
        elif f.name in ref_cols:
            fields.append(T.StructField(ref_cols[f.name], _REF))
        elif isinstance(f.dataType, T.BinaryType):
            fields.append(T.StructField(f.name, T.StringType()))
        elif f.dataType == schemas.GEOM:
            fields.append(T.StructField(f.name, XML_GEOM))
        else:
            fields.append(f)
    return T.StructType(fields)


def from_records(records: DataFrame, table: str) -> DataFrame:
    """Transfer records back into the model table's declared shape."""
    _, refs = CLASSES[table]
    ref_cols = {c: name for c, name in refs}
    cols = []
    for f in schemas.MODEL_TABLES[table].fields:
        if f.name == "t_id":
            cols.append(F.col("_TID").alias("t_id"))
        elif f.name in ref_cols:
            cols.append(F.col(ref_cols[f.name])["_REF"].alias(f.name))
        elif isinstance(f.dataType, T.BinaryType):
            cols.append(F.unbase64(F.col(f.name)).alias(f.name))
        elif f.dataType == schemas.GEOM:
            cols.append(_geom_from_xml(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return records.select(cols)


def write_table(df: DataFrame, table: str, folder: str) -> None:
    cls, _ = CLASSES[table]
    records = to_records(df, table).write.option("rowTag", cls).option("rootTag", "DATASECTION")
    records.option("nullValue", None).xml(folder)


def read_table(spark: SparkSession, table: str, folder: str) -> DataFrame:
    cls, _ = CLASSES[table]
    records = (
        spark.read.schema(record_schema(table))
        .option("rowTag", cls)
        .option("ignoreSurroundingSpaces", "false")
        .option("mode", "FAILFAST")
        .xml(folder)
    )
    return from_records(records, table)


def table_folder(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.xml"


def export_model(model: Mapping[str, DataFrame], root: str) -> None:
    """Write each model table as a new folder of transfer records under ``root``."""
    for table in schemas.MODEL_TABLES:
        write_table(model[table], table, table_folder(root, table))


def import_model(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Read the seven model tables back from a transfer written by ``export_model``."""
    return {t: read_table(spark, t, table_folder(root, t)) for t in schemas.MODEL_TABLES}


def compare(table: str, written: DataFrame, read: DataFrame) -> DataFrame:
    """One row: records written, records read, and read records matching no written row.

    Rows are compared as a multiset on every column: both sides are tagged,
    grouped by all columns, and a read row counts as unmatched where its
    copies outnumber the written copies.
    """
    cols = [c for c in written.columns]
    tagged = written.select(*cols, F.lit(1).alias("_w"), F.lit(0).alias("_r")).unionByName(
        read.select(*cols, F.lit(0).alias("_w"), F.lit(1).alias("_r"))
    )
    per_row = tagged.groupBy(*cols).agg(F.sum("_w").alias("w"), F.sum("_r").alias("r"))
    return per_row.agg(
        F.coalesce(F.sum("w"), F.lit(0)).cast("bigint").alias("rows_written"),
        F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("rows_read"),
        F.coalesce(F.sum(F.greatest(F.col("r") - F.col("w"), F.lit(0))), F.lit(0)).cast("bigint").alias("rows_unmatched"),
    ).select(F.lit(table).alias("table_name"), "rows_written", "rows_read", "rows_unmatched")
