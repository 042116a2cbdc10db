"""Transfer documents: whole XML files of model objects, as offices exchange them.

A document has a header and baskets of objects.  An object is an element named
after its model table; ``TID`` is its key, its children are the columns, and a
reference is an empty child that names the other object's key in ``REF``.

Documents arrive cut off, and objects arrive again.  Reading takes every object
that is complete, wherever its document ends, and of several deliveries of one
object the latest.  Writing packs objects into documents of bounded size, each
of which can be read alone.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zoneflow import schemas
from zoneflow.functions.geometry import SRID

REFERENCES = {"astatus", "rechtsvorschrift", "schutzzone", "areal"}
#: Characters of one document, or one larger object.
DOCUMENT_SIZE = 16 << 20
SENDER = "zoneflow"
VERSION = "2.3"

_OBJECT = f"object_table string, t_id bigint, file_no bigint, place bigint, fields map<string,string>, geometrie {schemas.GEOM.simpleString()}"


def _geometry(element: ElementTree.Element) -> dict | None:
    surfaces = [
        [[{"x": float(c.findtext("C1")), "y": float(c.findtext("C2"))} for c in ring.iter("COORD")] for ring in surface.iter("BOUNDARY")]
        for surface in element.iter("SURFACE")
    ]
    kind = element.get("KIND") or ("MultiPolygon" if len(surfaces) > 1 else "Polygon")
    return {"kind": kind, "srid": int(element.get("SRID") or SRID), "polys": surfaces}


def complete_objects(content: str | None) -> Iterator[tuple[str, int, dict, dict | None]]:
    """Table, key, fields and geometry of every object that ends before the document does or goes wrong."""
    parser = ElementTree.XMLPullParser(["end"])
    try:
        parser.feed(content or "")
        parser.flush()
    except ElementTree.ParseError:
        pass  # what was read before still counts
    try:
        for _, element in parser.read_events():
            if element.tag not in schemas.MODEL_TABLES or not (element.get("TID") or "").isdigit():
                continue
            fields = {c.tag: c.get("REF") if c.tag in REFERENCES else c.text or "" for c in element if c.tag != "geometrie"}
            shape = element.find("geometrie")
            yield element.tag, int(element.get("TID")), fields, None if shape is None else _geometry(shape)
            element.clear()
    except ElementTree.ParseError:
        return


def read_objects(files: DataFrame) -> DataFrame:
    """All complete objects of ``files(file_no, content)``, with where they stood."""

    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for file_no, content in zip(frame["file_no"], frame["content"]):
                found = [(t, key, file_no, n, fields, shape) for n, (t, key, fields, shape) in enumerate(complete_objects(content))]
                yield pd.DataFrame(found, columns=["object_table", "t_id", "file_no", "place", "fields", "geometrie"])

    return files.select("file_no", "content").mapInPandas(parse, _OBJECT)


def latest(objects: DataFrame) -> DataFrame:
    """The last delivery of every object: by file, then by place in it."""
    newest = F.max_by(F.struct("fields", "geometrie"), F.struct("file_no", "place")).alias("o")
    return objects.groupBy("object_table", "t_id").agg(newest).select("object_table", "t_id", "o.*")


def to_table(objects: DataFrame, table: str) -> DataFrame:
    """The objects of one model table as its rows; a field that is missing or can't be read is NULL."""

    def column(field: T.StructField) -> Column:
        if field.name in ("t_id", "geometrie"):
            return F.col(field.name)
        value = F.col("fields")[field.name]
        if isinstance(field.dataType, T.BinaryType):
            return F.unbase64(value).alias(field.name)
        return (value if isinstance(field.dataType, T.StringType) else F.trim(value).try_cast(field.dataType)).alias(field.name)

    return objects.where(F.col("object_table") == table).select([column(f) for f in schemas.MODEL_TABLES[table].fields])


def _escaped(value: Column) -> Column:
    # XML can't hold control characters; they are replaced.
    for plain, named in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ("\r", "&#13;")):
        value = F.replace(value, F.lit(plain), F.lit(named))
    return F.regexp_replace(value, "[\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F\\uFFFE\\uFFFF]", "�")


def _element(name: str, content: Column) -> Column:
    return F.concat(F.lit(f"<{name}>"), content, F.lit(f"</{name}>"))


def _shape(g: Column) -> Column:
    joined = lambda items, make: F.array_join(F.transform(items, make), "")
    coord = lambda p: _element("COORD", F.concat(_element("C1", p["x"].cast("string")), _element("C2", p["y"].cast("string"))))
    surfaces = joined(g["polys"], lambda part: _element("SURFACE", joined(part, lambda ring: _element("BOUNDARY", joined(ring, coord)))))
    opened = F.concat(F.lit('<geometrie KIND="'), g["kind"], F.lit('" SRID="'), g["srid"].cast("string"), F.lit('">'))
    return F.concat(opened, surfaces, F.lit("</geometrie>"))


def as_objects(df: DataFrame, table: str) -> DataFrame:
    """``(object_table, t_id, xml)``: every row of a model table as an element; NULL columns are left out."""
    children = []
    for field in schemas.MODEL_TABLES[table].fields:
        value = F.col(field.name)
        if field.name == "t_id":
            continue
        if field.name in REFERENCES:
            child = F.concat(F.lit(f'<{field.name} REF="'), value.cast("string"), F.lit('"/>'))
        elif field.name == "geometrie":
            child = _shape(value)
        elif isinstance(field.dataType, T.BinaryType):
            child = _element(field.name, F.base64(value))
        else:
            child = _element(field.name, _escaped(value.cast("string")))
        children.append(F.coalesce(child, F.lit("")))
    xml = F.concat(F.lit(f'<{table} TID="'), F.col("t_id").cast("string"), F.lit('">'), *children, F.lit(f"</{table}>"))
    return df.select(F.lit(table).alias("object_table"), "t_id", xml.alias("xml"))


def documents(model: Mapping[str, DataFrame], size: int = DOCUMENT_SIZE) -> DataFrame:
    """``(file_no, n_objects, content)``: all rows of the model as transfer documents, a basket for each table in them."""
    objects = None
    for table in schemas.MODEL_TABLES:
        own = as_objects(model[table], table)
        objects = own if objects is None else objects.unionByName(own)
    packed = objects.withColumn("part", F.spark_partition_id())

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, list[str]] = {}
        length = number = 0

        def document() -> pd.DataFrame:
            file_no = (int(part) << 32) + number
            baskets = "".join(f'<BASKET BID="b{file_no}.{n}">{"".join(xml)}</BASKET>' for n, xml in enumerate(held.values(), 1))
            content = f'<TRANSFER><HEADERSECTION SENDER="{SENDER}" VERSION="{VERSION}"/><DATASECTION>{baskets}</DATASECTION></TRANSFER>'
            return pd.DataFrame({"file_no": [file_no], "n_objects": [sum(map(len, held.values()))], "content": [content]})

        for frame in frames:
            for table, xml, part in zip(frame["object_table"], frame["xml"], frame["part"]):
                if held and length + len(xml) > size:
                    yield document()
                    held, length, number = {}, 0, number + 1
                held.setdefault(table, []).append(xml)
                length += len(xml)
        if held:
            yield document()

    return packed.select("object_table", "xml", "part").mapInPandas(pack, "file_no bigint, n_objects bigint, content string")
