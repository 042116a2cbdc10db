"""Shards along a Hilbert curve, so that files can be pruned by several columns.

Every column is cut into cells that hold about equally many rows.  The
Hilbert curve visits the cells of all columns so that cells close on the
curve are close in every column; documents sorted by their place on it and
cut into runs give shards that each cover a narrow range of every column.
A reader that filters on any of them can then skip most files by their
minima and maxima.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.operators.keys import positions

#: Bits per column: each is cut into 2**BITS cells.
BITS = 5
SHARDS = 8


def ordinal(column: Column, kind: str) -> Column:
    """A number that sorts like the value: numbers as they are, strings by their first seven bytes."""
    if kind != "string":
        return column.cast("double")
    head = F.rpad(F.hex(F.substring(F.encode(column, "UTF-8"), 1, 7)), 14, "0")
    return F.conv(head, 16, 10).cast("double")


def with_cells(docs: DataFrame, columns: Sequence[str], bits: int = BITS) -> DataFrame:
    """``docs`` with ``_cells``, the cell of every column; NULL lies in the first cell."""
    kinds = dict(docs.dtypes)
    values = [ordinal(F.col(f"`{c}`"), kinds[c]) for c in columns]
    cells = 1 << bits
    parts = F.array(*[F.lit(i / cells) for i in range(1, cells)])
    cuts = docs.agg(*[F.percentile_approx(v, parts, 10_000) for v in values]).first()
    placed = [
        sum(((v > c).cast("int") for c in sorted(set(cut or []))), F.lit(0)) for v, cut in zip(values, cuts)
    ]
    return docs.withColumn("_cells", F.array(*[F.coalesce(x, F.lit(0)) for x in placed]))


def hilbert_index(cells: Column, columns: int, bits: int = BITS) -> Column:
    """Place of a cell on the Hilbert curve through all cells of ``columns`` columns."""

    def turn(at: Column, step: Column) -> Column:
        """Undo one turn of the curve, for one bit of one column."""
        bit, of = step["bit"], step["of"]
        own, first = F.element_at(at, of), F.element_at(at, 1)
        swap = (own.bitwiseXOR(first)).bitwiseAND(bit - 1)
        return F.transform(
            at,
            lambda x, i: F.when(own.bitwiseAND(bit) != 0, F.when(i == 0, x.bitwiseXOR(bit - 1)).otherwise(x)).otherwise(
                F.when((i == 0) | (i == of - 1), x.bitwiseXOR(swap)).otherwise(x)
            ),
        )

    steps = F.array(
        *[
            F.struct(F.lit(1 << b).alias("bit"), F.lit(i + 1).alias("of"))
            for b in range(bits - 1, 0, -1)
            for i in range(columns)
        ]
    )
    turned = F.aggregate(steps, cells, turn)
    # Gray code over the columns, then over the bits of the last one.
    grown = F.aggregate(turned, F.array().cast("array<int>"), lambda done, x: F.concat(
        done, F.array(x.bitwiseXOR(F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0))))))
    flips = lambda last: F.aggregate(
        F.array(*[F.lit(1 << b) for b in range(bits - 1, 0, -1)]), F.lit(0),
        lambda t, bit: F.when(last.bitwiseAND(bit) != 0, t.bitwiseXOR(bit - 1)).otherwise(t))
    even = F.transform(F.array(grown), lambda g: F.transform(g, lambda x: x.bitwiseXOR(flips(F.element_at(g, -1)))))[0]
    places = F.array(*[F.lit(b) for b in range(bits - 1, -1, -1)])
    return F.aggregate(places, F.lit(0).cast("bigint"), lambda out, b: F.aggregate(
        even, out, lambda o, x: o * 2 + F.getbit(x.cast("bigint"), b)))


def shard(docs: DataFrame, columns: Sequence[str], ties: Sequence[str], shards: int = SHARDS, bits: int = BITS) -> DataFrame:
    """``docs`` with ``hilbert``, ``shard`` and ``slot``.

    Documents are ordered by their place on the curve and then by the ``ties``
    columns, which should tell all rows apart; rows that they leave equal lie
    side by side in no fixed order.  Shards are runs of that order whose row
    counts differ by at most one; ``slot`` counts the rows of a shard from 0.
    Empty tables give no rows, and NULLs come first.
    """
    placed = with_cells(docs, columns, bits)
    placed = placed.withColumn("hilbert", hilbert_index(F.col("_cells"), len(columns), bits)).drop("_cells")
    ordered = positions(placed, [F.col("hilbert"), *[F.col(f"`{t}`") for t in ties]], "_position")
    n = ordered.count()
    at = F.col("_position") - 1
    number = F.floor(at * shards / F.lit(max(n, 1))).cast("int")
    first = F.ceil(F.col("shard") * F.lit(n) / shards).cast("bigint")
    return ordered.withColumn("shard", number).withColumn("slot", at - first).drop("_position")


def shard_documents(docs: DataFrame, columns: Sequence[str], shards: int = SHARDS) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``; rows that repeat a ``doc_id`` share a slot.

    Only ids and the ordering columns are sorted; the texts move once.
    """
    places = shard(docs.select("doc_id", *columns).dropDuplicates(["doc_id"]), columns, ("doc_id",), shards)
    places = places.select(F.col("doc_id").alias("_id"), "shard", "slot")
    return docs.drop("shard", "slot").join(places, F.col("doc_id").eqNullSafe(F.col("_id"))).drop("_id")
