"""Deterministic keys and row positions without a single-task window.

``assign_ids`` gives dense ids ``start .. start + n - 1`` that depend only on
the rows, never on partitioning or timing, so every reader of a plan sees the
same ids, also after a lost executor recomputes part of it.  Rows are spread
over hash buckets of their (unique) order key; one aggregation counts the
rows per bucket, and that small table (one row per bucket) is prefix-summed
and broadcast back; each bucket then numbers its own rows with a running
sum.  A row may take several consecutive ids (``weight``), so one legacy row
can reserve the ids of all its polygon parts.

``positions`` is the same idea for a real global order: buckets are ranges of
the sort key, so bucket offsets follow the order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zoneflow.session import shuffle_partitions, stage

# Ids follow from the rows and this number alone, so it is no setting.
ID_BUCKETS = 4096

_BUCKET = "_id_bucket"
_OFFSET = "_id_offset"


@dataclass
class Numbered:
    """A numbered frame and the id range it uses."""

    df: DataFrame
    start: int
    count: int
    rows: int

    @property
    def end(self) -> int:
        return self.start + self.count


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _offsets(spark: SparkSession, tagged: DataFrame, weight: Column) -> tuple[DataFrame, int, int]:
    """Ids used before each bucket, from one aggregation over at most ``buckets`` groups."""
    counts = sorted(
        (r[0], int(r[1] or 0), int(r[2]))
        for r in tagged.groupBy(_BUCKET).agg(F.sum(weight), F.count(F.lit(1))).collect()
    )
    rows, total, n_rows = [], 0, 0
    for bucket, used, n in counts:
        rows.append((bucket, total))
        total += used
        n_rows += n
    offsets = spark.createDataFrame(rows, f"{_BUCKET} bigint, {_OFFSET} bigint")
    return offsets, total, n_rows


def assign_ids(
    df: DataFrame,
    order_by: Sequence[str | Column],
    start: int,
    id_col: str = "t_id",
    weight: str | None = None,
    buckets: int = ID_BUCKETS,
) -> Numbered:
    """Dense, reproducible ids; ``order_by`` must be unique per row.

    With ``weight`` a row reserves that many consecutive ids and ``id_col``
    is the first of them.
    """
    spark = df.sparkSession
    keys = _cols(order_by)
    w = F.col(weight).cast("bigint") if weight else F.lit(1).cast("bigint")
    tagged = df.withColumn(_BUCKET, F.pmod(F.xxhash64(*keys), F.lit(buckets)))
    offsets, total, n_rows = _offsets(spark, tagged, w)
    within = Window.partitionBy(_BUCKET).orderBy(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = (
        tagged.withColumn("_before", F.sum(w).over(within) - w)
        .join(F.broadcast(offsets), _BUCKET)
        .withColumn(id_col, (F.lit(int(start)) + F.col(_OFFSET) + F.col("_before")).cast("bigint"))
        .drop(_BUCKET, _OFFSET, "_before")
    )
    return Numbered(numbered, int(start), total, n_rows)


def positions(
    df: DataFrame,
    order_by: Sequence[Column],
    position_col: str = "position",
    buckets: int | None = None,
) -> DataFrame:
    """1-based positions in a total order given by ``order_by`` (unique per row).

    The frame is range-partitioned on the order and checkpointed, so the
    partition each row landed in is fixed; partitions are then numbered
    independently and shifted by the row counts of earlier partitions.
    """
    spark = df.sparkSession
    n_buckets = buckets or max(1, shuffle_partitions(spark))
    ranged = df.repartitionByRange(n_buckets, *order_by).withColumn(_BUCKET, F.spark_partition_id().cast("bigint"))
    ranged = stage(ranged)
    offsets, _, _ = _offsets(spark, ranged, F.lit(1).cast("bigint"))
    within = Window.partitionBy(_BUCKET).orderBy(*order_by)
    return (
        ranged.withColumn("_rn", F.row_number().over(within))
        .join(F.broadcast(offsets), _BUCKET)
        .withColumn(position_col, (F.col(_OFFSET) + F.col("_rn")).cast("bigint"))
        .drop(_BUCKET, _OFFSET, "_rn")
    )


def next_id(tables: Sequence[DataFrame], id_col: str = "t_id") -> DataFrame:
    """One row: the largest id over all tables plus 1, NULL when all are empty."""
    maxima = [t.agg(F.max(id_col).cast("bigint").alias("m")) for t in tables]
    union = maxima[0]
    for m in maxima[1:]:
        union = union.unionByName(m)
    return union.agg((F.max("m") + F.lit(1)).cast("bigint").alias("next_id"))
