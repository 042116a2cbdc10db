"""Every row beside the next one of the whole table, without sorting the table in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.session import shuffle_partitions


def with_next(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``(row, next)``: all columns of a row, and of the one that follows it by the long ``key``, as structs.

    The first row follows the last, so a single row follows itself.  Rows
    without key come first.  Rows with equal keys follow one another in a
    fixed order, and each stays one row; rows that are equal throughout are
    interchangeable.  Ranges of keys are ordered on their own, and the last
    row of each looks up the first of the next range.
    """
    n = 4 * shuffle_partitions(docs.sparkSession)
    shares = F.array(*[F.lit(i / n) for i in range(1, n)])
    cuts, last = docs.agg(F.percentile_approx(key, shares), F.max(key)).first()
    cuts = sorted({c for c in cuts or [] if c < last})
    ranges = F.array(*map(F.lit, cuts)) if cuts else F.array().cast("array<bigint>")
    place = F.struct(F.col(key).alias("key"), F.xxhash64(*docs.columns).alias("hash"))
    parted = docs.select(
        F.size(F.filter(ranges, lambda c: c < F.col(key))).alias("part"), place.alias("place"), F.struct(*docs.columns).alias("row")
    )
    firsts = F.broadcast(parted.groupBy("part").agg(F.min("place").alias("place")))  # a row for each range
    first = parted.join(firsts, ["part", "place"], "left_semi").dropDuplicates(["part"])
    # Ranges without rows can't occur: every cut is the key of a row.
    first = first.select(F.pmod(F.col("part") - 1, F.lit(len(cuts) + 1)).alias("part"), F.col("row").alias("first"))
    led = parted.withColumn("next", F.lead("row").over(Window.partitionBy("part").orderBy("place")))
    ends = led.alias("led").join(first.alias("f"), (F.col("led.part") == F.col("f.part")) & F.col("next").isNull(), "left")
    return ends.select("row", F.coalesce("next", "first").alias("next"))
