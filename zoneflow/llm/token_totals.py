"""Token totals that are kept up to date by changes instead of recounts.

Every change to a document is one or two signed rows: an insert adds its
counts, a delete takes them away, a revised count does both.  A batch of
changes is summed per source, language and tokenizer version before it is
stored, so the store holds a few rows per batch, and totals are plain sums.

A batch is committed once.  Its rows are written to a folder of their own,
and one commit record makes them count; a run that stops before the record
leaves nothing behind that counts, and committing a batch again changes
nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

KEYS = ("source", "lang", "tokenizer")
SUMS = "source string, lang string, tokenizer string, documents bigint, tokens bigint"


def inserted(counts: DataFrame) -> DataFrame:
    """Changes that add documents; ``counts`` has the key columns and ``tokens``, one row per document."""
    return _signed(counts, 1)


def deleted(counts: DataFrame) -> DataFrame:
    """Changes that take documents away, with the counts they were added with."""
    return _signed(counts, -1)


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes that replace the counts of documents; the keys may change too."""
    return deleted(before).unionByName(inserted(after))


def _signed(counts: DataFrame, sign: int) -> DataFrame:
    tokens = F.coalesce(F.col("tokens"), F.lit(0)).cast("bigint")
    return counts.select(*KEYS, F.lit(sign).cast("bigint").alias("documents"), (tokens * sign).alias("tokens"))


def _summed(changes: DataFrame) -> DataFrame:
    """NULL keys form groups of their own."""
    return changes.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))


class TokenTotals:
    """Totals under the folder ``root``, which all executors must see."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> DataFrame:
        schema = "batch string, folder string, committed_at timestamp"
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/commits")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Add a batch of changes to the totals; False if it was committed before.

        Two runs that commit the same batch at once both leave a record, and
        only the earliest counts.
        """
        if self._commits().where(F.col("batch") == batch).take(1):
            return False
        folder = uuid.uuid4().hex
        _summed(changes).withColumn("folder", F.lit(folder)).write.parquet(f"{self.root}/changes/{folder}")
        record = self.spark.range(1).select(
            F.lit(batch).alias("batch"), F.lit(folder).alias("folder"), F.current_timestamp().alias("committed_at")
        )
        record.write.mode("append").parquet(f"{self.root}/commits")
        return True

    def totals(self) -> DataFrame:
        """``(source, lang, tokenizer, documents, tokens)`` over all committed batches; groups that are empty again go."""
        counted = self._commits().groupBy("batch").agg(F.min_by("folder", F.struct("committed_at", "folder")).alias("folder"))
        folders = [f"{self.root}/changes/{r.folder}" for r in counted.select("folder").toLocalIterator()]
        if not folders:
            return self.spark.createDataFrame([], SUMS)
        changes = self.spark.read.schema(SUMS).parquet(*folders)
        return _summed(changes).where("documents <> 0 or tokens <> 0")
