"""From raw documents to shards that are ready for training.

Every stage takes ``(spark, docs, root)``, works on all documents that the
stage before it kept, and returns those that it keeps; the last one returns
them with their shard.  ``run`` applies all stages to the ``documents`` table
of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zoneflow.llm import contamination, jobs, mixing, near_copies, quality, sharding
from zoneflow.session import new_run_folder
from zoneflow.sources.tables import table_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents sampled for their resemblance to text that is labelled good."""
    return quality.keep_sampled(docs, jobs.good_documents(_table(spark, root, "labels")))


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of every group of near copies."""
    return near_copies.drop_near_copies(docs)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold little or no benchmark text."""
    return contamination.drop_contaminated(docs, _table(spark, root, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents drawn so that toxic and junk text keep to their shares of all tokens."""
    rates = mixing.mix(docs, jobs.labelled_domains(_table(spark, root, "labels")), jobs.DOMAIN_SHARES)
    return mixing.take_at_rates(docs, rates)


def sharded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with their shard and slot, neighbours in language, source and length together."""
    return sharding.shard_documents(docs, ("lang", "source", "n_chars"))


STAGES = [
    ("quality classifier", good_text),
    ("SimHash near-dedup", one_of_each),
    ("benchmark decontamination", free_of_benchmarks),
    ("mixing sources to target weights", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the run's folder and read again."""
    folder = new_run_folder(spark, "corpus")
    docs = _table(spark, root, "documents")
    for n, (_, stage) in enumerate(STAGES, 1):
        path = table_path(folder, f"stage_{n}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
