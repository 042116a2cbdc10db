"""Jobs over a folder of Parquet tables: each takes ``(spark, root)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.llm import (
    contamination, mixing, near_copies, private_data, quality, repeats, sharding, suffix_tree, urls,
)
from zoneflow.sources.tables import table_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its SimHash and the group of near copies it belongs to."""
    return near_copies.near_copies(_table(spark, root, "documents"))


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the amount of benchmark text it holds and the items found."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    found = contamination.find_benchmark_text(docs, _table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        F.col("found.n_words").alias("n_words"),
        contamination.n_hit().alias("n_hit"),
        F.size("found.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        contamination.is_contaminated().alias("contaminated"),
    )


def quality_sample(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its importance weight against good text, and whether it is sampled."""
    return quality.resample(_table(spark, root, "documents"), good_documents(_table(spark, root, "labels")))


def good_documents(labels: DataFrame) -> DataFrame:
    return labels.where("quality = 1").select("doc_id")


#: Wanted shares of all tokens.
DOMAIN_SHARES = {"clean": 0.98, "toxic": 0.005, "junk": 0.015}


def labelled_domains(labels: DataFrame) -> DataFrame:
    """One domain per labelled document: junk before toxic before clean."""
    domain = F.when(F.col("quality") == 0, "junk").when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "clean")
    return labels.select("doc_id", domain.alias("domain"))


def domain_rates(spark: SparkSession, root: str) -> DataFrame:
    """How often to take every document so that clean, toxic and junk text get their shares."""
    labelled = labelled_domains(_table(spark, root, "labels"))
    return mixing.mix(_table(spark, root, "documents"), labelled, DOMAIN_SHARES)


SHARD_COLUMNS = ("lang", "source", "size")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard and slot along the curve through language, source and size."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, root, "documents").select(
        "doc_id", "lang", "source",
        (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    placed = sharding.shard(docs, SHARD_COLUMNS, ("text_crc32", "doc_id"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "hilbert",
    )


#: ``(verdict, host, path)``
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's host, path, the rule that decides on it, and the verdict."""
    pages = _table(spark, root, "pages").select("page_id", "url")
    return urls.judge_urls(pages, urls.prefix_rules(spark, URL_RULES)).drop("url")


def private_spans(spark: SparkSession, root: str) -> DataFrame:
    """Every document's personal data: counts per kind, and the spans of all of it."""
    found = private_data.find_private_data(_table(spark, root, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, private_data.KINDS),
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(private_data.in_order(F.concat("base", "added"))).alias("spans"),
        F.size("added").cast("bigint").alias("n_added"),
    )


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log10 probability under a language model; one in seven is held out of training."""
    number = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))
    docs = _table(spark, root, "documents").select("doc_id", "text", (number % 7 == 2).alias("held_out"))
    return suffix_tree.score(docs)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's bytes that repeat an earlier passage, and a digest of those that stay."""
    found = repeats.find_repeats(_table(spark, root, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
