"""URL rules, found through their rarest word.

A list of rules can be long, and trying every rule's regular expression on
every URL is out of the question.  Each rule is therefore indexed under the
rarest of the words that a matching URL must hold.  The words of a URL fetch
the few rules that could match, and only those run their expressions.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RULE = "rule string, pattern string, words array<string>, verdict string"


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def prefix_rules(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Rules for a host with its subdomains and all paths that start with a prefix.

    Takes ``(verdict, host, path)``.  The words of such a rule are the labels
    of its host and the folders that its path names in full.
    """
    rows = []
    for verdict, host_, path_ in rules:
        words = [w for w in host_.split(".") + path_.split("/")[:-1] if w]
        rows.append((host_ + path_, rf"(?s)^(?:[^/]*\.)?{re.escape(host_)}{re.escape(path_)}", words, verdict))
    return spark.createDataFrame(rows, RULE)


def _words(urls: DataFrame) -> DataFrame:
    """Every distinct word of every URL; the empty word stands for rules without any."""
    words = F.array_union(F.array(F.lit("")), F.split("address", r"[./]"))
    return urls.select("address", F.explode(words).alias("word"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of their ``url``.

    ``rules(rule, pattern, words, verdict)``: ``pattern`` is matched against
    host and path, and every URL it matches must hold all ``words``, as parted
    by dots and slashes.  The rule with the longest name wins, then the first
    by name.  URLs that no rule matches get ``default`` and a NULL rule, as do
    NULL URLs and those without ``://``, whose host and path are empty.
    Existing columns of these names are replaced; repeated rows stay.
    """
    parted = pages.withColumns({"host": host(F.col("url")), "path": path(F.col("url"))}).drop("rule", "verdict")
    addresses = parted.select(F.concat("host", "path").alias("address")).distinct()
    words = _words(addresses)
    literals = rules.select("rule", F.explode(F.when(F.size("words") > 0, F.col("words")).otherwise(F.array(F.lit("")))).alias("word"))
    counts = words.join(literals.select("word").distinct(), "word", "left_semi").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarest = (
        literals.join(counts, "word", "left")
        .groupBy("rule")
        .agg(F.min_by("word", F.struct(F.coalesce("n", F.lit(0)), "word")).alias("word"))
    )
    index = rarest.join(rules.select("rule", "pattern", "verdict"), "rule")
    best = F.max_by(F.struct("rule", "verdict"), F.struct(F.length("rule"), F.col("rule")))
    judged = (
        words.join(index, "word")
        .where(F.regexp_like("address", F.col("pattern")))
        .groupBy("address")
        .agg(best.alias("judged"))
    )
    return (
        parted.withColumn("address", F.concat("host", "path"))
        .join(judged, "address", "left")
        .withColumns({"rule": F.col("judged.rule"), "verdict": F.coalesce("judged.verdict", F.lit(default))})
        .drop("address", "judged")
    )
