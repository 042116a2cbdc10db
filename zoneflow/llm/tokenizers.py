"""Token counts of texts."""

from __future__ import annotations

import base64
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: How byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

@lru_cache(maxsize=2)
def _encoding(name: str) -> tiktoken.Encoding:
    with open(SparkFiles.get(name), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(name, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def byte_pair_tokens(spark: SparkSession, rank_file: str) -> Column:
    """Number of tokens of ``text`` under the byte-level vocabulary in ``rank_file``; 0 for NULL.

    Spark hands the file to every executor.
    """
    spark.sparkContext.addFile(rank_file)
    name = rank_file.rsplit("/", 1)[-1]

    @F.pandas_udf("bigint")
    def count(texts: pd.Series) -> pd.Series:
        encode = _encoding(name).encode_ordinary
        return pd.Series([len(encode(t)) if t else 0 for t in texts], dtype="int64")

    return count("text")


def words(text: Column) -> Column:
    """Number of runs without white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("bigint")
