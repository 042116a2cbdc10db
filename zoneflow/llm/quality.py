"""Documents that resemble good text, by importance resampling.

Two generative models over hashed n-grams, one of the target text (documents
labelled good) and one of the raw text (all documents), give every document
an importance weight: how much likelier the target model makes it.  Drawing
documents without replacement in proportion to their weights is the same as
adding Gumbel noise to the log weights and keeping the ``k`` largest, which
needs one exact order statistic and no sort.

An n-gram is a word, the punctuation behind a word, or two words in a row; a
word said twice in a row counts as one n-gram whatever the word is, so that
the models can tell repetitive text from fluent text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.llm.selection import kth_largest
from zoneflow.llm.words import hash_words, in_slices, words_of
from zoneflow.session import stage

BUCKETS = 1 << 14
#: N-grams per bucket that the raw model lends to the target model.
PRIOR = 4
#: A document whose log weight is lower doesn't count towards the size of the sample.
NEGLIGIBLE = -7.0
#: Target documents that the target model learns from, about.
TARGET_SAMPLE = 20_000
SEED = 17


def _ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and bucket of every hashed n-gram."""
    text, code, distinct = words_of(texts)
    core, tail = (h[code] if len(code) else np.empty(0, np.uint64) for h in hash_words(distinct))
    same = text[1:] == text[:-1]
    pair = core[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ core[1:]
    pair = (pair ^ (pair >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32)
    pair[code[1:] == code[:-1]] = 1
    of = np.concatenate([text, text[tail > 0], text[1:][same]])
    return of, (np.concatenate([core, tail[tail > 0], pair[same]]) % np.uint64(buckets)).astype(np.int64)


def ngram_weights(
    docs: DataFrame, target: DataFrame, buckets: int = BUCKETS, target_sample: int = TARGET_SAMPLE
) -> np.ndarray:
    """Per bucket the log of target over raw probability; ``target`` holds the ``doc_id`` of good documents.

    The raw model counts all texts.  The target model learns from about
    ``target_sample`` good documents, chosen by a hash of the id, so that their
    ids can be broadcast and no text has to move.  It starts from the raw
    model, so that few target documents move the weights little, and none
    leave them at zero.
    """
    good = target.select(F.col("doc_id").alias("_good")).where("_good is not null").distinct()
    chance = F.shiftrightunsigned(F.xxhash64(F.lit("target"), "_good"), 11) / F.lit(float(1 << 53))
    good = F.broadcast(good.where(chance < target_sample / max(good.count(), 1)))  # bounded by ``target_sample``
    marked = docs.select("doc_id", "text").join(good, F.col("doc_id") == F.col("_good"), "left")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, buckets), np.int64)
        for batch in batches:
            is_good = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for start, texts in in_slices(batch.column(0)):
                of, bucket = _ngrams(texts, buckets)
                counts[0] += np.bincount(bucket, minlength=buckets)
                counts[1] += np.bincount(bucket[is_good[start + of]], minlength=buckets)
        yield pa.RecordBatch.from_arrays([np.arange(buckets), *map(pa.array, counts)], ["bucket", "raw", "good"])

    counted = marked.select("text", F.col("_good").isNotNull().alias("good")).mapInArrow(
        count, "bucket bigint, raw bigint, good bigint"
    )
    raw, good = np.ones(buckets), np.zeros(buckets)
    for bucket, in_raw, in_good in counted.groupBy("bucket").agg(F.sum("raw"), F.sum("good")).collect():
        raw[bucket] += in_raw
        good[bucket] += in_good
    raw /= raw.sum()
    prior = PRIOR * buckets
    return np.log((good + prior * raw) / (good.sum() + prior)) - np.log(raw)


def log_weight(weights: np.ndarray) -> Column:
    """Log importance weight of ``text``: the sum over its n-grams, zero for a text without words."""

    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        weighed = []
        for _, some in in_slices(texts):
            of, bucket = _ngrams(some, len(weights))
            weighed.append(np.bincount(of, weights[bucket], minlength=len(some)).astype(np.float64))
        return pa.array(np.concatenate(weighed))

    return weigh("text")


def gumbel(seed: int = SEED) -> Column:
    """Gumbel noise that depends on ``doc_id`` and the seed alone, so a rerun draws the same sample."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11)
    uniform = (bits + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(-F.log(uniform))


def _draw(
    docs: DataFrame, weights: np.ndarray, k: int | None, seed: int
) -> tuple[DataFrame, float | None]:
    """Weights and draws of all documents, and the least draw that is sampled."""
    weighed = stage(docs.select("doc_id", log_weight(weights).alias("log_weight")))
    drawn = weighed.withColumn("draw", F.col("log_weight") + gumbel(seed))
    if k is None:
        k = weighed.where(F.col("log_weight") >= NEGLIGIBLE).count()
    return drawn, kth_largest(drawn, "draw", min(k, weighed.count()))


def resample(
    docs: DataFrame, target: DataFrame, k: int | None = None, buckets: int = BUCKETS, seed: int = SEED
) -> DataFrame:
    """``(doc_id, log_weight, draw, sampled)``: one row per document, sampled or not.

    ``k`` documents are sampled, by default as many as have a weight that is
    not negligible.  Repeated rows have equal draws and stay or go together,
    so ties can add to the sample.  A text without words is neutral and weighs
    as much as typical text.  A NULL ``doc_id`` is drawn like any other.
    """
    drawn, least = _draw(docs, ngram_weights(docs, target, buckets), k, seed)
    return drawn.withColumn("sampled", F.lit(False) if least is None else F.col("draw") >= least)


def keep_sampled(
    docs: DataFrame, target: DataFrame, k: int | None = None, buckets: int = BUCKETS, seed: int = SEED
) -> DataFrame:
    """The sampled rows of ``docs``, with all their columns.

    Weighs the texts once more while reading them, which costs less than
    moving them all to where their draws are.
    """
    weights = ngram_weights(docs, target, buckets)
    _, least = _draw(docs, weights, k, seed)
    return docs.where(F.lit(False) if least is None else log_weight(weights) + gumbel(seed) >= least)
