"""Mixing documents so that domains reach given shares of all tokens.

A document rarely belongs to one domain alone.  A classifier learnt from a
labelled table gives every document its posterior over the domains, and each
document's tokens count towards all domains in that proportion.  Nonnegative
rates per document are then fitted by projected gradient descent, so that the
expected tokens of every domain come as close as possible, in least squares,
to the target.

Only domain totals travel between Spark and the driver: a document's rate
follows from its own posterior and the steps taken so far.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.llm.words import hash_words, in_slices, words_of
from zoneflow.session import stage

FEATURES = 1 << 18
#: Log-likelihood ratio from which a word counts as a sign of some domain.
SIGNIFICANT = 30.0
#: Telling words that the classifier weighs, at most.
MAX_TELLING = 4096
#: Labelled documents that the classifier learns from, about.
LABELLED_SAMPLE = 20_000
FIT_STEPS = 150
#: Pull of the classifier's weights towards zero.
PENALTY = 1e-4
#: Part of the tokens that must lie behind a domain for the fit to heed it.
LEAST_SHARE = 1e-3
STEPS = 25
SEED = 29


def _presence(texts: pa.Array, features: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which hashed words and punctuation each text holds at least once, and its number of words."""
    texts_seen, features_seen, lengths = [], [], []
    for start, some in in_slices(texts):
        text, code, distinct = words_of(some)
        core, tail = (h[code] if len(code) else np.empty(0, np.uint64) for h in hash_words(distinct))
        again = np.concatenate([[False], (code[1:] == code[:-1]) & (text[1:] == text[:-1])])[: len(code)]
        core[again] = 1
        feature = (np.concatenate([core, tail[tail > 0]]) % np.uint64(features)).astype(np.int64)
        seen = np.unique(np.concatenate([text, text[tail > 0]]) * features + feature)
        texts_seen.append(seen // features + start)
        features_seen.append((seen % features).astype(np.int32))
        lengths.append(np.bincount(text, minlength=len(some)))
    return np.concatenate(texts_seen), np.concatenate(features_seen), np.concatenate(lengths)


class DomainModel:
    """Logistic regression over the words that tell domains apart."""

    def __init__(self, telling: np.ndarray, weights: np.ndarray, shares: np.ndarray):
        """``telling``: sorted features; ``weights``: one row for each and one for the intercept; a column per domain."""
        self.telling = telling
        self.weights = weights
        self.shares = shares

    def posteriors(self, texts: pa.Array, features: int) -> tuple[np.ndarray, np.ndarray]:
        text, feature, n_words = _presence(texts, features)
        at = np.searchsorted(self.telling, feature)
        known = at < len(self.telling)
        known[known] = self.telling[at[known]] == feature[known]
        posterior = _posteriors(text[known], at[known], self.weights, len(texts))
        posterior[n_words == 0] = self.shares
        return posterior, n_words


def _posteriors(row: np.ndarray, feature: np.ndarray, weights: np.ndarray, rows: int) -> np.ndarray:
    score = np.stack([np.bincount(row, w[feature], minlength=rows) + w[-1] for w in weights.T], axis=1)
    score = np.exp(score - score.max(axis=1, keepdims=True))
    return score / score.sum(axis=1, keepdims=True)


def _fit_weights(row: np.ndarray, feature: np.ndarray, features: int, domain: np.ndarray, domains: int) -> np.ndarray:
    """Regularised maximum likelihood by Adam steps over all rows at once."""
    weights = np.zeros((features + 1, domains))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    truth = np.eye(domains)[domain]
    for step in range(1, FIT_STEPS + 1):
        error = _posteriors(row, feature, weights, len(domain)) - truth
        slope = np.stack([np.bincount(feature, e[row], minlength=features + 1) for e in error.T], axis=1)
        slope[-1] = error.sum(axis=0)
        slope = slope / max(len(domain), 1) + PENALTY * weights
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def _telling(counts: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Features whose presence depends most on the domain; ``counts``: documents per feature and domain."""

    def likelihood_ratio(seen: np.ndarray) -> np.ndarray:
        expected = seen.sum(axis=1, keepdims=True) * docs / max(docs.sum(), 1.0)
        return 2 * (seen * np.log(np.where(seen > 0, seen, 1) / np.where(expected > 0, expected, 1))).sum(axis=1)

    ratio = likelihood_ratio(counts) + likelihood_ratio(docs - counts)
    most = np.argsort(-ratio, kind="stable")[:MAX_TELLING]
    return np.sort(most[ratio[most] > SIGNIFICANT])


def learn_domains(
    docs: DataFrame, labelled: DataFrame, domains: list[str], features: int = FEATURES, sample: int = LABELLED_SAMPLE
) -> DomainModel:
    """Learn from about ``sample`` of the documents that ``labelled(doc_id, domain)`` names.

    A hash of the id chooses them.  Other domains and NULLs are ignored; of
    several domains for one document the first in ``domains`` counts.  Repeated
    documents and copies count once, or their words would pass for signs of
    their domain.
    """
    place = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    known = labelled.where(F.col("domain").isin(domains) & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.min(place).cast("int").alias("domain"))
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(SEED), "doc_id"), 11) / F.lit(float(1 << 53))
    chosen = F.broadcast(known.where(chance < sample / max(known.count(), 1)))  # bounded by ``sample``

    @F.arrow_udf("array<int>")
    def present(texts: pa.Array) -> pa.Array:
        text, feature, _ = _presence(texts, features)
        ends = np.searchsorted(text, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(feature, pa.int32()))

    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "domain", present("text").alias("features"))
    rows = stage(rows.dropDuplicates(["doc_id"]).dropDuplicates(["domain", "features"]))
    per_domain = np.zeros(len(domains))
    for k, n in rows.groupBy("domain").count().collect():
        per_domain[k] = n
    seen = rows.select("doc_id", "domain", F.explode("features").alias("feature"))
    counted = seen.groupBy("domain", "feature").agg(F.count(F.lit(1)).alias("n")).toArrow()
    counts = np.zeros((features, len(domains)))
    counts[counted["feature"].to_numpy(), counted["domain"].to_numpy()] = counted["n"].to_numpy()
    telling = _telling(counts, per_domain)

    @F.arrow_udf("array<int>")
    def places(found: pa.Array) -> pa.Array:
        lists = [np.flatnonzero(np.isin(telling, x.values.to_numpy(), assume_unique=True)) for x in found]
        return pa.array(lists, pa.list_(pa.int32()))

    learnt = rows.select("domain", places("features").alias("at")).toArrow().combine_chunks()
    at, domain = learnt["at"].combine_chunks(), learnt["domain"].to_numpy()
    row = np.repeat(np.arange(len(domain)), np.diff(at.offsets.to_numpy()))
    weights = _fit_weights(row, at.flatten().to_numpy(), len(telling), domain, len(domains))
    return DomainModel(telling, weights, (per_domain + 1) / (per_domain + 1).sum())


def with_posteriors(docs: DataFrame, model: DomainModel, features: int = FEATURES) -> DataFrame:
    """``(doc_id, n_tokens, posterior)``; a text without words has the domains' overall shares."""

    @F.arrow_udf("struct<n_tokens:bigint,posterior:array<double>>")
    def judge(texts: pa.Array) -> pa.Array:
        posterior, n_words = model.posteriors(texts, features)
        lists = pa.FixedSizeListArray.from_arrays(pa.array(posterior.ravel()), posterior.shape[1])
        return pa.StructArray.from_arrays([pa.array(n_words), lists.cast(pa.list_(pa.float64()))], ["n_tokens", "posterior"])

    return docs.select("doc_id", judge("text").alias("judged")).select("doc_id", "judged.*")


def _rate(steps: list[np.ndarray]) -> Column:
    """A document's rate after ``steps``: from one, each moves it along its posterior and stops at zero."""
    if not steps:
        return F.lit(1.0)
    moves = F.array(*[F.array(*[F.lit(float(x)) for x in step]) for step in steps])
    along = lambda step: F.aggregate(F.zip_with("posterior", step, lambda p, s: p * s), F.lit(0.0), lambda a, x: a + x)
    return F.aggregate(moves, F.lit(1.0), lambda rate, step: F.greatest(F.lit(0.0), rate + along(step)))


def fit_rates(judged: DataFrame, targets: Mapping[str, float], domains: list[str], budget: float | None = None,
              tolerance: float = 1e-3) -> DataFrame:
    """``judged`` with ``rate``, how often to take each document so that domain tokens match ``targets``.

    ``targets`` are shares; ``budget`` is the wanted number of tokens, by
    default so many that the domain with the largest share is taken once.  A
    domain that hardly any document belongs to can't be reached without
    distorting the others and is left out of the fit.
    """
    k = len(domains)
    p, tokens = [F.col("posterior")[i] for i in range(k)], F.col("n_tokens")
    pairs = [F.sum(tokens * p[i] * p[j]) for i in range(k) for j in range(k)]
    sums = judged.agg(F.sum(tokens).alias("n"), *[F.sum(tokens * x) for x in p], *pairs).first()
    n = float(sums[0] or 0)
    if not n:
        return judged.withColumn("rate", F.lit(1.0))
    have, curvature = np.array(sums[1 : k + 1], float), np.array(sums[k + 1 :], float).reshape(k, k) / n
    share = np.array([float(targets.get(d, 0.0)) for d in domains])
    share /= share.sum()
    wanted = share * (budget or have[share.argmax()] / share.max())
    downhill = np.linalg.pinv(curvature, rcond=LEAST_SHARE)  # scales every direction to the tokens behind it
    reachable = curvature @ downhill
    steps: list[np.ndarray] = []
    for _ in range(STEPS):
        rate = _rate(steps)
        reached = np.array(judged.agg(*[F.sum(rate * tokens * x) for x in p]).first(), float)
        if np.abs(reachable @ (wanted - reached)).max() <= tolerance * n:
            break
        steps.append(downhill @ (wanted - reached) / n)
    return judged.withColumn("rate", _rate(steps))


def mix(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float], budget: float | None = None) -> DataFrame:
    """``(doc_id, n_tokens, posterior, rate)``: one row per document.

    ``labelled(doc_id, domain)`` may cover any part of the documents.
    Posteriors follow the order of ``targets``.  NULL and empty texts have no
    tokens; their rate follows from the domains' overall shares.  Repeated
    rows stay repeated and an empty table gives no rows.
    """
    domains = list(targets)
    judged = stage(with_posteriors(docs, learn_domains(docs, labelled, domains)))
    return fit_rates(judged, targets, domains, budget)


def take_at_rates(docs: DataFrame, mixed: DataFrame, seed: int = SEED) -> DataFrame:
    """Rows of ``docs`` drawn at their rates, each at most once; equal rows are drawn together."""
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / F.lit(float(1 << 53))
    kept = mixed.where(chance < F.col("rate")).select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["_kept"]), "left_semi")
