"""Hard negatives: for an anchor and a row like it, the most similar rows that carry another label.

A few rows are anchors, and each of them is compared with all rows by inner
product.  Anchors that point the same way share one list: the rows sorted by
the most that any anchor of the cluster can score with them, which follows from
the angle between row and cluster centre and from the cluster's width.  The
list is sorted once, and every anchor walks down it until the bound says that
no further row can matter.

Anchors are taken in lots of bounded size, and each lot meets the rows where
they lie, block by block.  A block returns its few best rows for each anchor,
and the best of all blocks are the best of all rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.operators.joins import spread
from zoneflow.session import stage

POSITIVES = 5
NEGATIVES = 5
#: A negative scores at least so many hundredths of its positive.
LEAST_PERCENT = 80
#: Anchors that are held in memory together.
ANCHORS_PER_LOT = 8192
#: Rows that share one sorted list.
BLOCK_ROWS = 1 << 15
#: Rows that an anchor looks at first before it checks the bound; every further look is twice as long.
FIRST_LOOK = 256
CLUSTER_ROUNDS = 5
#: Room for rounding in the bounds.
SLACK = 1e-9


class Rows(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray  #: one row each


def quantised(vector: Column, steps: int = 256) -> Column:
    """Components in whole steps, so that inner products are exact and ties are real."""
    return F.transform(vector, lambda x: F.floor(x * F.lit(float(steps))).cast("double"))


def _unit(vectors: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(length > 0, length, 1)


def clusters(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centres of anchors that point the same way, each anchor's cluster, and each cluster's width as an angle."""
    unit = _unit(vectors)
    centres = unit[:: max(1, int(np.sqrt(len(unit))))]
    for _ in range(CLUSTER_ROUNDS):
        own = (unit @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, unit)
        centres = _unit(sums)
    angle = np.arccos(np.clip((unit * centres[own]).sum(axis=1), -1, 1))
    width = np.zeros(len(centres))
    np.maximum.at(width, own, angle)
    return centres, own, width


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def _walk(anchor: np.ndarray, block: Rows, bounds: np.ndarray, take: Callable[[np.ndarray, np.ndarray], float]) -> None:
    """Show ``take`` the places and scores of rows in the order of the list until none can reach what it asks for."""
    at, look, length = 0, FIRST_LOOK, np.linalg.norm(anchor)
    most = bounds * length + SLACK * (1 + length * np.abs(bounds).max(initial=0))
    wanted = take(np.empty(0, np.int64), np.empty(0))
    while at < len(bounds) and most[at] >= wanted:
        places = np.arange(at, min(at + look, len(bounds)))
        wanted = take(places, block.vectors[places] @ anchor)
        at, look = at + look, 2 * look


def _positives(anchors: Rows, n: int, block: Rows, k: int) -> Callable:
    """Keeps the ``k`` best rows with the anchor's label."""
    held = [np.empty(0, np.int64), np.empty(0)]

    def take(places: np.ndarray, scores: np.ndarray) -> float:
        own = (block.labels[places] == anchors.labels[n]) & (block.ids[places] != anchors.ids[n])
        at, score = np.concatenate([held[0], places[own]]), np.concatenate([held[1], scores[own]])
        best = _best(score, block.ids[at], k)
        held[:] = at[best], score[best]
        return held[1][-1] if len(best) == k else -np.inf

    return take, lambda: [(anchors.ids[n], None, None, block.ids[a], s) for a, s in zip(*held)]


def _negatives(anchors: Rows, n: int, block: Rows, k: int, positives: list[tuple[int, float]], percent: int) -> Callable:
    """Keeps, for every positive, the ``k`` best rows of other labels whose scores lie in its band."""
    # A band below a negative score is empty.
    held = {p: [np.empty(0, np.int64), np.empty(0)] for p in positives if p[1] >= 0}

    def take(places: np.ndarray, scores: np.ndarray) -> float:
        wanted = np.inf
        other = block.labels[places] != anchors.labels[n]
        places, scores = places[other], scores[other]
        for (_, top), own in held.items():
            inside = (scores <= top) & (100 * scores >= percent * top)
            if inside.any():
                at, score = np.concatenate([own[0], places[inside]]), np.concatenate([own[1], scores[inside]])
                best = _best(score, block.ids[at], k)
                own[:] = at[best], score[best]
            wanted = min(wanted, own[1][-1] if len(own[0]) == k else percent * top / 100)
        return wanted

    return take, lambda: [
        (anchors.ids[n], positive, top, block.ids[a], s) for (positive, top), own in held.items() for a, s in zip(*own)
    ]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Rows]:
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= BLOCK_ROWS:
            yield _rows(pa.Table.from_batches(held))
            held, n = [], 0
    if n:
        yield _rows(pa.Table.from_batches(held))


def _rows(table: pa.Table) -> Rows:
    ids, labels = (table[c].to_numpy() for c in ("vec_id", "label"))
    vectors = table["vector"].combine_chunks()
    return Rows(ids, labels, vectors.flatten().to_numpy().reshape(len(ids), -1))


def _search(rows: DataFrame, anchors: Rows, keeper: Callable) -> DataFrame:
    """What ``keeper`` keeps of every block for each of the anchors."""
    centres, own, width = clusters(anchors.vectors)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            length = np.linalg.norm(block.vectors, axis=1)
            for c in np.unique(own):
                angle = np.arccos(np.clip(_unit(block.vectors) @ centres[c], -1, 1))
                bounds = length * np.cos(np.maximum(0, angle - width[c]))
                order = np.argsort(-bounds)
                listed = Rows(*(x[order] for x in block))
                found = []
                for n in np.flatnonzero(own == c):
                    take, kept = keeper(anchors, n, listed)
                    _walk(anchors.vectors[n], listed, bounds[order], take)
                    found += kept()
                if found:
                    kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.float64()]
                    columns = [pa.array([None if v is None else v.item() if hasattr(v, "item") else v for v in x], t) for x, t in zip(zip(*found), kinds)]
                    yield pa.RecordBatch.from_arrays(columns, ["anchor_id", "positive_id", "positive_score", "other_id", "score"])

    return rows.mapInArrow(search, "anchor_id bigint, positive_id bigint, positive_score double, other_id bigint, score double")


def usable(vectors: DataFrame) -> DataFrame:
    """Rows that take part, one for each ``vec_id``, with vectors of equal length (shorter ones end in zeros)."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    whole = vectors.select("vec_id", "label", F.col("vector").cast("array<double>").alias("vector")).where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", finite)
    )
    single = stage(whole.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*"))
    size = single.agg(F.max(F.size("vector"))).first()[0] or 0
    zeros = F.array_repeat(F.lit(0.0), F.lit(size) - F.size("vector"))
    return single.withColumn("vector", F.concat("vector", zeros))


def mine(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
         least_percent: int = LEAST_PERCENT, per_lot: int = ANCHORS_PER_LOT) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``vectors(vec_id, label, vector)`` are compared by inner product; equal
    scores are ordered by ``vec_id``.  An anchor's positives are its best
    ``positives`` other rows of the same label.  For each of them the best
    ``negatives`` rows of other labels are returned whose score is at most the
    positive's and at least ``least_percent`` hundredths of it; there may be
    fewer, or none.

    Rows without id, label or vector, or with a component that is missing or
    not finite, take no part.  Of rows that share a ``vec_id`` the one with the
    smallest label, then vector, counts.  Other columns are not read.
    """
    rows = spread(stage(usable(vectors)))
    anchors = rows.where(is_anchor)
    lots = anchors.count() // per_lot + 1
    results = []
    for k in range(lots):
        lot = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(lots)) == k).toArrow()  # about ``per_lot`` rows
        if not lot.num_rows:
            continue
        held = _rows(lot)
        near = _search(rows, held, lambda a, n, block: _positives(a, n, block, positives))
        first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "other_id")
        chosen = near.withColumn("place", F.row_number().over(first)).where(F.col("place") <= positives)
        own: dict[int, list[tuple[int, float]]] = {}
        for anchor, positive, score in chosen.select("anchor_id", "other_id", "score").collect():
            own.setdefault(anchor, []).append((positive, score))
        found = _search(rows, held, lambda a, n, block: _negatives(a, n, block, negatives, own.get(a.ids[n].item(), []), least_percent))
        hardest = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "other_id")
        ranked = found.withColumn("rank", F.row_number().over(hardest)).where(F.col("rank") <= negatives)
        results.append(stage(ranked))
    if not results:
        results = [rows.sparkSession.createDataFrame([], "anchor_id bigint, positive_id bigint, positive_score double, other_id bigint, score double, rank int")]
    union = results[0]
    for more in results[1:]:
        union = union.unionByName(more)
    return union.select("anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
