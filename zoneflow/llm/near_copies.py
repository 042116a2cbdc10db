"""Near copies by SimHash: documents whose 64-bit fingerprints differ in few bits.

Fingerprints that differ in at most four bits share at least four of their
eight bytes at the same positions.  An inverted index on positional bytes
finds such pairs.  One byte alone is a poor key, because each value holds a
256th of all documents, so a posting is keyed on three bytes at once: the
twenty position triples below are chosen so that any four positions contain
one of them.  Within a posting the shared bytes of a pair are tallied, pairs
below the guaranteed minimum are dropped, and the rest are verified bit by
bit.

Copies have equal fingerprints and enter the index once.  A posting yields
only enough links to keep its groups connected, never all pairs, and a
crowded posting is split into blocks that are compared two at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.llm.components import smallest_reachable
from zoneflow.session import stage

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Fingerprints of one posting that a task compares at once.
BLOCK = 8192

_GROUPS = ((0, 1, 2), (3, 4, 5), (6, 7))


def _triples() -> list[tuple[int, ...]]:
    """Position triples of which any four of the eight positions contain at least one.

    Four positions put two into one of three groups; a triple is a whole
    group, or two positions of a group and one of the next.
    """
    found = [g for g in _GROUPS if len(g) == 3]
    for i, group in enumerate(_GROUPS):
        found += [(*two, one) for two in combinations(group, 2) for one in _GROUPS[(i + 1) % 3]]
    return found


TRIPLES = _triples()


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as a signed 64-bit number; zero for a text without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return int(np.uint64(xxhash.xxh64_intdigest(joined, SEED)).astype(np.int64))
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths) - 1
    starts = ends - lengths + 1
    last = len(words) - shingle_words + 1
    digest, view = xxhash.xxh64_intdigest, memoryview(joined)
    hashes = np.fromiter(
        (digest(view[a:b], SEED) for a, b in zip(starts[:last].tolist(), ends[shingle_words - 1 :].tolist())),
        np.uint64,
        last,
    )
    ones = np.zeros(64, np.int64)
    for at in range(0, last, 1 << 14):
        part = hashes[at : at + (1 << 14)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = (2 * ones > last).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view(np.int64)[0])


def with_fingerprint(docs: DataFrame, column: str = "fingerprint", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the SimHash of ``text`` as a long in ``column``."""

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return docs.withColumn(column, simhash("text"))


def _linked(one: np.ndarray, other: np.ndarray, max_bits: int) -> np.ndarray:
    """Whether pairs share enough positional bytes and differ in few enough bits."""
    differ = one ^ other
    shared = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1) >= 8 - max_bits
    shared[shared] = np.bitwise_count(differ[shared]) <= max_bits
    return shared


def _spanning_links(marks: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what any chain of close fingerprints connects; ``marks`` are distinct."""
    links, rest = [], marks
    while len(rest) > 1:
        root, rest, queue = rest[0], rest[1:], [rest[0]]
        while queue and len(rest):
            near = _linked(rest, queue.pop(), max_bits)
            if near.any():
                found, rest = rest[near], rest[~near]
                links.append((np.full(len(found), root), found))
                queue.extend(found)
    return links


def _close_links(postings: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within the postings of a partition, whose rows arrive sorted by posting."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def links(keys: np.ndarray, marks: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        sizes = np.diff(np.append(starts, len(keys)))
        pairs = starts[sizes == 2]
        near = pairs[_linked(marks[pairs], marks[pairs + 1], max_bits)]
        found = [(marks[near], marks[near + 1])]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            found += _spanning_links(np.unique(marks[start : start + size]), max_bits)
        ends = [np.concatenate(x).view(np.int64) for x in zip(*found)]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in ends], schema=schema)

    keys, marks = np.empty(0, np.int64), np.empty(0, np.uint64)
    for batch in postings:
        keys = np.concatenate([keys, batch.column(0).to_numpy()])
        marks = np.concatenate([marks, batch.column(1).to_numpy().view(np.uint64)])
        if len(keys) and keys[0] != keys[-1]:  # the last posting may go on in the next batch
            cut = int(np.flatnonzero(keys != keys[-1])[-1]) + 1
            yield links(keys[:cut], marks[:cut])
            keys, marks = keys[cut:], marks[cut:]
    if len(keys):
        yield links(keys, marks)


def close_links(marks: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """``(a, b)`` links between the distinct longs ``mark`` that connect all marks within ``max_bits``.

    The triples guarantee whole results for at most four differing bits.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("the index finds fingerprints that differ in at most four bits")
    byte = [F.shiftrightunsigned("mark", 8 * i).bitwiseAND(F.lit(255)) for i in range(8)]
    keys = [
        sum((F.shiftleft(byte[i], 8 * n) for n, i in enumerate(t)), F.lit(k << 24).cast("bigint"))
        for k, t in enumerate(TRIPLES)
    ]
    postings = marks.select("mark", F.explode(F.array(*keys)).alias("posting"))
    sizes = postings.groupBy("posting").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"), F.count(F.lit(1)).alias("n"))
    postings = postings.join(sizes.where("n > 1").drop("n"), "posting")
    own = F.pmod(F.xxhash64("mark"), F.col("blocks")).cast("int")
    # A mark of block i meets every block j; the two blocks' numbers, in order, name the comparison.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    met = postings.select("posting", "mark", own.alias("own"), other)
    key = F.xxhash64("posting", F.least("own", "other"), F.greatest("own", "other"))
    met = met.select(key.alias("key"), "mark")
    parted = met.repartition("key").sortWithinPartitions("key", "mark")
    return parted.mapInArrow(lambda batches: _close_links(batches, max_bits), "a bigint, b bigint")


def _groups(docs: DataFrame, shingle_words: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """``(doc_id, mark)`` of every row, and ``(mark, first, group)``: each fingerprint with its smallest id and its group."""
    marked = stage(with_fingerprint(docs.select("doc_id", "text"), "mark", shingle_words).select("doc_id", "mark"))
    marks = marked.groupBy("mark").agg(F.min("doc_id").alias("first"))
    groups = smallest_reachable(close_links(marks.select("mark"), max_bits))
    grouped = marks.join(groups, marks["mark"] == groups["node"], "left").select(
        "mark", "first", F.coalesce("component", "mark").alias("group")
    )
    return marked, stage(grouped)


def near_copies(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: one row per document with its group of near copies.

    ``component_id`` is the smallest ``doc_id`` that a chain of close
    fingerprints reaches, the document itself included.  NULL, empty and
    wordless texts have fingerprint zero and are near copies of each other.
    Repeated rows stay repeated.  A row without ``doc_id`` links others like
    any row but names no group; a group without any ``doc_id`` has NULL.
    Columns besides ``doc_id`` and ``text`` are not read.
    """
    marked, named = _groups(docs, shingle_words, max_bits)
    names = named.groupBy("group").agg(F.min("first").alias("component_id"))
    named = named.join(names, "group").select("mark", "component_id")
    return marked.join(named, "mark").select(
        "doc_id", F.lpad(F.lower(F.hex("mark")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each group of near copies: the one with the smallest ``doc_id``.

    A row without ``doc_id`` stays only if its whole group has none.  Rows of
    different groups all stay, also when they share a ``doc_id``.
    """
    _, named = _groups(docs, shingle_words, max_bits)
    keys = [F.col("first").isNull().alias("unnamed"), F.coalesce("first", F.lit(0)).alias("id"), "mark"]
    kept = named.groupBy("group").agg(F.min(F.struct(*keys)).alias("kept")).select("kept.*")
    whole = docs.select(F.struct("*").alias("whole"), "doc_id", "text")
    rows = with_fingerprint(whole, "mark", shingle_words).select(
        "whole", F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"), "mark"
    )
    on = ["unnamed", "id", "mark"]
    return rows.join(kept, on, "left_semi").dropDuplicates(on).select("whole.*")
