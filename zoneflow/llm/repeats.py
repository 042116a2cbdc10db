"""Passages that already occur earlier in the corpus, found by sorting suffixes in blocks.

Two suffixes that share their first hundred bytes repeat a passage.  Sorting
every suffix of a corpus would take many times its size, so a difference cover
chooses a sample of them first: positions whose remainders modulo ``v`` lie in
a small set such that any two positions of the corpus reach sampled ones by
the same step of less than ``v`` bytes.  A repeated passage therefore holds a
sampled suffix that shares its first ``length - v + 1`` bytes with another
sampled one.  The sample is ranked, and only suffixes close before a tied
sample are sorted at all.

Both sorts run block by block.  A block holds the suffixes whose keys lie in
one range, so its memory is bounded, and all suffixes of one passage meet in
it.  Keys are hashes of the bytes that are compared, because only ties matter
and not their order.  The texts stay where they are, in chunks: a chunk sends
each distinct key once, so a passage that fills a third of the corpus is no hot
spot, and gets back one bit per key: whether the passage occurs earlier
elsewhere.  Copies of a whole text are found in the same way and take no part
in the second sort.
"""

from __future__ import annotations

import gc
import time
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.llm.packing import pack, pack_sorted, unpack, unpack_sorted
from zoneflow.session import stage

#: Bytes that a repeated passage has at least.
LENGTH = 100
#: Perfect difference sets: every remainder but 0 is the difference of exactly one pair.
COVERS = {
    1: (0,),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    31: (1, 5, 11, 24, 25, 27),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}
#: Text of one chunk.
CHUNK_BYTES = 8 << 20
#: Keys that are sorted at once.
BLOCK_KEYS = 4_000_000
#: Sampled keys need only so many bits more than it takes to number the corpus: a chance tie costs work, not truth.
SPARE_BITS = 7

TEXT, SAMPLE, SUFFIX = 0, 1, 2
_CHUNK = "chunk bigint, docs array<bigint>, named array<boolean>, lengths array<bigint>, data binary"
_REQUEST = "chunk bigint, kind int, block bigint, keys binary, docs binary"
_REPLY = "chunk bigint, kind int, block bigint, repeated binary"
RESULT = "doc_id bigint, n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept binary"

#: Stands for a missing ``doc_id``, before all others.
_NONE = -(1 << 63)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_LETTERS = np.array([xxhash.xxh64_intdigest(bytes([b])) for b in range(256)], np.uint64)
#: Positions hashed together, few enough for the processor's cache.
_STRIDE = 1 << 15


def cover_of(length: int) -> tuple[int, tuple[int, ...]]:
    """The difference cover for passages of ``length`` bytes: its modulus and its remainders.

    A larger modulus samples fewer suffixes, but leaves fewer bytes to tell them apart.
    """
    modulus = max(v for v in COVERS if v == 1 or v <= 0.6 * length)
    return modulus, COVERS[modulus]


def hashes_at(data: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes from each of the ascending places ``at``."""
    out = np.empty(len(at), np.uint64)
    power = lambda n: np.uint64(pow(int(_BASE), n, 1 << 64))
    cuts = np.searchsorted(at, np.arange(0, len(data) + _STRIDE, _STRIDE))
    for n in np.flatnonzero(np.diff(cuts)):
        start, places = n * _STRIDE, slice(cuts[n], cuts[n + 1])
        level, width = _LETTERS[data[start : start + _STRIDE + length - 1]], 1
        found, have = None, 0
        while True:  # joins runs whose lengths are the powers of two that add up to ``length``
            if length & width:
                if found is None:
                    found = level
                else:
                    size = min(len(found), len(level) - have)
                    found = found[:size] * power(width) + level[have : have + size]
                have += width
            if 2 * width > length:
                break
            level = level[:-width] * power(width) + level[width:]
            width *= 2
        out[places] = found[at[places] - start]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(32))


def _chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Whole texts, packed together by ascending ``doc_id`` (NULL first), then text."""
    task, n = TaskContext.get().partitionId(), 0

    def packed(held: list[tuple[int | None, bytes]]) -> pa.RecordBatch:
        held.sort(key=lambda x: (x[0] is not None, x[0] or 0, x[1]))
        data = np.frombuffer(b"".join(t for _, t in held), np.uint8)
        row = {"chunk": (task << 32) + n, "docs": [_NONE if d is None else d for d, _ in held],
               "named": [d is not None for d, _ in held], "lengths": [len(t) for _, t in held], "data": pack(data)}
        return pa.RecordBatch.from_pylist([row], schema=pa.schema([
            ("chunk", pa.int64()), ("docs", pa.list_(pa.int64())), ("named", pa.list_(pa.bool_())), ("lengths", pa.list_(pa.int64())), ("data", pa.binary())]))

    held, total = [], 0
    for batch in batches:
        texts = pc.fill_null(batch.column(1), b"")
        for doc, text in zip(batch.column(0).to_pylist(), texts):
            text = text.as_py()
            if held and total + len(text) > size:
                yield packed(held)
                held, total, n = [], 0, n + 1
            held.append((doc, text))
            total += len(text)
    if held:
        yield packed(held)


class _Chunk:
    """One chunk's texts and which of their suffixes repeat others, as far as the replies tell."""

    def __init__(self, row, length: int, blocks: int, spare: int):
        self.number, self.length, self.blocks = int(row.chunk), length, blocks
        self.data = unpack(row.data, np.uint8)
        self.docs, self.named = np.asarray(row.docs, np.int64), np.asarray(row.named, bool)
        self.lengths = np.asarray(row.lengths, np.int64)
        self.ends = np.cumsum(self.lengths)
        self.starts = self.ends - self.lengths
        self.told = {}
        for reply in sorted(getattr(row, "replies", ()), key=lambda r: r["block"]):
            self.told.setdefault(reply["kind"], []).append(reply["repeated"])
        self.spare = np.uint64(max(0, spare))

    def _repeated(self, kind: int, n: int) -> np.ndarray:
        """For every distinct key, in order, whether it was found elsewhere too (texts and suffixes: found earlier)."""
        # Each reply holds whole bytes; its first four tell how many bits count.
        parts = [np.unpackbits(np.frombuffer(b, np.uint8, offset=4), count=int.from_bytes(b[:4], "little")) for b in self.told.get(kind, [])]
        return np.concatenate(parts).astype(bool) if parts else np.zeros(n, bool)

    def _ask(self, kind: int, keys: np.ndarray, docs: np.ndarray | None) -> Iterator[tuple]:
        """Requests for ascending distinct keys, one for each block that they fall into."""
        block = ((keys >> np.uint64(32)) * np.uint64(self.blocks)) >> np.uint64(32)
        cuts = np.flatnonzero(np.diff(block)) + 1
        for part in np.split(np.arange(len(keys)), cuts):
            if len(part):
                own = slice(part[0], part[-1] + 1)
                yield self.number, kind, int(block[own.start]), pack_sorted(keys[own]), None if docs is None else pack(docs[own])

    def _texts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Texts that are long enough to repeat a passage, their keys, and where each key stands first."""
        long = np.flatnonzero(self.lengths >= self.length)
        view = memoryview(self.data)
        keys = np.array([xxhash.xxh3_64_intdigest(view[self.starts[i] : self.ends[i]]) for i in long], np.uint64)
        distinct, first, which = np.unique(keys, return_index=True, return_inverse=True)
        return long, distinct, first, which

    def copies(self) -> np.ndarray:
        """For every text, whether an earlier one equals it."""
        long, distinct, first, which = self._texts()
        again = self._repeated(TEXT, len(distinct))[which]
        again |= first[which] != np.arange(len(long))
        copied = np.zeros(len(self.lengths), bool)
        copied[long[again]] = True
        return copied

    def _sample(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Places of the sampled suffixes, and their distinct keys, which and how many."""
        modulus, cover = cover_of(self.length)
        chosen = np.zeros(modulus, bool)
        chosen[list(cover)] = True
        width = self.length - modulus + 1
        places = []
        for start, size in zip(self.starts, self.lengths):
            if size >= self.length:
                pattern = np.flatnonzero(np.resize(chosen, size - width + 1))
                places.append(pattern + start)
        at = np.concatenate(places) if places else np.empty(0, np.int64)
        keys = (hashes_at(self.data, at, width) >> self.spare) << self.spare
        return at, *np.unique(keys, return_inverse=True, return_counts=True)

    def ask_first(self) -> Iterator[tuple]:
        long, distinct, first, _ = self._texts()
        yield from self._ask(TEXT, distinct, self.docs[long[first]])
        yield from self._ask(SAMPLE, self._sample()[1], None)

    def suffixes(self, copied: np.ndarray) -> np.ndarray:
        """Places whose next ``length`` bytes may repeat: those shortly before a tied sample."""
        modulus, _ = cover_of(self.length)
        at, distinct, which, counts = self._sample()
        tied = at[(self._repeated(SAMPLE, len(distinct)) | (counts > 1))[which]]
        before = np.zeros(len(self.data) + 1, np.int32)
        np.add.at(before, np.maximum(tied - modulus + 1, 0), 1)
        before[tied + 1] -= 1
        near = np.cumsum(before[:-1], dtype=np.int32) > 0
        for start, end, copy in zip(self.starts, self.ends, copied):
            near[start if copy else max(start, end - self.length + 1) : end] = False
        return np.flatnonzero(near)

    def keys(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return np.unique(hashes_at(self.data, at, self.length), return_index=True, return_inverse=True)

    def ask_suffixes(self) -> Iterator[tuple]:
        at = self.suffixes(self.copies())
        distinct, first, _ = self.keys(at)
        yield from self._ask(SUFFIX, distinct, self.docs[np.searchsorted(self.ends, at[first], side="right")])

    def covered(self) -> np.ndarray:
        """For every byte, whether it lies in a passage that occurs earlier."""
        copied = self.copies()
        at = self.suffixes(copied)
        distinct, first, which = self.keys(at)
        again = self._repeated(SUFFIX, len(distinct))[which]
        again |= first[which] != np.arange(len(at))
        change = np.zeros(len(self.data) + 1, np.int32)
        change[at[again]] += 1
        change[at[again] + self.length] -= 1
        inside = np.cumsum(change[:-1], dtype=np.int32) > 0
        for i in np.flatnonzero(copied):
            inside[self.starts[i] : self.ends[i]] = True
        return inside


def _asked(rows: Iterator[pd.DataFrame], ask: str, **sizes) -> Iterator[pd.DataFrame]:
    for frame in rows:
        for row in frame.itertuples():
            yield pd.DataFrame(list(getattr(_Chunk(row, **sizes), ask)()), columns=["chunk", "kind", "block", "keys", "docs"])


def _sorted_block(frame: pd.DataFrame) -> pd.DataFrame:
    """One block's keys of all chunks: which are repeated elsewhere or, where documents are told, earlier."""
    frame = frame.sort_values("chunk")
    parts = [unpack_sorted(k) for k in frame["keys"]]
    keys = np.concatenate(parts)
    order = np.argsort(keys, kind="stable")
    new = np.concatenate([[True], np.diff(keys[order]) > 0])
    start = np.flatnonzero(new)
    size = np.diff(np.append(start, len(keys)))
    if frame["kind"].iloc[0] == SAMPLE:
        found = np.repeat(size > 1, size)
    else:
        docs = np.concatenate([unpack(d, np.int64) for d in frame["docs"]])[order]
        least = np.flatnonzero(docs == np.repeat(np.minimum.reduceat(docs, start), size))
        group = np.cumsum(new)[least]
        found = np.ones(len(keys), bool)
        found[least[np.concatenate([[True], np.diff(group) > 0])]] = False
    repeated = np.empty(len(keys), bool)
    repeated[order] = found
    bits = np.split(repeated, np.cumsum([len(p) for p in parts])[:-1])
    told = [len(b).to_bytes(4, "little") + np.packbits(b).tobytes() for b in bits]
    return frame[["chunk", "kind", "block"]].assign(repeated=told)


def _cut(rows: Iterator[pd.DataFrame], **sizes) -> Iterator[pa.RecordBatch]:
    for frame in rows:
        for row in frame.itertuples():
            chunk = _Chunk(row, **sizes)
            inside = chunk.covered()
            edge = np.zeros(len(inside) + 1, bool)
            edge[chunk.starts] = edge[-1] = True  # a span ends with its text
            before, after = np.concatenate([[False], inside]), np.concatenate([inside, [False]])
            first = np.flatnonzero(after & (~before | edge))
            last = np.flatnonzero(before & (~after | edge))
            of = np.searchsorted(chunk.ends, first, side="right")
            spans = [[] for _ in chunk.lengths]
            for doc, start, end in zip(of.tolist(), (first - chunk.starts[of]).tolist(), (last - chunk.starts[of]).tolist()):
                spans[doc].append({"start": start, "end": end})
            kept = [chunk.data[a:b][~inside[a:b]].tobytes() for a, b in zip(chunk.starts, chunk.ends)]
            yield pd.DataFrame({"doc_id": pd.arrays.IntegerArray(chunk.docs, ~chunk.named), "n_bytes": chunk.lengths, "spans": spans, "kept": kept})


def _drop_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the files of shuffles that no frame needs any more.

    It does so once the driver has collected those frames as garbage, which may
    be long after the next, larger sort needs the disk.  The first round frees
    the plans, the second the shuffles that only they held.
    """
    for _ in range(2):
        gc.collect()
        spark._jvm.System.gc()
        time.sleep(0.5)


def find_repeats(docs: DataFrame, length: int = LENGTH, chunk_bytes: int = CHUNK_BYTES, block_keys: int = BLOCK_KEYS) -> DataFrame:
    """``(doc_id, n_bytes, spans, kept)``: the repeated bytes of every text, and the bytes that stay.

    A byte is repeated if it lies in ``length`` bytes of its text that also
    start earlier: in a text of smaller ``doc_id``, or further up in the same
    one.  Passages never cross texts and are judged on the texts as given, so
    the first occurrence always stays.  ``spans`` are the longest runs of
    repeated bytes, by UTF-8 byte; ``kept`` joins the other bytes and may cut
    a character.

    NULL and empty texts have no bytes.  Of rows with equal ``doc_id``, and of
    those without (which come first), some fixed order decides which is
    earlier.  Every row gives one row, and other columns are not read.
    Passages are compared by 64-bit hashes.
    """
    docs = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    total = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    chunks = stage(docs.mapInArrow(partial(_chunks, size=chunk_bytes), _CHUNK))
    sizes = {
        "length": length,
        "blocks": total // (4 * block_keys) + 1,  # about a quarter of all places get a key
        "spare": 64 - int(total).bit_length() - SPARE_BITS,
    }

    def answered(asking: DataFrame, ask: str) -> DataFrame:
        asked = asking.mapInPandas(partial(_asked, ask=ask, **sizes), _REQUEST)
        return stage(asked.groupBy("kind", "block").applyInPandas(_sorted_block, _REPLY))

    def informed(replies: DataFrame) -> DataFrame:
        told = replies.groupBy("chunk").agg(F.collect_list(F.struct("kind", "block", "repeated")).alias("replies"))
        without = F.array().cast("array<struct<kind:int,block:bigint,repeated:binary>>")
        return chunks.join(told.hint("merge"), "chunk", "left").withColumn("replies", F.coalesce("replies", without))

    first = answered(chunks, "ask_first")
    _drop_shuffles(docs.sparkSession)
    then = answered(informed(first), "ask_suffixes")
    _drop_shuffles(docs.sparkSession)
    return informed(first.unionByName(then)).mapInPandas(partial(_cut, **sizes), RESULT)
