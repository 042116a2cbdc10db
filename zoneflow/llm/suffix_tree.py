"""Language model scores from a probabilistic suffix tree over words.

The next word depends on the longest run of preceding words that the tree
holds as a state, so contexts vary in length.  A context becomes a state when
it is frequent enough and its next-word distribution diverges from that of
the next shorter state.  Contexts grow word by word, without a longest length,
until they are rare or no longer one can become a state.  A state's distribution
is its relative frequencies,
mixed with the shorter state's distribution by the weight that predicts the
training text best when each occurrence is left out in turn; the root holds
word frequencies with one added count.

Neither the vocabulary nor the n-grams fit into one task.  The texts are cut
into chunks of numbered words.  A chunk asks for the total counts of its
distinct n-grams; the requests meet by n-gram hash, are added up there, and
the totals go back to the chunks that asked.  Frequent n-grams are added up
within a chunk first, so no hash is a hot spot.  The states are chosen in the
same way: what a context's n-grams gain meets by context hash, and each chunk
learns which of its own contexts are states.

Few tokens follow a longer context that is frequent, and most of those stand in
repeated passages, where contexts stay frequent over hundreds of words.  So
longer contexts meet many lengths at a time: each chunk sends its distinct runs
of words before such tokens, and all runs that end alike are grown together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.llm.words import words_of
from zoneflow.session import shuffle_partitions, shuffles_removed, stage

#: Occurrences in training that a context needs, whatever the size of the corpus.
STATE_COUNT = 8
#: Least gain of a state over the next shorter one, in nats per occurrence.
DIVERGENCE = 0.01
#: Weights that a state may give to the next shorter one.
BACKOFF = np.array([0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.7, 0.85, 0.95])
#: Longest contexts that are counted one length at a time.
SHORT = 2
#: Words by which longer contexts grow first, and words that the later runs may hold for every task that adds up counts.
FIRST_RUN = 6
RUN_WORDS = 16_000_000
#: Text of one chunk.  Larger chunks hold fewer distinct n-grams in all, but take more memory.
CHUNK_BYTES = 8 << 20
#: Tokens of the corpus per task that adds up counts.
TOKENS_PER_SUM = 4_000_000

_END = np.uint64(0x9AE16A3B2F90404F)
_CHUNK = "chunk bigint, tokens bigint, docs array<bigint>, training array<boolean>, lengths array<bigint>, codes binary, words binary"
_REQUEST = "chunk bigint, states boolean, bucket bigint, keys binary, counts binary, gains binary"
_REPLY = "chunk bigint, states boolean, level int, bucket bigint, totals binary, distinct bigint, tokens bigint"
_HELD = "chunk bigint, known binary, base binary, score binary, places binary, chances binary, open bigint"
_HELD_COLUMNS = ["chunk", "known", "base", "score", "places", "chances", "open"]
_RUNS = "chunk bigint, bucket bigint, contexts binary, before binary, words binary, counts binary, chances binary"
_GROWN = "chunk bigint, bucket bigint, chances binary, open binary"


class Root(NamedTuple):
    tokens: int
    words: int


def pack(values: np.ndarray) -> bytes:
    """Compressed values; bytes of equal weight lie together, as the high ones are mostly alike."""
    rows = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize)
    planes = np.empty(rows.shape[::-1], np.uint8)
    for plane, column in zip(planes, rows.T):  # much faster than copying the transposed array at once
        plane[:] = column
    return planes.size.to_bytes(8, "little") + pa.compress(planes.ravel(), codec="zstd", asbytes=True)


def unpack(data: bytes, kind: type) -> np.ndarray:
    planes = pa.decompress(memoryview(data)[8:], int.from_bytes(data[:8], "little"), codec="zstd")
    planes = np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    rows = np.empty(planes.shape[::-1], np.uint8)
    for plane, column in zip(planes, rows.T):
        column[:] = plane
    return rows.view(kind).ravel()


def pack_hashes(hashes: np.ndarray) -> bytes:
    """Compressed hashes; in ascending order they take less room, as only the steps between them are kept."""
    return pack(np.diff(hashes, prepend=np.uint64(0)))


def unpack_hashes(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


def _extend(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hash of a context followed by a word."""
    mixed = (context * np.uint64(0x9E3779B97F4A7C15)) ^ word
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct hash stands first, and for every hash the place of its like among them.

    Sorting the hashes with their places in the low bits is faster than
    sorting places by hash.  Where two hashes differ in those bits alone, it
    has to be the slower way.
    """
    low = np.uint64((1 << len(keys).bit_length()) - 1)
    order = keys & ~low
    order |= np.arange(len(keys), dtype=np.uint64)
    order.sort()
    alike = order[1:] ^ order[:-1] <= low
    order &= low
    order = order.view(np.int64)
    new = np.ones(len(keys), bool)
    ordered = keys[order]
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    del ordered
    if (new[1:] & alike).any():
        return np.unique(keys, return_index=True, return_inverse=True)[1:]
    which = np.empty(len(keys), np.int64)
    which[order] = np.cumsum(new) - 1
    return order[new], which


def _by_bucket(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of the keys in ascending order, which is that of their buckets too, and the bucket of each key."""
    bucket = (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    return np.argsort(keys, kind="stable"), bucket.astype(np.min_scalar_type(buckets))


def _regrouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches that hold about ``CHUNK_BYTES`` of text each, or one longer text."""
    held, size = [], 0
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
        first = 0
        for row, length in enumerate(lengths.tolist()):
            if size and size + length > CHUNK_BYTES:
                yield pa.concat_batches([*held, batch.slice(first, row - first)])
                held, size, first = [], 0, row
            size += length
        held.append(batch.slice(first))
    if held:
        yield pa.concat_batches(held)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    task = TaskContext.get().partitionId()
    for n, batch in enumerate(_regrouped(batches)):
        if batch.num_rows:
            yield _chunk(batch, (task << 24) + n)
    pa.default_memory_pool().release_unused()  # Spark's workers outlive the task and would keep it


def _chunk(batch: pa.RecordBatch, number: int) -> pa.RecordBatch:
    """Texts as numbered words, frequent ones first, each text closed by an end token (number 0)."""
    text, code, distinct = words_of(batch.column(1))
    lengths = np.bincount(text, minlength=batch.num_rows) + 1
    frequency = np.bincount(code, minlength=len(distinct))
    order = np.argsort(-frequency, kind="stable")[: np.count_nonzero(frequency)]
    rank = np.empty(len(distinct), np.uint32)
    rank[order] = np.arange(1, len(order) + 1)
    codes = np.zeros(lengths.sum(), np.uint32)
    is_word = np.ones(len(codes), bool)
    is_word[np.cumsum(lengths) - 1] = False
    codes[is_word] = rank[code]
    hashes = [xxhash.xxh64_intdigest(distinct[i].encode("utf-8", "replace")) for i in order.tolist()]
    row = {
        "chunk": number,
        "tokens": len(codes),
        "docs": batch.column(0).to_pylist(),
        "training": batch.column(2).to_pylist(),
        "lengths": lengths.tolist(),
        "codes": pack(codes),
        "words": pack(np.concatenate([[_END], np.array(hashes, np.uint64)])),
    }
    return pa.RecordBatch.from_pylist([row])


def _each(rows: Iterator[pd.DataFrame], work: Callable[..., pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What ``work`` makes of every row.  Its memory is free before the next row, and goes back at the end."""
    for frame in rows:
        for row in frame.itertuples():
            yield work(row)
    pa.default_memory_pool().release_unused()


class _Reading:
    """One chunk's tokens at one context length after the other; only those after a frequent context are held."""

    def __init__(self, row, buckets: int):
        self.row, self.buckets = row, buckets
        self.lengths = np.asarray(row.lengths)
        self.words, self.codes = unpack(row.words, np.uint64), unpack(row.codes, np.uint32)
        self.first = np.zeros(len(self.codes) + 1, bool)  # of a text, or behind the last one
        self.first[0] = self.first[np.cumsum(self.lengths)] = True
        self.level, self.places = 0, np.arange(len(self.codes))
        self.keys, self.which = self.words, self.codes
        self._take()

    def following(self) -> tuple[np.ndarray, np.ndarray]:
        """The tokens that follow a frequent n-gram of this level within their text, and the place of that n-gram."""
        frequent = self.totals >= STATE_COUNT
        if self.level == 0:  # the end of the text before stands for the start of a text
            context = np.append(np.uint32(0), self.codes[:-1])
            places = np.flatnonzero(frequent[context])
            return places, context[places]
        known = frequent[self.which]
        known[known] = ~self.first[self.places[known] + 1]
        return self.places[known] + 1, self.which[known]

    def deepen(self) -> None:
        """Go on to contexts that are one word longer."""
        self.places, context = self.following()
        used = np.zeros(len(self.keys), bool)
        used[context] = True
        self.contexts, self.context_totals = self.keys[used], self.totals[used]
        grams = _extend(self.keys[context], self.words[self.codes[self.places]])
        self.context = (np.cumsum(used) - 1)[context]
        self.level += 1
        self.one, self.which = _distinct(grams)
        self.keys = grams[self.one]
        self._take()

    def _told(self, states: bool, keys: np.ndarray, kind: type) -> np.ndarray:
        """The replies of this level in the order of ``keys``, 0 where there are none."""
        own = sorted((r["bucket"], r["totals"]) for r in self.row.replies if r["level"] == self.level and r["states"] == states)
        told = np.zeros(len(keys), kind)
        if own:
            told[_by_bucket(keys, self.buckets)[0]] = np.concatenate([unpack(t, kind) for _, t in own])
        return told

    def _take(self) -> None:
        told = self._told(False, self.keys, np.uint64) if hasattr(self.row, "replies") else np.zeros(len(self.keys), np.uint64)
        self.totals, self.speaks = (told >> np.uint64(1)).astype(np.int64), (told & np.uint64(1)).astype(bool)

    def _parts(self, keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Every bucket with the places of its keys."""
        order, bucket = _by_bucket(keys, self.buckets)
        for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
            if len(part):
                yield int(bucket[part[0]]), part

    def ask_counts(self) -> Iterator[tuple]:
        training = np.repeat(np.asarray(self.row.training, bool), self.lengths)
        own = np.bincount(self.which[training[self.places]], minlength=len(self.keys)).astype(np.uint32)
        for bucket, part in self._parts(self.keys):
            yield int(self.row.chunk), False, bucket, pack_hashes(self.keys[part]), pack(own[part]), None

    def ask_states(self, chance: np.ndarray) -> Iterator[tuple]:
        """All contexts, with the gains over ``chance`` of the n-grams that this chunk speaks for.

        An n-gram gains the same wherever it stands, so one chunk reports it for all.
        """
        own = self.speaks & (self.totals > 0)
        one, n = self.one[own], self.totals[own]
        context = self.context[one]
        ratio = (n - 1) / (self.context_totals[context] - 1) / chance[self.places[one]]
        counts = np.bincount(context, n, len(self.contexts)).astype(np.uint64)
        gains = np.empty((len(self.contexts), len(BACKOFF)), np.float32)
        for i, back in enumerate(BACKOFF):
            gains[:, i] = np.bincount(context, n * np.log((1 - back) * ratio + back), len(self.contexts))
        for bucket, part in self._parts(self.contexts):
            told = gains[part[counts[part] > 0]]
            yield int(self.row.chunk), True, bucket, pack_hashes(self.contexts[part]), pack(counts[part]), pack(told.ravel())


def _read(row, root: Root, buckets: int, level: int) -> tuple[_Reading, np.ndarray]:
    """The chunk at ``level``, and each token's probability under the states known so far."""
    reading = _Reading(row, buckets)
    chance = ((reading.totals + 1) / (root.tokens + root.words + 1))[reading.codes]
    while reading.level < level:
        reading.deepen()
        state = reading._told(True, reading.contexts, np.uint8)[reading.context]
        known = np.flatnonzero(state)
        back, places = BACKOFF[state[known] - 1], reading.places[known]
        share = reading.totals[reading.which[known]] / reading.context_totals[reading.context[known]]
        chance[places] = (1 - back) * share + back * chance[places]
    return reading, chance


def _ask(row, root: Root | None, buckets: int, level: int) -> pd.DataFrame:
    """Requests for the counts of ``level`` and, from the counts before it, for the states one word shorter."""
    if level == 0:
        asked = list(_Reading(row, buckets).ask_counts())
    else:
        reading, chance = _read(row, root, buckets, level - 1)
        asked = list(reading.ask_states(chance)) if level > 1 else []
        del chance
        if level <= SHORT:
            reading.deepen()
            asked += reading.ask_counts()
    return pd.DataFrame(asked, columns=["chunk", "states", "bucket", "keys", "counts", "gains"])


def _answer(frame: pd.DataFrame, level: int) -> pd.DataFrame:
    """Total counts of the n-grams of one bucket, or its states, for every chunk that asked.

    A count is doubled, and odd for the one chunk that speaks for the n-gram.
    A state is the number of its backoff weight, counted from 1.
    """
    frame = frame.sort_values("chunk")
    states = bool(frame["states"].iloc[0])
    keys = [unpack_hashes(k) for k in frame["keys"]]
    cuts = np.cumsum([len(k) for k in keys])[:-1]
    first, which = _distinct(np.concatenate(keys))
    del keys
    counts = np.concatenate([unpack(n, np.uint64 if states else np.uint32) for n in frame["counts"]])
    totals = np.bincount(which, counts, len(first)).astype(np.uint64)
    if states:
        gains = np.concatenate([unpack(g, np.float32) for g in frame["gains"]]).reshape(-1, len(BACKOFF))
        best, most = np.zeros(len(first), np.uint8), np.full(len(first), -np.inf)
        for i in range(len(BACKOFF)):
            gain = np.bincount(which[counts > 0], gains[:, i], len(first))
            best[gain > most] = i + 1
            most = np.maximum(most, gain)
        best[(totals == 0) | (most < DIVERGENCE * totals)] = 0
        told, found = best[which], int((best > 0).sum())
    else:
        told, found = totals[which] * np.uint64(2), int((totals > 0).sum())
        told[first] += np.uint64(1)
    out = frame[["chunk", "states", "bucket"]].assign(level=level - states, totals=[pack(t) for t in np.split(told, cuts)])
    once = np.arange(len(out)) == 0
    out["distinct"], out["tokens"] = once * found, once * int(totals.sum())
    return out[["chunk", "states", "level", "bucket", "totals", "distinct", "tokens"]]


def _hold(row, root: Root, buckets: int) -> pd.DataFrame:
    """The chunk's sums per text under the short contexts, and its tokens that follow a longer frequent one."""
    reading, chance = _read(row, root, buckets, SHORT)
    places, _ = reading.following()
    del reading
    own = _Reading(row, buckets)
    starts = np.cumsum(own.lengths) - own.lengths
    base = np.log10((own.totals + 1) / (root.tokens + root.words + 1))
    held = [
        np.add.reduceat((own.totals > 0).astype(np.int64)[own.codes], starts), np.add.reduceat(base[own.codes], starts),
        np.add.reduceat(np.log10(chance), starts), places, chance[places],
    ]
    return pd.DataFrame([(row.chunk, *map(pack, held), len(places))], columns=_HELD_COLUMNS)


class _Runs:
    """The distinct runs of ``step`` words before a chunk's open tokens, further back than ``length`` words."""

    def __init__(self, row, length: int, step: int, buckets: int):
        self.row, self.length, self.step = row, length, step
        self.lengths = np.asarray(row.lengths)
        # The end of the text before stands for the start of a text.
        self.tokens = np.append(_END, unpack(row.words, np.uint64)[unpack(row.codes, np.uint32)])
        self.places, self.chances = unpack(row.places, np.int64), unpack(row.chances, np.float64)
        starts = np.cumsum(self.lengths) - self.lengths
        self.text = np.searchsorted(starts, self.places, side="right") - 1
        self.room = self.places - starts[self.text] + 1
        self.word = self.tokens[self.places + 1]
        first, whole = self._hashes(length + 1, length + step)
        self.one, self.which = _distinct(_extend(whole, self.word))
        self.first = first[self.one]
        self.order, self.bucket = _by_bucket(self.first, buckets)

    def _hashes(self, *lengths: int) -> Iterator[np.ndarray]:
        """For each length a hash of so many words before every open token, or of all that its text has.

        Sums of words times powers of an odd number give the hash of any run as a difference.
        """
        factor = np.uint64(0x9E3779B97F4A7C15)
        powers = np.cumprod(np.full(len(self.tokens), factor))
        inverse = np.cumprod(np.full(len(self.tokens), np.uint64(pow(int(factor), -1, 1 << 64))))
        sums = np.append(np.uint64(0), np.cumsum(self.tokens * powers))
        for length in lengths:
            start = self.places + 1 - np.minimum(self.room, length)
            yield _extend((sums[self.places + 1] - sums[start]) * inverse[start], _END)

    def ask(self) -> Iterator[tuple]:
        training = np.asarray(self.row.training, bool)[self.text]
        counts = np.bincount(self.which[training], minlength=len(self.one)).astype(np.uint32)
        short = (self.tokens >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        for part in np.split(self.order, np.flatnonzero(np.diff(self.bucket[self.order])) + 1):
            one = self.one[part]
            before = np.empty((self.step - 1, len(part)), np.uint32)
            last, room = self.places[one] - self.length - 1, self.room[one] - self.length - 2
            for i in range(self.step - 1):
                np.take(short, last - i, mode="clip", out=before[i])
                before[i][room < i] = 0  # where the text has no word
            told = before.ravel(), self.word[one], counts[part], self.chances[one]
            yield (int(self.row.chunk), int(self.bucket[part[0]]), pack_hashes(self.first[part]), *map(pack, told))

    def told(self) -> tuple:
        """The chunk's row after the replies: better scores, and the tokens whose contexts can still grow."""
        chance, left = np.empty(len(self.one)), np.empty(len(self.one), bool)
        replies = sorted(self.row.replies, key=lambda r: r["bucket"])
        chance[self.order] = np.concatenate([unpack(r["chances"], np.float64) for r in replies])
        left[self.order] = np.concatenate([unpack(r["open"], bool) for r in replies])
        chance = chance[self.which]
        gain = np.bincount(self.text, np.log10(chance) - np.log10(self.chances), len(self.lengths))
        left = left[self.which] & (self.room > self.length + self.step)
        held = unpack(self.row.score, np.float64) + gain, self.places[left], chance[left]
        return (self.row.chunk, self.row.known, self.row.base, *map(pack, held), int(left.sum()))


def _ask_runs(row, length: int, step: int, buckets: int) -> pd.DataFrame:
    asked = _Runs(row, length, step, buckets).ask() if row.open else []
    return pd.DataFrame(asked, columns=["chunk", "bucket", "contexts", "before", "words", "counts", "chances"])


def _take_runs(row, length: int, step: int, buckets: int) -> pd.DataFrame:
    told = [getattr(row, c) for c in _HELD_COLUMNS] if row.replies is None else _Runs(row, length, step, buckets).told()
    return pd.DataFrame([told], columns=_HELD_COLUMNS)


def grow(context: np.ndarray, before: np.ndarray, word: np.ndarray, counts: np.ndarray, chance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's probability after its context has grown by the rows of ``before``, and whether it can grow further.

    ``context`` is the hash of the first context to test.  A context is known
    by the first of its runs.  One that grows without parting from any run
    is tested again only if it has just become a state, as nothing else changes its gain.

    A longer context gains only from words that follow at least twice, and from
    each at most what its probability lacks of one.  Where that is below
    ``DIVERGENCE`` for all of them, no longer context can be a state.
    """
    chance, own = chance.copy(), np.arange(len(context))
    one, which = _distinct(context)
    of, untried = one[which], np.ones(len(context), bool)
    for i in range(len(before) + 1):
        keys = of.astype(np.uint64)
        if i:
            further = before[i - 1][own]
            untried[of[further != before[i - 1][of]]] = True
            own, of, further = own[further > 0], of[further > 0], further[further > 0]
            keys = of.astype(np.uint64) << np.uint64(32) | further
        again = untried[of]
        if not again.any():
            continue
        rest, tried = (own[~again], of[~again]), own[again]
        one, which = _distinct(keys[again])
        frequent = np.bincount(which, counts[tried], len(one)) >= STATE_COUNT
        first, tried, which = tried[one[frequent]], tried[frequent[which]], (np.cumsum(frequent) - 1)[which[frequent[which]]]
        can_gain, untried[first] = _test(which, word[tried], counts[tried], chance, tried, len(first))
        left = can_gain[which]
        own, of = np.append(rest[0], tried[left]), np.append(rest[1], first[which[left]])
    left = np.zeros(len(chance), bool)
    left[own] = True
    return chance, left


def _test(of: np.ndarray, word: np.ndarray, counts: np.ndarray, chance: np.ndarray, own: np.ndarray, contexts: int) -> tuple[np.ndarray, np.ndarray]:
    """For every context whether a longer one can gain, and whether it is a state itself; states change ``chance`` at ``own``."""
    one, gram = _distinct(_extend(of.astype(np.uint64), word))
    total = np.bincount(of, counts, contexts)
    n, of_gram, before_it = np.bincount(gram, counts, len(one)), of[one], chance[own[one]]
    learnt = n > 0
    ratio = (n[learnt] - 1) / (total[of_gram[learnt]] - 1) / before_it[learnt]
    gains = np.stack([np.bincount(of_gram[learnt], n[learnt] * np.log((1 - b) * ratio + b), contexts) for b in BACKOFF])
    back, state = BACKOFF[gains.argmax(axis=0)][of_gram], gains.max(axis=0) >= DIVERGENCE * total
    now = np.where(state[of_gram], (1 - back) * n / total[of_gram] + back * before_it, before_it)
    chance[own] = now[gram]
    return np.bincount(of_gram, (n > 1) & (now < np.exp(-DIVERGENCE)), contexts) > 0, state


def _grow_runs(frame: pd.DataFrame, step: int) -> pd.DataFrame:
    """The runs of one bucket, which holds all runs that end alike, for every chunk that asked."""
    context = np.concatenate([unpack_hashes(c) for c in frame["contexts"]])
    word, counts, chance = (
        np.concatenate([unpack(v, kind) for v in frame[c]])
        for c, kind in (("words", np.uint64), ("counts", np.uint32), ("chances", np.float64))
    )
    before = np.concatenate([unpack(b, np.uint32).reshape(step - 1, -1) for b in frame["before"]], axis=1)
    chance, left = grow(context, before, word, counts, chance)
    cuts = np.cumsum([len(unpack(n, np.uint32)) for n in frame["counts"]])[:-1]
    told = {"chances": [pack(c) for c in np.split(chance, cuts)], "open": [pack(o) for o in np.split(left, cuts)]}
    return frame[["chunk", "bucket"]].assign(**told)


def _scores(row, root: Root) -> pd.DataFrame:
    return pd.DataFrame(
        {
            "doc_id": pd.array(list(row.docs), dtype="Int64"),
            "held_out": ~np.asarray(row.training, bool),
            "n_tokens": np.asarray(row.lengths),
            "n_known": unpack(row.known, np.int64),
            "train_tokens": root.tokens,
            "base_score": unpack(row.base, np.float64),
            "score": unpack(row.score, np.float64),
        }
    )


def score(docs: DataFrame, held_out: str = "held_out") -> DataFrame:
    """One row per document with its log10 probability under a tree learnt from the others.

    ``held_out`` names a boolean column; rows where it is true are scored but
    not learnt from (NULL counts as false).  Returns ``doc_id``, ``held_out``,
    ``n_tokens`` (words and one end), ``n_known`` (tokens that occur in
    training), ``train_tokens``, ``base_score`` (word frequencies alone) and
    ``score``.  A NULL or empty text is its end token alone.  Repeated rows
    are scored and learnt from as often as they occur.  Without any training
    text all tokens are unknown and have probability one.
    """
    with shuffles_removed(docs.sparkSession):
        return _score(docs, held_out)


def _score(docs: DataFrame, held_out: str) -> DataFrame:
    training = ~F.coalesce(F.col(held_out), F.lit(False))
    cut = docs.select("doc_id", "text", training.alias("training")).mapInArrow(_chunks, _CHUNK)
    chunks = cut.repartition(shuffle_partitions(docs.sparkSession), "chunk")
    chunks = chunks.persist(StorageLevel.DISK_ONLY)  # stays where the replies go
    buckets = chunks.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0] // TOKENS_PER_SUM + 1

    def informed(replies: list[DataFrame]) -> DataFrame:
        told = replies[0]
        for more in replies[1:]:
            told = told.unionByName(more)
        told = told.groupBy("chunk").agg(F.collect_list(F.struct("states", "level", "bucket", "totals")).alias("replies"))
        return chunks.join(told.hint("merge"), "chunk")

    def answered(asking: DataFrame, root: Root | None, level: int) -> DataFrame:
        def answer(requests: pd.DataFrame) -> pd.DataFrame:
            return _answer(requests, level)

        asked = asking.mapInPandas(partial(_each, work=partial(_ask, root=root, buckets=buckets, level=level)), _REQUEST)
        return stage(asked.groupBy("states", "bucket").applyInPandas(answer, _REPLY))

    replies = [answered(chunks, None, 0)]
    words, learnt = replies[0].agg(F.sum("distinct"), F.sum("tokens")).first()
    root = Root(int(learnt or 0), int(words or 0))
    for level in range(1, SHORT + 2):  # the states of a level are known once its n-grams are counted
        replies.append(answered(informed(replies), root, level))
    held = stage(informed(replies).mapInPandas(partial(_each, work=partial(_hold, root=root, buckets=buckets)), _HELD))
    length, step = SHORT, FIRST_RUN
    while left := held.agg(F.sum("open")).first()[0]:
        held = _longer(chunks, held, length, step, buckets)
        length += step
        step = min(4 * length, buckets * RUN_WORDS // left + 1)
    scored = stage(
        chunks.join(held.hint("merge"), "chunk").mapInPandas(
            partial(_each, work=partial(_scores, root=root)),
            "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double",
        )
    )
    chunks.unpersist()
    return scored


def _longer(chunks: DataFrame, held: DataFrame, length: int, step: int, buckets: int) -> DataFrame:
    """The chunks' sums and open tokens after contexts have grown by ``step`` words."""

    def grow_runs(frame: pd.DataFrame) -> pd.DataFrame:
        return _grow_runs(frame, step)

    sizes = {"length": length, "step": step, "buckets": buckets}
    both = chunks.join(held.hint("merge"), "chunk")
    grown = stage(both.mapInPandas(partial(_each, work=partial(_ask_runs, **sizes)), _RUNS).groupBy("bucket").applyInPandas(grow_runs, _GROWN))
    told = grown.groupBy("chunk").agg(F.collect_list(F.struct("bucket", "chances", "open")).alias("replies"))
    return stage(both.join(told.hint("merge"), "chunk", "left").mapInPandas(partial(_each, work=partial(_take_runs, **sizes)), _HELD))
