"""Spelling variants: words that are one letter away from a far more frequent word.

The words one letter away from a word are easy to generate, and hardly any of
them exist.  The vocabulary therefore travels as Bloom filters, one for each
word length, whose size is bounded: every word's edits are probed against them
where the word lies, and only the positive ones are joined with the vocabulary,
which removes those that the filters let through by chance.

An inserted letter is a deleted one seen from the other word, and a replaced
one works both ways, so deletions and replacements by a later letter find every
pair once.  The hash of an edit follows from the hashes of what lies before and
behind it, without the edited word being built.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.session import stage

#: Runs of these letters are words.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
LEAST_LETTERS = 7
LEAST_COUNT = 2
#: A word is taken for a variant of a near one that occurs so many times as often.
DOMINANCE = 10
#: Different words that a task counts before it hands the counts on.
COUNTED_AT_ONCE = 500_000
#: Words behind the filters of one pass, which bounds what is broadcast to some 25 MB.
WORDS_PER_PASS = 1 << 24
#: Bits of a filter for each of its words, set four at a time within one block of 64.
BITS_PER_WORD = 12
#: Blocks of a filter that one task fills.
BLOCKS_PER_TASK = 1 << 17
#: Edits that are hashed at once.
EDITS_AT_ONCE = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_EDIT = pa.schema([("edit", pa.string()), ("word", pa.string()), ("n", pa.int64())])


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _letters(words: list[str], length: int) -> np.ndarray:
    """One row of code points per word; all words have this length."""
    return np.array(words, f"<U{length}").view(np.uint32).reshape(-1, length)


def _hash_letters(letters: np.ndarray) -> np.ndarray:
    return _mix(letters.astype(np.uint64) + np.uint64(1))


def _powers(length: int) -> np.ndarray:
    """What a letter's hash is multiplied by, from the first letter to the last."""
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(length - 1, _BASE)]), dtype=np.uint64)[::-1]


def _hash_words(letters: np.ndarray) -> np.ndarray:
    return (_hash_letters(letters) * _powers(letters.shape[1])).sum(axis=1, dtype=np.uint64)


def _block_and_bits(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash's block of a filter, and its four bits in that block."""
    mixed = _mix(hashes)
    block = ((mixed >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
    bits = np.zeros(mixed.shape, np.uint64)
    for shift in (0, 6, 12, 18):
        bits |= np.uint64(1) << ((mixed >> np.uint64(shift)) & np.uint64(63))
    return block.astype(np.int64), bits


def count_words(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``(word, n)``: how often each word occurs in all texts, A-Z lower-cased; rarer and shorter words are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def told(counts: Counter) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        counts: Counter = Counter()
        for batch in batches:
            for text in pc.ascii_lower(pc.fill_null(batch.column(0), "")):
                counts.update(w for w in WORD.findall(text.as_py()) if len(w) >= least_letters)
                if len(counts) > COUNTED_AT_ONCE:
                    yield told(counts)
                    counts = Counter()
        yield told(counts)

    parts = docs.select("text").mapInArrow(count, "word string, n bigint")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _filters(words: DataFrame, lengths: dict[int, int]) -> dict[int, np.ndarray]:
    """A blocked Bloom filter for the words of each length; ``lengths`` tells how many there are."""
    blocks = {length: n * BITS_PER_WORD // 64 + 1 for length, n in lengths.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.utf8_length(batch.column(0)).to_numpy()
            for length in np.unique(sizes).tolist():
                some = batch.column(0).filter(pa.array(sizes == length)).to_pylist()
                block, bits = _block_and_bits(_hash_words(_letters(some, length)), blocks[length])
                yield pa.RecordBatch.from_pydict({"length": np.full(len(some), length), "block": block, "bits": bits.view(np.int64)})

    def fill(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        length, part = key
        start = part * BLOCKS_PER_TASK
        filled = np.zeros(min(BLOCKS_PER_TASK, blocks[length] - start), np.uint64)
        np.bitwise_or.at(filled, frame["block"].to_numpy() - start, frame["bits"].to_numpy().view(np.uint64))
        return pd.DataFrame({"length": [length], "part": [part], "filled": [filled.tobytes()]})

    part = F.floor(F.col("block") / BLOCKS_PER_TASK).cast("bigint").alias("part")
    placed = words.select("word").mapInArrow(place, "length bigint, block bigint, bits bigint")
    filled = placed.groupBy("length", part).applyInPandas(fill, "length bigint, part bigint, filled binary")
    filters = {length: np.zeros(n, np.uint64) for length, n in blocks.items()}
    for length, k, data in filled.collect():  # bounded by ``WORDS_PER_PASS``
        own = np.frombuffer(data, np.uint64)
        filters[length][k * BLOCKS_PER_TASK :][: len(own)] = own
    return filters


def _present(hashes: np.ndarray, filled: np.ndarray) -> np.ndarray:
    block, bits = _block_and_bits(hashes, len(filled))
    return (filled[block] & bits) == bits


def _shortened(letters: np.ndarray, filled: np.ndarray) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Words without one letter that the filter lets through: the row of each, and the edits."""
    rows, length = letters.shape
    hashed = _hash_letters(letters)
    ahead = hashed * _powers(length)
    behind = np.cumsum(ahead[:, ::-1], axis=1, dtype=np.uint64)[:, ::-1] - ahead
    before = np.zeros(rows, np.uint64)
    for at, power in enumerate(_powers(length)):
        edit = before * power + behind[:, at]
        # Of equal letters in a row, leaving out any gives the same word.
        found = np.flatnonzero(_present(edit, filled) & ((letters[:, at] != letters[:, at - 1]) if at else True))
        before = before * _BASE + hashed[:, at]
        if len(found):
            made = np.ascontiguousarray(np.delete(letters[found], at, axis=1))
            yield found, made.view(f"<U{length - 1}").ravel().tolist()


def _replaced(letters: np.ndarray, alphabet: np.ndarray, filled: np.ndarray) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Words with one letter replaced by a later one of the alphabet, as above."""
    length = letters.shape[1]
    whole, hashed, others = _hash_words(letters), _hash_letters(letters), _hash_letters(alphabet)
    for at, power in enumerate(_powers(length)):
        row, other = np.nonzero(alphabet[None, :] > letters[:, at, None])
        found = _present(whole[row] + (others[other] - hashed[row, at]) * power, filled)
        row, other = row[found], other[found]
        if len(row):
            made = letters[row]
            made[:, at] = alphabet[other]
            yield row, made.view(f"<U{length}").ravel().tolist()


def _likely_pairs(words: DataFrame, filters: dict[int, np.ndarray], alphabet: np.ndarray) -> DataFrame:
    """``(edit, word, n)``: edits of each word that the filters take for words."""

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.utf8_length(batch.column(0)).to_numpy()
            for length in np.unique(sizes).tolist():
                of_length = batch.filter(pa.array(sizes == length))
                step = EDITS_AT_ONCE // len(alphabet) + 1
                for start in range(0, of_length.num_rows, step):
                    some = of_length.slice(start, step)
                    letters = _letters(some.column(0).to_pylist(), length)
                    found = []
                    if length in filters:
                        found.append(_replaced(letters, alphabet, filters[length]))
                    if length - 1 in filters:
                        found.append(_shortened(letters, filters[length - 1]))
                    for row, edits in (x for kind in found for x in kind):
                        own = some.take(pa.array(row))
                        yield pa.RecordBatch.from_arrays([pa.array(edits, pa.string()), own.column(0), own.column(1)], schema=_EDIT)

    return words.select("word", "n").mapInArrow(probe, "edit string, word string, n bigint")


def near_words(words: DataFrame, per_pass: int = WORDS_PER_PASS) -> DataFrame:
    """``(word, n, other, other_n)``: every pair of words one letter apart, once.

    ``words(word, n)`` has each word once.  A letter is inserted, deleted or
    replaced by another.  A vocabulary of more than ``per_pass`` words is
    probed in several passes, each against the filters of one share of it.
    """
    letters = words.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct()
    alphabet = np.array(sorted(ord(x) for (x,) in letters.collect() if x), np.uint32)
    counts = words.groupBy(F.char_length("word")).count().collect()
    passes = sum(n for _, n in counts) // per_pass + 1
    pairs = None
    for k in range(passes):
        share = words if passes == 1 else words.where(F.pmod(F.xxhash64("word"), F.lit(passes)) == k)
        lengths = dict(map(tuple, (share.groupBy(F.char_length("word")).count().collect() if passes > 1 else counts)))
        likely = _likely_pairs(words, _filters(share, lengths), alphabet)
        known = share.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
        found = likely.join(known, likely["edit"] == known["other"]).select("word", "n", "other", "other_n")
        found = stage(found)  # the filters of a pass are let go before the next
        pairs = found if pairs is None else pairs.unionByName(found)
    return pairs


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for ``forms(word, form)``: the last word that following the forms leads to."""
    at = stage(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = at.select(F.col("word").alias("via"), F.col("root").alias("further"))
        moved = stage(at.join(onward, at["root"] == onward["via"], "left").select("word", F.coalesce("further", "root").alias("root"), "further"))
        at = moved.select("word", "root")
        if moved.where("further is not null").isEmpty():
            return at


def group_variants(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT,
                   dominance: int = DOMINANCE, per_pass: int = WORDS_PER_PASS) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)``: every word of the texts with its more usual form.

    A word's near words are one letter away.  Its ``form`` is the most
    frequent of them (of equals the first in code-point order) if that one
    occurs at least ``dominance`` times as often, else NULL.  ``root`` is where
    following the forms ends: the word itself if it has no form.  NULL and
    empty texts have no words, repeated rows count as often as they occur, and
    columns besides ``text`` are not read.
    """
    if dominance < 2:
        raise ValueError("forms lead to a root only if each is more frequent than the last")
    words = stage(count_words(docs, least_letters, least_count))
    pairs = near_words(words, per_pass)
    turned = pairs.select(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form"))).alias("best")
    near = pairs.unionByName(turned).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    joined = words.join(near, "word", "left").withColumn("most", -F.col("best.less"))
    usual = F.col("most") >= dominance * F.col("n")
    formed = stage(joined.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best.form")).alias("form"), F.when(usual, F.col("most")).alias("form_n"),
    ))
    roots = _roots(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
