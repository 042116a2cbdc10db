"""Benchmark passages in documents, found by Wu-Manber search over words.

The windows of all benchmark items are searched for at once.  A shift table
says for every block of two words how far the search may jump when it meets
that block at the end of its window; a block that no benchmark text holds
lets it jump almost a whole window, so most words of a clean document are
never looked at.  Where the shift is zero, the hash of the last block selects
the windows that end with it, and these are compared word for word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 13
#: A document is contaminated when at least one word in so many is hit.
ONE_IN = 20
#: Benchmark words that one pass over the documents searches for; more take further passes.
WORDS_PER_PASS = 2_000_000

FOUND = "struct<n_words:bigint,hits:array<struct<start:bigint,end:bigint>>,items:array<string>>"

#: ASCII letters and digits and all bytes of other characters make words; A-Z count as a-z.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


def windows_of(words: list[bytes], length: int) -> list[tuple[bytes, ...]]:
    """All windows of ``length`` words; a shorter text is one window, an empty one has none."""
    if not words:
        return []
    return [tuple(words[i : i + length]) for i in range(max(1, len(words) - length + 1))]


class WindowSearch:
    """Wu-Manber tables for windows that all have the same number of words."""

    def __init__(self, windows: dict[tuple[bytes, ...], list[str]]):
        self.length = len(next(iter(windows)))
        self.block = min(2, self.length)
        self.jump = self.length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.bucket: dict[tuple[bytes, ...], list[tuple[tuple[bytes, ...], list[str]]]] = defaultdict(list)
        for window, items in windows.items():
            for end in range(self.block, self.length + 1):
                block = window[end - self.block : end]
                self.shift[block] = min(self.shift.get(block, self.jump), self.length - end)
            self.bucket[window[-self.block :]].append((window, items))

    def find(self, words: list[bytes]) -> Iterator[tuple[int, list[str]]]:
        """Start and items of every occurrence."""
        end, last, block, shift = self.length, len(words), self.block, self.shift
        while end <= last:
            tail = tuple(words[end - block : end])
            step = shift.get(tail, self.jump)
            if step:
                end += step
                continue
            start = end - self.length
            for window, items in self.bucket[tail]:
                if window[0] == words[start] and window == tuple(words[start:end]):
                    yield start, items
            end += 1


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _searches(items: list[tuple[str, list[bytes]]], window: int) -> list[WindowSearch]:
    by_length: dict[int, dict[tuple[bytes, ...], list[str]]] = defaultdict(lambda: defaultdict(list))
    for item, words in items:
        for w in set(windows_of(words, window)):
            by_length[len(w)][w].append(item)
    return [WindowSearch(windows) for windows in by_length.values()]


def _passes(benchmark: DataFrame, limit: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """Benchmark items in lots of about ``limit`` words, read one partition at a time."""
    lot: list[tuple[str, list[bytes]]] = []
    size = 0
    rows = benchmark.select(F.col("item_id").cast("string"), "text").where("item_id is not null and text is not null")
    for item, text in rows.toLocalIterator():
        words = words_of(text)
        lot.append((item, words))
        size += len(words)
        if size >= limit:
            yield lot
            lot, size = [], 0
    yield lot


def find_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    column: str = "found",
    window: int = WINDOW,
    words_per_pass: int = WORDS_PER_PASS,
) -> DataFrame:
    """``docs`` with what each ``text`` shares with the benchmark, as a struct in ``column``.

    ``n_words`` counts the words, ``hits`` are the word ranges that benchmark
    windows cover (end exclusive, in order, apart), ``items`` the sorted ids
    of the items found.  A NULL or empty text has no words and no hits.
    Benchmark items without id or text are left out; repeated ones count
    once.  All other columns and repeated rows pass through unchanged.
    """
    context = docs.sparkSession.sparkContext
    out = docs
    for n, lot in enumerate(_passes(benchmark, words_per_pass)):
        shared = context.broadcast(lot)
        out = out.withColumn(column, _finder(shared, window)("text", F.col(column) if n else F.lit(None).cast(FOUND)))
    return out


def _finder(shared, window: int):
    built: list[list[WindowSearch]] = []

    def find(texts: pd.Series, earlier: pd.DataFrame) -> pd.DataFrame:
        if not built:
            built.append(_searches(shared.value, window))
        rows = []
        for text, hits, items in zip(texts, earlier["hits"], earlier["items"]):
            words = words_of(text)
            spans = [(h["start"], h["end"]) for h in hits] if hits is not None else []
            found = set(items) if items is not None else set()
            for search in built[0]:
                for start, names in search.find(words):
                    spans.append((start, start + search.length))
                    found.update(names)
            rows.append((len(words), [{"start": a, "end": b} for a, b in _merge(spans)], sorted(found)))
        return pd.DataFrame(rows, columns=["n_words", "hits", "items"])

    find.__annotations__ = {"texts": pd.Series, "earlier": pd.DataFrame, "return": pd.DataFrame}
    return F.pandas_udf(find, FOUND)


def n_hit(column: str = "found"):
    """Words of a document that lie inside benchmark windows."""
    return F.aggregate(f"{column}.hits", F.lit(0).cast("bigint"), lambda n, h: n + h["end"] - h["start"])


def is_contaminated(column: str = "found", one_in: int = ONE_IN):
    """Whether at least one word in ``one_in`` is hit, and any at all."""
    return (n_hit(column) > 0) & (n_hit(column) * one_in >= F.col(f"{column}.n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold much benchmark text, all other rows as they were."""
    column = "_benchmark_text"
    return find_benchmark_text(docs, benchmark, column).where(~is_contaminated(column)).drop(column)
