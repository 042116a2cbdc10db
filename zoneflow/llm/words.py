"""Words of many texts at once, as numbers: the shared first step of the text models."""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text whose words a task holds in memory together.
SLICE_BYTES = 2 << 20


class Words(NamedTuple):
    """All words of a batch of texts in order: A-Z lower-cased, parted by ASCII white space."""

    text: np.ndarray  #: for every word, the place of its text in the batch
    code: np.ndarray  #: for every word, its place in ``distinct``
    distinct: list[str]


def words_of(texts: pa.Array) -> Words:
    """NULL and empty texts have no words."""
    # Lower-cased before the cast: Arrow garbles the lower-cased slice of a large array.
    lower = pc.ascii_lower(pc.fill_null(texts, ""))
    lists = pc.ascii_split_whitespace(lower.cast(pa.large_string()))
    found = lists.flatten().dictionary_encode()
    code = found.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(lists.offsets.to_numpy()))
    distinct = found.dictionary.to_numpy(zero_copy_only=False).tolist()  # ten times as fast as to_pylist
    if "" in distinct:  # white space at either end of a text
        filled = code != distinct.index("")
        text, code = text[filled], code[filled]
    return Words(text, code, distinct)


def hash_words(distinct: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For every word the hash of its core and of the punctuation behind it (0 where there is none)."""
    core = [w.rstrip(string.punctuation) for w in distinct]
    tail = [w[len(c) :] for w, c in zip(distinct, core)]
    numbers = lambda parts: np.array([crc32(p.encode("utf-8", "replace")) for p in parts], dtype=np.uint64)
    return numbers(core), numbers(tail)


def in_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """The texts in runs of about ``size`` bytes, or one longer text, each with the place where it starts.

    Words take many times the memory of their text, so a large batch has to be
    worked through in parts.  No texts give one empty run.  At the end unused
    memory goes back to the system, as Spark's workers outlive a batch.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts) or start == 0:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield start, texts.slice(start, stop - start)
        start = stop
    pa.default_memory_pool().release_unused()
