"""Document fingerprints that keep a fixed fraction of all shingles.

A text's fingerprint holds the hashes of its five-word shingles that lie
below a fixed fraction of the hash range.  Longer texts get longer
fingerprints, so the share of a short text that a long one contains can be
estimated, which fixed-size sketches can't do.  The fingerprint of a
collection is the union of its texts' fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
#: One hash in so many is kept.  A text with n shingles has no low hash with a chance of
#: (1 - 1 / ONE_IN) ** n, and then longer texts that hold it don't show it.
ONE_IN = 2


def sketch(text: Column, shingle_words: int = SHINGLE_WORDS, one_in: int = ONE_IN) -> Column:
    """Sorted distinct hashes of the kept shingles of a text.

    Words are parted by white space and lower-cased.  A text of fewer words
    is one shingle.  A text none of whose hashes is low enough keeps its
    lowest one, so that short texts stay distinct.  A NULL, empty or wordless
    text has an empty fingerprint.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[ \t-\r]+"), lambda w: w != "")
    last = lambda ws: F.greatest(F.size(ws) - (shingle_words - 1), F.lit(1))
    hashes = F.transform(
        F.array(words),
        lambda ws: F.when(
            F.size(ws) > 0,
            F.transform(
                F.sequence(F.lit(0), last(ws) - 1),
                lambda i: F.shiftrightunsigned(F.xxhash64(*[F.get(ws, i + n) for n in range(shingle_words)]), 1),
            ),
        ).otherwise(F.array().cast("array<bigint>")),
    )
    limit = (1 << 63) // one_in

    def keep(hs: Column) -> Column:
        low = F.filter(hs, lambda h: h < limit)
        return F.when((F.size(low) == 0) & (F.size(hs) > 0), F.array(F.array_min(hs))).otherwise(F.array_sort(F.array_distinct(low)))

    return F.transform(hashes, keep)[0]


def as_text(fingerprint: Column) -> Column:
    """All hashes in hexadecimal, one after the other."""
    return F.array_join(F.transform(fingerprint, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def containment(one: Column, other: Column) -> Column:
    """Estimated share of the smaller text's shingles that the larger one holds.

    From 0 to 1; two empty fingerprints are equal and give 1, one empty one gives 0.
    """
    smaller = F.least(F.size(one), F.size(other))
    return F.when(one == other, F.lit(1.0)).when(smaller == 0, F.lit(0.0)).otherwise(
        F.size(F.array_intersect(one, other)) / smaller
    )
