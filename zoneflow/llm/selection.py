"""Order statistics of a whole table without sorting it or gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 4096


def kth_largest(values: DataFrame, column: str, k: int) -> float | None:
    """The exact ``k``-th largest value, or None when there are fewer than ``k`` or ``k`` is below one.

    Counts the values in equal bins and looks again inside the bin that holds
    the ``k``-th, until that bin has one distinct value.  NULLs don't count.
    """
    value = F.col(column).cast("double")
    low, high, n = values.agg(F.min(value), F.max(value), F.count(value)).first()
    if not 1 <= k <= n:
        return None
    while low < high:
        width = (high - low) / BINS
        inside = values.where(value.between(low, high))
        bin_ = F.least(F.floor((value - low) / width), F.lit(BINS - 1)) if width else F.lit(0)
        counts = inside.groupBy(bin_.alias("bin")).agg(
            F.count(F.lit(1)).alias("n"), F.min(value).alias("low"), F.max(value).alias("high")
        )
        for _, n, low, high in sorted(counts.collect(), reverse=True):
            if k <= n:
                break
            k -= n
    return low
