"""Join helpers that broadcast only what a bounded check proves small."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A side up to this many rows may be broadcast.
BROADCAST_ROWS = 1_000_000


def at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows."""
    return df.count() <= max_rows


def join_small(big: DataFrame, small: DataFrame, on: str | Sequence[str] | Column, how: str = "inner",
               max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join, broadcasting ``small`` only when it is proven to be within the bound.

    Beyond the bound the join is left to the planner (a shuffle join, whose
    skewed partitions AQE splits).
    """
    side = F.broadcast(small) if at_most(small, max_rows) else small
    return big.join(side, on, how)


def spread(df: DataFrame) -> DataFrame:
    """Give a frame at least as many partitions as the cluster has cores.

    Small inputs arrive as one or two file splits; a costly per-row step
    (an exact geometry test) would then run on a single core.  Large inputs
    already have many splits and pass unchanged, without a shuffle.  Counting
    partitions plans the frame, so pass a scan or a checkpointed frame, not
    one whose shuffles would run just to be counted.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df
