"""Tables that are sent to every executor only as far as they are small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a few numbers up to which a side is broadcast, some 30 MB.
BROADCAST_ROWS = 1_000_000


def small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` checkpointed and, if it has at most ``rows`` rows, marked for
    broadcast; a larger one is joined by shuffling."""
    df = df.checkpoint(eager=True)
    return F.broadcast(df) if df.count() <= rows else df


def most_frequent(df: DataFrame, rows: int, n_col: str = "n") -> DataFrame:
    """The rows of ``df`` with the highest positive counts ``n_col``, at most ``rows``
    of them.  Counts are taken in steps of an eighth, and a step that would exceed
    ``rows`` is left out whole, so only the size of each step reaches the driver."""
    step = F.floor(F.log2(n_col) * 6)
    sizes = df.filter(F.col(n_col) > 0).groupBy(step.alias("step")).count().collect()  # a few hundred steps at most
    lowest, taken = None, 0
    for size in sorted(sizes, reverse=True):
        taken += size["count"]
        if taken > rows:
            break
        lowest = size["step"]
    return df.filter((F.col(n_col) > 0) & (step >= lowest)) if lowest is not None else df.limit(0)
