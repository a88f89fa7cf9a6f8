"""Distributed positions, exact medians and top-k without a single-task window.

``global_positions`` numbers rows 1..n in a total order: the rows are range
partitioned and sorted on the order (a skewed value is spread because the
order always ends in a unique tie-breaker), each partition is counted, the
small per-partition table gets cumulative offsets, and every row adds its
partition's offset to its place in the partition.  The sorted rows are
checkpointed first so both passes see the same partitioning.

``exact_median`` uses those positions: within a group of n values the median
is the mean of the values at positions ⌊(n+1)/2⌋ and ⌈(n+1)/2⌉, so only two
rows per group are picked; no group is gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def global_positions(df: DataFrame, order: Sequence[str | Column], name: str = "pos",
                     partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order``.  The order
    should be total (end with a unique column) for positions to be
    deterministic."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(n, *_cols(order)).sortWithinPartitions(*_cols(order))
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id()))
    ordered = ordered.checkpoint(eager=True)
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_base"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0))) \
        .select("_pid", "_off", "_base")
    # One row per range partition: its size is bounded by ``n`` by construction.
    offsets = F.broadcast(offsets)
    return (ordered.join(offsets, "_pid")
            .withColumn(name, F.col("_off") + F.col("_mid") - F.col("_base") + 1)
            .drop("_pid", "_mid", "_off", "_base"))


def exact_median(df: DataFrame, groups: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values
    when the count is even); NULL values are ignored."""
    keys = list(groups) or ["_all"]
    v = df.filter(F.col(value).isNotNull())
    if not groups:
        v = v.withColumn("_all", F.lit(0))
    # Unique tie-breaker so the order is total; ties between equal values
    # do not change the median.
    v = v.select(*keys, value).withColumn("_u", F.monotonically_increasing_id())
    ranked = global_positions(v, [*keys, value, "_u"], "_pos")
    stats = ranked.groupBy(*[F.col(g).alias(f"_s{i}") for i, g in enumerate(keys)]).agg(
        F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("_n"))
    cond = None
    for i, g in enumerate(keys):
        c = F.col(g).eqNullSafe(F.col(f"_s{i}"))
        cond = c if cond is None else cond & c
    j = ranked.join(stats, cond)
    local = F.col("_pos") - F.col("_start") + 1
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.ceil((F.col("_n") + 1) / 2)
    mids = j.filter((local == lo) | (local == hi)).select(*keys, value)
    out = mids.groupBy(*keys).agg(F.avg(F.col(value).cast("double")).alias(name))
    return out if groups else out.drop("_all")
