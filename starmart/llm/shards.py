"""Shuffle a corpus into shards of fully random order, larger than memory.

Two passes.  The first scatters rows over buckets by seeded hashes; there are
as many buckets as it takes for each to fit in memory.  The second reads one
bucket at a time, shuffles it with Fisher-Yates and writes it.  A row's place
is then uniformly random, yet every hash and random choice follows from the
seed, so a task that runs again writes the same rows in the same order.

A row's shard depends on its key and the number of shards only: it is the shard
with the highest hash for that key.  One more shard takes over the rows whose
highest hash is its own and moves no others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.sizes import small

#: Text bytes aimed at per bucket; a task holds a bucket two or three times over.
BUCKET_BYTES = 32 << 20


def shard_of(key: str, shards: int, seed: int = 42) -> Column:
    """The shard (from 0) of a key among ``shards``.  NULL is a key as well."""
    ranked = [F.struct(F.xxhash64(F.lit(seed), F.lit(i), F.coalesce(F.col(key).cast("string"), F.lit(""))).alias("h"), F.lit(i).alias("shard"))
              for i in range(shards)]
    return F.array_max(F.array(*ranked))["shard"]


def write_shards(docs: DataFrame, path: str, shards: int, key: str = "doc_id", text_col: str = "text",
                 seed: int = 42, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write ``docs`` to the new folder ``path``, one subfolder per shard, and
    return what was written with ``shard`` and ``slot``, the row's place in its
    shard (from 0, without gaps).  Columns of ``docs`` named ``shard``,
    ``bucket``, ``position`` or ``slot`` are replaced.

    A shard's buckets part its rows by a hash of all their columns, so a key
    that many rows share fills no single bucket.  Repeated rows all stay."""
    docs = docs.drop("shard", "bucket", "position", "slot")
    size = docs.agg(F.coalesce(F.sum(F.octet_length(text_col)), F.lit(0)) + F.count("*")).first()[0]
    per_shard = max(1, -(-size // (shards * bucket_bytes)))
    spread = F.xxhash64(F.lit(seed + 1), *docs.columns)
    placed = docs.select("*", shard_of(key, shards, seed).alias("shard"), F.pmod(spread, F.lit(per_shard)).cast("int").alias("bucket"),
                         spread.alias("position"))

    def shuffle(group: pa.Table) -> pa.Table:
        rows = group.sort_by("position")  # arrival order varies between attempts
        first = rows.slice(0, 1).to_pylist()[0]
        rng = np.random.default_rng([seed, first["shard"], first["bucket"]])
        order = np.arange(rows.num_rows)
        rng.shuffle(order)  # Fisher-Yates
        return rows.take(pa.array(order)).set_column(rows.schema.get_field_index("position"), "position",
                                                     pa.array(np.arange(rows.num_rows)))

    shuffled = placed.groupBy("shard", "bucket").applyInArrow(shuffle, placed.schema)
    shuffled.sortWithinPartitions("shard", "bucket", "position").write.partitionBy("shard").parquet(path)

    written = docs.sparkSession.read.schema(placed.schema).parquet(path)
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = written.groupBy("shard", "bucket").agg(F.count("*").alias("n")) \
        .select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return written.join(small(sizes), ["shard", "bucket"]).select(  # one row per bucket
        *docs.columns, "shard", (F.col("offset") + F.col("position")).alias("slot"))
