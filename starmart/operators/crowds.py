"""Compare texts that share a key, such as a MinHash band, however many share it.

Keys that few texts share are compared pair by pair.  A crowd is compared in
blocks of bounded size: every two blocks meet in a task of their own, so each
pair of texts meets somewhere and no task holds the whole crowd.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKETCH = 128  # MinHash values that rule out most pairs of a crowd
FEW = 6  # texts that share a key and are compared pair by pair
MIX = np.random.default_rng(1).integers(1, 2**32, SKETCH, np.uint64).astype(np.uint32) | np.uint32(1)


def shingle_hashes(texts: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes of the character shingles (``size`` characters) of all texts,
    and where each text's begin.  A text shorter than a shingle has one, padded."""
    codes = np.frombuffer("".join(x.ljust(size, "\0") for x in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.array([max(len(x), size) for x in texts])
    base = np.full(1, 0x9E3779B1, np.uint32)
    one = codes * np.uint32(0x85EBCA6B)
    h, factor, span = one, base, 1
    while span * 2 <= size:
        h, factor, span = h[:-span] * factor + h[span:], factor * factor, span * 2
    for k in range(span, size):
        h = h[:len(one) - k] * base + one[k:]
    h = (h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    h ^= h >> np.uint32(13)
    ends = np.cumsum(lengths)
    keep = np.ones(len(codes), bool)
    for k in range(1, size):
        keep[ends - k] = False
    return h[keep[:len(h)]], np.append(0, np.cumsum(lengths - size + 1))


def tasks(df: DataFrame) -> int:
    """Partitions for work that is large next to its bytes."""
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def alike(texts: list[str], threshold: float, size: int, every: bool = False) -> list[tuple[int, int]]:
    """Pairs of places in ``texts`` whose shingles have a Jaccard similarity of
    at least ``threshold``: ``every`` such pair, or only as many as connect all
    texts that are alike, directly or through others (fewer than texts).

    Texts are compared on a sketch of MinHash values first, and on their shingles
    if the sketches agree nearly as often (within three standard deviations) as
    those of texts alike."""
    h, starts = shingle_hashes(texts, size)
    held = [set(h[a:b].tolist()) for a, b in zip(starts, starts[1:])]
    sketch = np.stack([np.minimum.reduceat(h * factor, starts[:-1]).astype(np.uint8) for factor in MIX], 1)
    least = SKETCH * threshold - 3 * (SKETCH * threshold * (1 - threshold)) ** 0.5
    group, found = np.arange(len(texts)), []
    for i in range(len(texts) - 1):
        others = i + 1 + np.flatnonzero(every | (group[i + 1:] != group[i]))
        for k in others[(sketch[others] == sketch[i]).sum(1) >= least]:
            if every or group[k] != group[i]:
                both = len(held[i] & held[k])
                if both >= threshold * (len(held[i]) + len(held[k]) - both):
                    found.append((i, k))
                    if not every:
                        group[group == group[k]] = group[i]
    return found


def _crowd_pairs(entries: DataFrame, bodies: DataFrame, threshold: float, size: int, block: int, every: bool) -> DataFrame:
    def run(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        found = np.array(alike(table.column("body").to_pylist(), threshold, size, every), np.int64).reshape(-1, 2)
        return pa.table({"id": ids[found[:, 0]], "lead": ids[found[:, 1]]})

    texts = entries.join(bodies, "id")
    blocks = texts.groupBy("key").agg(F.ceil(F.sum(F.char_length("body") + 500) / block).alias("blocks"))
    own, other = F.pmod(F.xxhash64("id"), "blocks"), F.col("other")
    met = texts.join(blocks, "key").withColumn("own", own) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).filter("own <> other or blocks = 1")
    # Few bytes, much work: a stated number of partitions keeps Spark from joining them into one task.
    return met.select("id", "body", "key", F.least("own", other).alias("a"), F.greatest("own", other).alias("b")) \
        .repartition(tasks(entries), "key", "a", "b").groupBy("key", "a", "b").applyInArrow(run, "id bigint, lead bigint")


def candidates(entries: DataFrame, bodies: DataFrame, threshold: float, size: int, block: int = 1_000_000, every: bool = False) -> DataFrame:
    """Distinct pairs ``id``, ``lead`` (the smaller) of texts that share a
    ``key`` in ``entries`` (``id``, ``key``); ``bodies`` has each ``id`` once,
    with its text, ``body``.  Pairs from crowds, cut into blocks of ``block``
    characters, are alike (see ``alike``); those from other keys are not
    compared yet."""
    sized = entries.join(entries.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1"), "key").checkpoint(eager=True)
    few = sized.filter(F.col("n") <= FEW)
    pairs = few.join(few.select(F.col("id").alias("lead"), "key"), "key").filter("id > lead").select("id", "lead")
    crowds = _crowd_pairs(sized.filter(F.col("n") > FEW).select("id", "key"), bodies, threshold, size, block, every)
    return pairs.unionByName(crowds.select(F.greatest("id", "lead").alias("id"), F.least("id", "lead").alias("lead"))).distinct()
