"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's fingerprint is 64 bits: each bit is the majority vote of that bit
over the hashes of its word shingles.  Documents link when their fingerprints
differ in at most ``max_distance`` bits.

Candidates come from a covering family of bit masks (Pagh, "CoveringLSH"):
every bit position gets a non-zero vector of ``max_distance + 1`` bits, and
table ``a`` keeps the positions whose vector has an odd product with ``a``.
Any ``max_distance`` positions leave some non-zero ``a`` orthogonal to all of
their vectors, so whatever bits a pair within the distance differs in, one
table masks them all and the pair meets there: no link is missed.

Links are then checked without listing pairs.  Two fingerprints differ in at
most 2t bits exactly when some value lies within t bits of both, so every
candidate names the values within t bits of it and those that name the same
value are linked.  A value has at most as many neighbours as there are flips,
so no group grows with the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.graph import connected_components

BITS = 64


def fingerprint(text: bytes, shingle_words: int, seed: int = 42) -> int:
    """Signed 64-bit SimHash of UTF-8 ``text`` (A-Z lower-cased, words split
    on ASCII white space, repeated shingles counted).  A text of fewer words
    than a shingle is one shingle; a text without words gives 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        hashes = [digest(joined, seed)]
    else:
        ends = list(accumulate(map(len, words), lambda end, n: end + 1 + n))
        starts = [0, *(end + 1 for end in ends)]
        hashes = [digest(joined[a:b], seed) for a, b in zip(starts, ends[shingle_words - 1:])]
    bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
    votes = bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """``id_col`` and ``fp`` (signed long) per row of ``docs``; a NULL text
    counts as empty, a NULL id is kept."""
    rows = docs.select(F.col(id_col), F.col(text_col).cast("binary").alias("body"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fps = [fingerprint(t.as_py() or b"", shingle_words) for t in b.column(1)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(fps, pa.int64())], [id_col, "fp"])

    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {kind}, fp bigint")


def covering_masks(max_distance: int) -> list[int]:
    """The signed 64-bit masks of the covering family, one per table."""
    size = 1 << (max_distance + 1)
    masks = []
    for a in range(1, size):
        mask = sum(1 << i for i in range(BITS) if ((i % (size - 1) + 1) & a).bit_count() % 2)
        masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    return masks


def _flips(t: int) -> list[int]:
    """Signed masks that flip up to ``t`` bits."""
    out = [sum(1 << i for i in bits) for n in range(t + 1) for bits in combinations(range(BITS), n)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in out]


def links(fps: DataFrame, max_distance: int) -> DataFrame:
    """Edges (``src``, ``dst``) between distinct values of ``fp`` that join
    exactly those connected through steps of at most ``max_distance`` bits.
    ``max_distance`` must be even."""
    if max_distance < 0 or max_distance % 2:
        raise ValueError("max_distance must be an even number of bits")
    tables = F.array(*[F.struct(F.lit(i).alias("t"), F.col("fp").bitwiseAND(F.lit(m)).alias("key"))
                       for i, m in enumerate(covering_masks(max_distance))])
    entries = fps.select("fp", F.inline(tables).alias("t", "key"))
    shared = entries.groupBy("t", "key").agg(F.min("fp").alias("lo"), F.max("fp").alias("hi")).filter("lo < hi")
    candidates = entries.join(shared, ["t", "key"], "left_semi").select("fp").distinct()
    flips = F.array(*[F.lit(m).cast("long") for m in _flips(max_distance // 2)])
    centres = candidates.select("fp", F.explode(flips).alias("flip")) \
        .select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("centre"))
    met = centres.groupBy("centre").agg(F.collect_set("fp").alias("near")).filter(F.size("near") > 1)
    return met.select(F.array_min("near").alias("dst"), F.explode("near").alias("src")) \
        .filter("src <> dst").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``fp`` and ``component_id``,
    the smallest id reachable over links (its own if it has none)."""
    marked = fingerprints(docs, id_col, text_col, shingle_words).checkpoint(eager=True)
    distinct = marked.groupBy("fp").agg(F.min(id_col).alias("first_id"))
    joined = connected_components(links(distinct, max_distance))
    groups = distinct.join(joined, distinct.fp == joined.node, "left") \
        .select("fp", "first_id", F.coalesce("component", "fp").alias("component"))
    smallest = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return marked.join(groups.join(smallest, "component").select("fp", "component_id"), "fp") \
        .select(id_col, "fp", "component_id")
