"""Remove lines that nearly repeat a line elsewhere in the corpus.

Lines are compared as sets of character shingles.  A MinHash signature per
distinct line is cut into bands; lines that agree on a whole band are
candidates, and the bands are short enough that a pair at the threshold is
missed less than once in a hundred times.  Candidates are verified on the shingles
themselves, a union-find over the verified links forms components, and the
first line of each component stays.

Lines around one common passage crowd a band without being alike, and copies of
one line crowd it being all alike.  In a crowd, lines that are already connected
are not compared again, so it gives fewer links than it has lines.

A line is known by a hash of its text, and texts move for candidates alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.sizes import small
from starmart.operators.crowds import MIX, candidates, shingle_hashes, tasks
from starmart.operators.graph import connected_components

SHINGLE = 9  # characters
BANDS, ROWS = 9, 4
BLOCK = 1_000_000  # characters of a crowd that meet another block in one task


def _normal(text: Column) -> Column:
    """``text`` in lower case, with white space inside lines as single blanks."""
    # Few texts hold white space other than single blanks; only those need the pattern.
    odd = reduce(or_, [text.contains(c) for c in ("  ", "\t", "\r", "\v", "\f")])
    return F.lower(F.when(odd, F.regexp_replace(text, r"[ \t\x0B\f\r]{2,}|[\t\x0B\f\r]", " ")).otherwise(text))


def signatures(lines: list[str]) -> np.ndarray:
    """``BANDS`` 64-bit band hashes per line."""
    h, starts = shingle_hashes(lines, SHINGLE)
    bands = np.zeros((len(lines), BANDS), np.uint64)
    for k, factor in enumerate(MIX[:BANDS * ROWS]):
        low = np.minimum.reduceat(h * factor, starts[:-1]).astype(np.uint64)
        bands[:, k // ROWS] = (bands[:, k // ROWS] ^ low) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(k)
    return bands.view(np.int64)


def _occurrences(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every line that is not blank: its document, place, ``line`` and ``body``."""
    lines = docs.select(F.col(id_col).alias("doc"), F.posexplode(F.split(_normal(F.col(text_col)), "\n")).alias("place", "raw"))
    return lines.select("doc", "place", F.trim("raw").alias("body")).filter("body <> ''") \
        .select("doc", "place", F.xxhash64("body").alias("line"), "body")


def _signed(lines: DataFrame) -> DataFrame:
    """``lines`` with the ``keys`` of its bands instead of ``body``; none where a line
    repeats another of its batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = np.sort(np.unique(batch["line"].to_numpy(), return_index=True)[1])
            bodies = batch["body"].take(pa.array(first))
            bands = [signatures(bodies.slice(i, 1000).to_pylist()).ravel() for i in range(0, len(first), 1000)]
            ends = np.zeros(batch.num_rows + 1, np.int32)
            ends[first + 1] = BANDS
            keys = pa.ListArray.from_arrays(pa.array(np.cumsum(ends, dtype=np.int32)), pa.array(np.concatenate(bands or [np.zeros(0, np.int64)])))
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in others.names], keys], [*others.names, "keys"])

    others = lines.drop("body").schema
    return lines.mapInArrow(run, T.StructType(others.fields + [T.StructField("keys", T.ArrayType(T.LongType()))])).checkpoint(eager=True)


def _verify(pairs: DataFrame, bodies: DataFrame, threshold: float) -> DataFrame:
    """The ``pairs`` (``line``, ``lead``) whose character shingles have a Jaccard
    similarity of at least ``threshold``."""
    def shingles(x: str) -> set[str]:
        return {x[i:i + SHINGLE] for i in range(max(1, len(x) - SHINGLE + 1))}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            alike, last, held = [], None, set()
            for x, y in zip(b.column(2).to_pylist(), b.column(3).to_pylist()):
                if y != last:
                    last, held = y, shingles(y)
                own = shingles(x)
                both = len(own & held)
                alike.append(both >= threshold * (len(own) + len(held) - both))
            yield b.select(["line", "lead"]).filter(pa.array(alike, pa.bool_()))

    texts = pairs.join(bodies, "line").join(bodies.select(F.col("line").alias("lead"), F.col("body").alias("other")), "lead")
    return texts.select("line", "lead", "body", "other").repartition(tasks(pairs), "lead", "line").sortWithinPartitions("lead").mapInArrow(run, "line bigint, lead bigint").checkpoint(eager=True)


def similar_lines(lines: DataFrame, threshold: float = 0.8, signed: DataFrame | None = None) -> DataFrame:
    """Verified links ``src``, ``dst`` between the ``line`` numbers of ``lines``
    (``line``, a 64-bit hash of the text, and the text, ``body``; rows may
    repeat), enough to connect all lines that are alike.  ``signed`` is what
    ``_signed`` gives for them, if it is at hand."""
    banded = (_signed(lines.select("line", "body")) if signed is None else signed).select("line", F.explode("keys").alias("key"))
    # Most bands belong to one line; only those that several lines share go on.
    mark = F.shiftrightunsigned("line", 33).cast("int")
    shared = banded.groupBy("key").agg(F.min(mark).alias("lo"), F.max(mark).alias("hi")).filter("lo < hi").select("key")
    entries = banded.join(small(shared), "key").distinct().checkpoint(eager=True)
    ids = entries.select("line").distinct()
    bodies = lines.select("line", "body").join(small(ids), "line").groupBy("line").agg(F.first("body").alias("body")).checkpoint(eager=True)

    pairs = candidates(entries.withColumnRenamed("line", "id"), bodies.withColumnRenamed("line", "id"), threshold, SHINGLE, BLOCK)
    return _verify(pairs.toDF("line", "lead"), bodies, threshold).toDF("src", "dst")


def repeated_lines(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``places``, the lines (from 0) of each document that
    repeat, nearly or exactly, a line that comes first: the one with the
    smallest id, then place, of its component.  Lines are compared in lower
    case with runs of white space as one blank; blank lines never repeat."""
    lines = _occurrences(docs.filter(F.col(id_col).isNotNull()), id_col, text_col)
    signed = _signed(lines)
    joined = connected_components(similar_lines(lines, threshold, signed))
    placed = signed.select("doc", "place", "line").join(joined, F.col("line") == F.col("node"), "left") \
        .select("doc", "place", F.coalesce("component", "line").alias("component")).checkpoint(eager=True)
    first = placed.groupBy("component").agg(F.min(F.struct("doc", "place")).alias("first"), F.count("*").alias("n")).filter("n > 1")
    again = placed.join(first, "component").filter((F.col("doc") != F.col("first.doc")) | (F.col("place") != F.col("first.place")))
    return again.groupBy(F.col("doc").alias(id_col)).agg(F.collect_set("place").alias("places"))


def drop_repeated_lines(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the lines that ``repeated_lines`` finds, and
    ``lines_removed``, their number (it replaces a column of that name).

    Every row stays, also one that loses all its lines; NULL texts and rows
    with a NULL id are passed on as they are.  Rows that repeat an id are taken
    for the same document."""
    docs = docs.drop("lines_removed")
    free = "_" * (1 + max(map(len, docs.columns)))  # longer than any column's name, so it clashes with none
    repeats = repeated_lines(docs, threshold, id_col, text_col).toDF(free, f"{free}_")
    # The lines are split before the join and found by place after it, in time proportional to their number.
    parts, places = F.col(text_col), F.col(f"{free}_")
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), places), lambda i: F.get(parts, i))
    text = F.array_join(F.when(places.isNull(), parts).otherwise(kept), "\n")
    joined = docs.withColumn(text_col, F.split(text_col, "\n")).join(small(repeats), F.col(id_col) == F.col(free), "left")
    return joined.select(*[text.alias(c) if c == text_col else F.col(c) for c in docs.columns],
                         F.when(places.isNull(), 0).otherwise(F.size(places)).alias("lines_removed"))
