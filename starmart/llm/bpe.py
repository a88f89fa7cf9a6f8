"""Byte-level BPE encoding and decoding with a public rank file.

A text is cut into pre-tokens by the vocabulary's split pattern; each
pre-token is merged on its own.  Pairs of symbols that could merge wait in
buckets, one per merge rank, each holding positions in a linked list of
symbols.  A two-level bitmap marks the buckets in use, so the next rank is a
find-first-set on two integers instead of a scan over all pairs, and a
pre-token of 100,000 bytes costs no more per byte than a short one.  Entries
made stale by a neighbour's merge stay in their bucket and are skipped.

One queue serves all new pre-tokens of a batch of texts: pre-tokens do not
touch each other, so a whole bucket merges at once with numpy.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Pre-tokens of the public byte-level rank files: English contractions, then
#: runs of letters, digits or other signs with one leading blank, then blanks.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                 r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Bytes that a worker's memory of chunks and pre-tokens may take; it is emptied when full.
REMEMBERED = 48 << 20
ENTRY = 200  # bytes of an entry besides its text and ids
#: Texts encoded together.
BATCH_ROWS = 500


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The rank file: one base64 token and its id per line.  Its size is fixed
    by the vocabulary, not by the data."""
    lines = spark.read.text(path).filter("value <> ''").collect()
    return {base64.b64decode(token): int(rank) for token, rank in (r.value.split() for r in lines)}


class RankQueue:
    """Buckets of positions by merge rank under a two-level bitmap."""

    def __init__(self) -> None:
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.leaves: dict[int, int] = {}
        self.summary = 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        cuts = [0, *(np.flatnonzero(np.diff(ranks)) + 1).tolist(), len(ranks)]
        for rank, a, b in zip(ranks[cuts[:-1]].tolist() if len(ranks) else (), cuts, cuts[1:]):
            if rank in self.buckets:
                self.buckets[rank].append(positions[a:b])
            else:
                self.buckets[rank] = [positions[a:b]]
                self.leaves[rank >> 8] = self.leaves.get(rank >> 8, 0) | 1 << (rank & 255)
                self.summary |= 1 << (rank >> 8)

    def pop(self) -> tuple[int, np.ndarray]:
        """The lowest rank in use and its positions in ascending order."""
        high = (self.summary & -self.summary).bit_length() - 1
        leaf = self.leaves[high]
        rank = high << 8 | (leaf & -leaf).bit_length() - 1
        self.leaves[high] = leaf & (leaf - 1)
        if not self.leaves[high]:
            self.summary &= self.summary - 1
        parts = self.buckets.pop(rank)
        return rank, parts[0] if len(parts) == 1 else np.unique(np.concatenate(parts))


class Merger:
    """Merges pre-tokens into token ids: always the lowest-ranked pair first,
    the leftmost of equals, until no pair has a rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.of_byte = np.array([ranks[bytes([i])] for i in range(256)], np.int64)
        pairs = sorted((ranks[t[:i]] << 32 | ranks[t[i:]], r) for t, r in ranks.items()
                       for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks)
        self.pairs, self.merged = np.array([*pairs, (1 << 62, -1)], np.int64).T.copy()

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, -1 where it has none."""
        keys = left << 32 | right
        at = np.searchsorted(self.pairs, keys)
        return np.where((self.pairs[at] == keys) & (left >= 0) & (right >= 0), self.merged[at], -1)

    def __call__(self, pieces: list[bytes], at_once: bool = True) -> list[bytes]:
        """The ids of each piece, as the bytes of an int32 array.

        Merging a whole bucket at once can only differ from merging it one by
        one if a merge makes a pair of a lower rank; pieces in which that
        happens are merged again one by one (``at_once`` false)."""
        ends = np.cumsum([len(p) + 1 for p in pieces])
        body = np.frombuffer(b"\0" + b"\0".join(pieces) + b"\0", np.uint8)
        symbol = self.of_byte[body]
        symbol[0] = symbol[ends] = -1  # between pieces, where nothing merges
        after, before = np.arange(1, len(body) + 1), np.arange(-1, len(body) - 1)
        rank_at = np.append(self.pair_ranks(symbol[:-1], symbol[1:]), -1)
        queue, again = RankQueue(), []
        found = np.flatnonzero(rank_at >= 0)
        queue.push(rank_at[found], found)
        while queue.summary:
            rank, at = queue.pop()
            at = at[rank_at[at] == rank]
            if not at_once and len(at) > 1:
                queue.push(np.full(len(at) - 1, rank), at[1:])
                at = at[:1]
            if len(at) > 1:  # of overlapping pairs, as in aaa, every second one merges
                overlaps = np.append(False, after[at[:-1]] == at[1:])
                if overlaps.any():
                    index = np.arange(len(at))
                    at = at[(index - np.maximum.accumulate(np.where(overlaps, 0, index))) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            follower = after[gone]
            after[at], before[follower] = follower, at
            symbol[at], symbol[gone], rank_at[gone] = rank, -1, -1
            touched = np.concatenate((before[at], at))
            fresh = self.pair_ranks(symbol[touched], symbol[after[touched]])
            rank_at[touched] = fresh
            if at_once and (early := touched[(fresh >= 0) & (fresh < rank)]).size:
                again += np.searchsorted(ends, early).tolist()
            queue.push(fresh[fresh >= 0], touched[fresh >= 0])
        alive = np.flatnonzero(symbol >= 0)
        ids, cuts = symbol[alive].astype(np.int32), np.searchsorted(alive, np.append(0, ends)).tolist()
        out = [ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
        for i in set(again):
            out[i] = self([pieces[i]], at_once=False)[0]
        return out


class Encoder:
    """Encodes batches of whole texts; remembers the ids of blank-separated
    chunks and of pre-tokens.

    A chunk with its leading blank splits into the same pre-tokens alone as in
    its text, unless white space stands on both sides of the blank; such texts
    are split as a whole."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.merge = ranks, Merger(ranks)
        self.split = regex.compile(pattern).findall
        self.crossing = re.compile(r"\s \s").search
        self.chunks: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        self.held = 0

    def _learn(self, chunks: Iterable[str]) -> None:
        # A chunk holds no blank, so a leading one can mark a text's beginning.
        split = {c: self.split(c[1:] if c[:1] == " " else " " + c) for c in chunks}
        new = list({p for pieces in split.values() for p in pieces if p not in self.pieces})
        coded = [p.encode() for p in new]
        whole = {p: np.int32(self.ranks[c]).tobytes() for p, c in zip(new, coded) if c in self.ranks}
        rest = [(p, c) for p, c in zip(new, coded) if p not in whole]
        fresh = whole | dict(zip((p for p, _ in rest), self.merge([c for _, c in rest]) if rest else ()))
        self.pieces |= fresh
        known = self.pieces.__getitem__
        learned = {c: b"".join(map(known, pieces)) for c, pieces in split.items()}
        self.chunks |= learned
        self.held += sum(len(text) + len(ids) + ENTRY for new in (fresh, learned) for text, ids in new.items())

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids (int32) of each text."""
        parts = [[" " + t] if self.crossing(t) else t.split(" ") for t in texts]
        for p in parts:
            if p[0][:1] != " ":
                p[0] = " " + p[0]
        wanted = set().union(*parts)
        if self.held > REMEMBERED:
            self.chunks.clear()
            self.pieces.clear()
            self.held = 0
        self._learn(wanted - self.chunks.keys())
        known = self.chunks.__getitem__
        return [np.frombuffer(b"".join(map(known, p)), np.int32) for p in parts]


_encoders: dict[int, Encoder] = {}  # of this worker process, by broadcast


def encode(docs: DataFrame, ranks_path: str, text_col: str = "text", ids_col: str = "ids",
           pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``docs`` with ``ids_col``, an array<int> of token ids of the whole
    ``text_col``; it replaces a column of that name.  NULL and empty texts have
    no ids.  No special tokens are recognised: their strings are plain text."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(read_ranks(spark, ranks_path))
    docs = docs.drop(ids_col)
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash((id(shared), pattern, len(shared.value)))
        encoder = _encoders.get(key)
        if encoder is None:
            _encoders.clear()
            encoder = _encoders[key] = Encoder(shared.value, pattern)
        for batch in batches:
            for b in (batch.slice(i, BATCH_ROWS) for i in range(0, batch.num_rows, BATCH_ROWS)):
                rows = encoder([t.as_py() or "" for t in b.column(at)])
                ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rows)))
                yield pa.RecordBatch.from_arrays([*b.columns, ids], [*b.schema.names, ids_col])

    schema = docs.withColumn(ids_col, F.lit(None).cast("array<int>")).schema
    return docs.mapInArrow(run, schema)


def decode(tokens: DataFrame, ranks_path: str, ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """``tokens`` with ``bytes_col``, the bytes that ``ids_col`` stands for; it
    replaces a column of that name.  NULL ids give no bytes; an id outside the
    vocabulary raises."""
    spark = tokens.sparkSession
    shared = spark.sparkContext.broadcast({i: t for t, i in read_ranks(spark, ranks_path).items()})
    tokens = tokens.drop(bytes_col)
    at = tokens.columns.index(ids_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.__getitem__
        for b in batches:
            texts = [b"".join(map(token, v.values.to_numpy().tolist() if v.is_valid else ())) for v in b.column(at)]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(texts, pa.binary())], [*b.schema.names, bytes_col])

    return tokens.mapInArrow(run, tokens.withColumn(bytes_col, F.lit(None).cast("binary")).schema)
