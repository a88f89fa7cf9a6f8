"""Document log-likelihood under a subword lattice.

Every word is generated either whole, with its relative frequency in the
training documents, or piece by piece from an existing unigram vocabulary.
The second path sums over all segmentations of the word: a forward recursion
in log space over the lattice of its pieces gives the marginal probability, so
unseen words are scored by how usual their parts are.  Absolute discounting
shares the probability out: each word seen gives up a fraction of one
occurrence to the second path.

The vocabulary's pieces are taken as they are; their weights start from the
file's order and are fitted to all training words by expectation-maximisation,
with Spark summing the expected counts.

Counting needs every word of the corpus, and no table of that size is sent
around: executors get the ``FREQUENT`` most common words, which make up most
of a text, and the remaining words are joined as rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.sizes import most_frequent

#: Words sent to every executor; rarer ones are joined.
FREQUENT = 80_000
#: Words counted in memory before they are handed on.
HELD_WORDS = 300_000
END = ""  # the token that ends a document; words are never empty
NEVER = -1e9


class Pieces:
    """A unigram vocabulary with log weights, looked up by rolling hashes."""

    BASE = 0x9E3779B97F4A7C15

    def __init__(self, pieces: list[str], log_weights: np.ndarray):
        """``pieces[0]`` stands for any character without a piece of its own."""
        self.pieces, self.log_weights = pieces, log_weights
        hashes = np.array([self._hash(p) for p in pieces], np.uint64)
        self.order = np.argsort(hashes, kind="stable")
        self.hashes = np.append(hashes[self.order], np.uint64(2**64 - 1))
        self.longest = max(map(len, pieces[1:]), default=1)

    @classmethod
    def _hash(cls, piece: str) -> int:
        h = 0
        for c in piece:
            h = (h * cls.BASE + ord(c) + 1) % 2**64
        return h

    def edges(self, words: list[str]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
        """For words of one length, the pieces between each start and end: the
        words that have one there, its number and its log weight."""
        n, base = len(words[0]), np.full(1, self.BASE, np.uint64)
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = codes.reshape(-1, n).T.astype(np.uint64) + np.uint64(1)
        for end in range(1, n + 1):
            h, power = np.zeros(len(words), np.uint64), np.ones(1, np.uint64)
            for start in range(end - 1, max(-1, end - 1 - self.longest), -1):
                h = h + codes[start] * power
                power = power * base
                at = np.searchsorted(self.hashes, h)
                found = self.hashes[at] == h
                rows = np.flatnonzero(found)
                piece = self.order[at[rows]]
                yield start, end, rows, piece, self.log_weights[piece]
                if end - start == 1 and len(rows) < len(words):  # an unknown character is one of Unicode's code points
                    rows = np.flatnonzero(~found)
                    yield start, end, rows, np.zeros_like(rows), np.full(len(rows), self.log_weights[0] - math.log(0x110000))

    @staticmethod
    def _forward(n: int, words: int, edges) -> np.ndarray:
        alpha = np.full((n + 1, words), NEVER)
        alpha[0] = 0
        for start, end, rows, _, weight in edges:
            alpha[end, rows] = np.logaddexp(alpha[end, rows], alpha[start, rows] + weight)
        return alpha

    def forward(self, words: list[str]) -> np.ndarray:
        """Natural log of each word's probability over all segmentations;
        ``words`` have one length."""
        return self._forward(len(words[0]), len(words), self.edges(words))[-1]

    def expected(self, words: list[str], counts: np.ndarray) -> np.ndarray:
        """Expected uses of each piece in ``counts`` occurrences of the words."""
        n, edges = len(words[0]), list(self.edges(words))
        alpha = self._forward(n, len(words), edges)
        beta = np.full_like(alpha, NEVER)
        beta[n] = 0
        uses = np.zeros(len(self.pieces))
        for start, end, rows, piece, weight in reversed(edges):
            onward = weight + beta[end, rows]
            beta[start, rows] = np.logaddexp(beta[start, rows], onward)
            np.add.at(uses, piece, np.exp(np.minimum(alpha[start, rows] + onward - alpha[n, rows], 0)) * counts[rows])
        return uses


def read_pieces(spark, model_path: str) -> Pieces:
    """The pieces of a SentencePiece model in the order of its scores.  Order
    alone carries over between kinds of models, so weights follow Zipf's law."""
    spark.sparkContext.addFile(model_path)
    model = sentencepiece.SentencePieceProcessor(model_file=SparkFiles.get(model_path.rsplit("/", 1)[-1]))
    usable = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    ranked = dict.fromkeys(model.id_to_piece(i).lower() for i in sorted(usable, key=lambda i: -model.get_score(i)))
    pieces = ["", *(p for p in ranked if p)]
    weights = 1 / (np.arange(len(pieces)) + 10.0)
    weights[0] = weights[-1]
    return Pieces(pieces, np.log(weights / weights.sum()))


def _larger(batches: Iterator[pa.RecordBatch], rows: int = 100_000) -> Iterator[pa.RecordBatch]:
    """The same rows in fewer batches, which have many words of each length."""
    held: list[pa.RecordBatch] = []
    for b in batches:
        held.append(b)
        if sum(x.num_rows for x in held) >= rows:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def _by_length(words: list[str]) -> Iterator[np.ndarray]:
    """Row numbers of words of one length, in groups of bounded size."""
    lengths = np.array([len(w) for w in words])
    order = np.argsort(lengths, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        n = int(lengths[group[0]])
        yield from np.array_split(group, -(-len(group) * n // 100_000) or 1)


def _text(word: bytes) -> str:
    return "▁" + word.decode("utf-8", "surrogateescape")


def tokens(text: bytes) -> list[bytes]:
    """Words of UTF-8 text with A-Z in lower case, split on ASCII white space."""
    return text.lower().split()


def count_words(docs: DataFrame, learn: str = "learn") -> DataFrame:
    """``word`` (binary) and ``n``, its occurrences in rows where ``learn`` holds;
    other rows' words have 0.  Counted in memory first, so a frequent word
    is shuffled a few times per task only."""
    rows = docs.select(F.col("text").cast("binary").alias("body"), F.coalesce(F.col(learn), F.lit(False)).alias("learn"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def held() -> pa.RecordBatch:
            words = list(counts.keys() | others)
            return pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array([counts[w] for w in words], pa.int64())], ["word", "n"])

        counts: Counter[bytes] = Counter()
        others: set[bytes] = set()
        for b in batches:
            for text, learns in zip(b.column(0), b.column(1).to_pylist()):
                words = tokens(text.as_py() or b"")
                if learns:
                    counts.update(words)
                    counts[END.encode()] += 1
                else:
                    others.update(words)
                if len(counts) + len(others) > HELD_WORDS:
                    yield held()
                    counts, others = Counter(), set()
        yield held()

    return rows.mapInArrow(run, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def fit_pieces(words: DataFrame, pieces: Pieces, rounds: int = 2) -> Pieces:
    """Weights fitted to all counted words, with one use of each piece on top
    in the proportions of the given weights."""
    spark = words.sparkSession
    prior = np.exp(pieces.log_weights) * len(pieces.pieces)
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast(pieces)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            now = shared.value
            uses = np.zeros(len(now.pieces))
            for b in _larger(batches):
                texts, n = [_text(w) for w in b.column(0).to_pylist()], b.column(1).to_numpy()
                for rows in _by_length(texts):
                    uses += now.expected([texts[i] for i in rows], n[rows])
            used = np.flatnonzero(uses)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(uses[used])], ["piece", "uses"])

        counted = words.filter("n > 0 and word <> X''").mapInArrow(run, "piece bigint, uses double") \
            .groupBy("piece").agg(F.sum("uses").alias("uses")).collect()  # at most one row per piece
        weights = prior.copy()
        weights[[r.piece for r in counted]] += [r.uses for r in counted]
        pieces = Pieces(pieces.pieces, np.log(weights / weights.sum()))
    return pieces


def score(docs: DataFrame, model_path: str, learn: str = "learn", id_col: str = "doc_id") -> DataFrame:
    """Score the whole ``text`` of every row, learning from rows where the
    boolean column ``learn`` holds.

    Returns ``id_col``, ``n_tokens`` (words and one end), ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (log10 probability by
    add-one word counts) and ``score`` (by the lattice).  NULL texts count as
    empty: the end alone.  Rows that repeat an id are scored together.  Without
    training rows only the vocabulary scores.
    """
    spark = docs.sparkSession
    counted = count_words(docs, learn).checkpoint(eager=True)
    total, known, once, twice = counted.filter("n > 0").agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    pieces = spark.sparkContext.broadcast(fit_pieces(counted, read_pieces(spark, model_path)))
    discount = max(once, 1) / (max(once, 1) + 2 * max(twice, 1))
    rare = discount * known / total if total else 1.0
    norm = math.log10(total + known + 1)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _larger(batches):
            words, n = [_text(w) for w in b.column(0).to_pylist()], b.column(1).to_numpy()
            parts = np.zeros(len(words))
            for rows in _by_length(words):
                parts[rows] = pieces.value.forward([words[i] for i in rows])
            whole = np.log(np.maximum((n - discount) / max(total, 1), 1e-300))
            both = np.logaddexp(whole, math.log(rare) + parts) / math.log(10)
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(np.log10(n + 1) - norm), pa.array(both)],
                                             ["word", "n", "base", "lattice"])

    weighed = counted.mapInArrow(weigh, "word binary, n bigint, base double, lattice double").checkpoint(eager=True)
    top = most_frequent(weighed, FREQUENT).collect()
    frequent = spark.sparkContext.broadcast({bytes(r.word): (r.base, r.lattice, r.n > 0) for r in top})
    end = next(iter(weighed.filter("word = X''").collect()), None)
    end_scores = (end.base, end.lattice, 1) if end else (-norm, 0.0, 0)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = frequent.value
        for batch in batches:
            for b in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                at, word, n, n_known, base, lattice = [], [], [], [], [], []
                for i, text in enumerate(b.column(1)):
                    words = tokens(text.as_py() or b"")
                    found = [common[w] for w in words if w in common]
                    a, c, k = map(sum, zip(end_scores, *found))
                    left = Counter(w for w in words if w not in common) if len(found) < len(words) else {}
                    at += [i] * (1 + len(left))
                    word += [None, *left]
                    n += [1 + len(found), *left.values()]
                    n_known.append(k)
                    base.append(a)
                    lattice.append(c)
                    for values in (n_known, base, lattice):
                        values += [None] * len(left)
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).take(pa.array(at, pa.int64())), pa.array(word, pa.binary()), pa.array(n, pa.int64()),
                     pa.array(n_known, pa.int64()), pa.array(base, pa.float64()), pa.array(lattice, pa.float64())],
                    [id_col, "word", "m", "k", "sum_base", "sum_lattice"])

    rows = docs.select(id_col, F.col("text").cast("binary").alias("body"))
    kind = rows.schema[0].dataType.simpleString()
    partial = rows.mapInArrow(sums, f"`{id_col}` {kind}, word binary, m bigint, k bigint, sum_base double, sum_lattice double")
    # Rows that carry a text's sums have no word; a blank and the id, which no
    # word equals, spreads them over the join.
    partial = partial.withColumn("word", F.coalesce("word", F.concat(F.lit(" "), F.coalesce(F.col(id_col).cast("string"), F.lit(""))).cast("binary")))
    joined = partial.join(weighed, "word", "left")
    return joined.groupBy(id_col).agg(
        F.sum("m").alias("n_tokens"),
        F.sum(F.coalesce("k", F.when(F.col("n") > 0, F.col("m")), F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        F.sum(F.coalesce("sum_base", F.col("m") * F.col("base"))).alias("base_score"),
        F.sum(F.coalesce("sum_lattice", F.col("m") * F.col("lattice"))).alias("score"))
