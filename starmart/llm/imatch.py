"""I-Match document fingerprints over randomised lexicon subsets.

Terms that occur in almost every document or in hardly any say little about
whether two texts are the same, so most subsets keep a random share of the
terms within a band of document frequency (that is, of inverse document
frequency).  Near copies of one text that make up more of the corpus than the
band allows have lifted all their terms above it, so the other subsets draw on
the frequent terms as well.  A document's hash for a subset covers its distinct
terms there in sorted order: one changed word changes the hashes of the few
subsets that hold it, and the share of equal hashes tells how alike two
documents are.

The lexicon is sent to every executor.  Its size has a bound that does not
grow with the number of documents: terms in at least a share ``low`` of them
are at most the mean number of distinct terms per document divided by ``low``.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Share of documents that holds a term of the band.
LOW, HIGH = 0.002, 0.05
#: Each subset keeps one in so many terms: of the band, or of all from ``LOW`` up.
#: Shares differ, so that short and long texts have subsets with one or two terms.
OF_BAND = [16 << k % 10 for k in range(64)]
OF_ALL = [16 << k % 4 for k in range(16)]
SUBSETS = len(OF_BAND) + len(OF_ALL)
DIGITS = 6  # hex digits of a subset's hash
EMPTY = "-" * DIGITS  # a subset without a term of the document
HELD_TERMS = 500_000
_FOLD = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))


def terms(text: bytes) -> set[bytes]:
    """Distinct terms: letters and digits in lower case (A-Z) between other signs."""
    return set(text.translate(_FOLD).split())


def lexicon(docs: DataFrame, text_col: str = "text", low: float = LOW, high: float = HIGH) -> dict[bytes, int]:
    """Terms in at least a share ``low`` of the documents, each with a bit per
    subset that keeps it; those in more than ``high`` are above the band.  All
    rows count; a NULL text has no terms.  A term has to occur in two documents
    at least."""
    rows = docs.select(F.col(text_col).cast("binary").alias("body"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def held() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["term", "n"])

        for b in batches:
            for text in b.column(0):
                counts.update(terms(text.as_py() or b""))
                if len(counts) > HELD_TERMS:
                    yield held()
                    counts = Counter()
        yield held()

    n = docs.count()
    usable = rows.mapInArrow(run, "term binary, n bigint").groupBy("term").agg(F.sum("n").alias("n")) \
        .filter(F.col("n") >= max(2.0, low * n))
    return {bytes(r.term): subsets(bytes(r.term), r.above) for r in usable.select("term", (F.col("n") > high * n).alias("above")).collect()}


def subsets(term: bytes, above: bool = False) -> int:
    """A bit per subset that keeps ``term``; ``above`` says that it is above the band."""
    return sum(1 << k for k, one_in in enumerate(OF_BAND + OF_ALL)
               if (k >= len(OF_BAND) or not above) and xxhash.xxh64_intdigest(term, k) % one_in == 0)


def fingerprint(text: bytes, kept: dict[bytes, int]) -> str:
    """``SUBSETS`` hashes of ``DIGITS`` hex digits each.  A text without a term
    in any subset hashes all of its distinct terms instead, so unlike texts
    without usable terms stay apart."""
    found = terms(text)
    members: list[list[bytes]] = [[] for _ in range(SUBSETS)]
    for term in sorted(found & kept.keys()):
        bits = kept[term]
        while bits:
            members[(bits & -bits).bit_length() - 1].append(term)
            bits &= bits - 1
    if not any(members):
        members = [sorted(found) or [b""]] * SUBSETS
    return "".join(xxhash.xxh64_hexdigest(b" ".join(m))[:DIGITS] if m else EMPTY for m in members)


def fingerprints(docs: DataFrame, kept: dict[bytes, int], columns: dict[str, str]) -> DataFrame:
    """``docs`` with a fingerprint column for each text column in ``columns``
    (text column to new column; columns of the new names are replaced).  The
    text columns are dropped; NULL texts count as empty."""
    docs = docs.drop(*columns.values())
    shared = docs.sparkSession.sparkContext.broadcast(kept)
    rest = [c for c in docs.columns if c not in columns]
    rows = docs.select(*rest, *[F.col(c).cast("binary").alias(c) for c in columns])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            made = [pa.array([fingerprint(t.as_py() or b"", shared.value) for t in b.column(len(rest) + i)], pa.string())
                    for i in range(len(columns))]
            yield pa.RecordBatch.from_arrays([*b.columns[:len(rest)], *made], [*rest, *columns.values()])

    schema = docs.select(*rest, *[F.lit("").alias(c) for c in columns.values()]).schema
    return rows.mapInArrow(run, schema)


def likeness(a: str, b: str) -> Column:
    """Share of equal hashes (0 to 1) among the subsets in which either
    fingerprint has a term."""
    def count(test: Callable[[Column, Column], Column]) -> Column:
        places = F.array(*[F.lit(i * DIGITS + 1) for i in range(SUBSETS)])
        return F.size(F.filter(places, lambda i: test(F.col(a).substr(i, F.lit(DIGITS)), F.col(b).substr(i, F.lit(DIGITS)))))

    equal = count(lambda x, y: (x == y) & (x != EMPTY))
    used = count(lambda x, y: (x != EMPTY) | (y != EMPTY))
    return equal / F.greatest(used, F.lit(1))
