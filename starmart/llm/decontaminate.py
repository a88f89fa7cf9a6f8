"""Find benchmark items inside documents: MinHash containment search.

Ordinary MinHash compares sets of like size and misses a short item in a long
document.  Containment needs one side only: if a document holds at least the
share ``threshold`` of an item's word shingles, it misses at most
``(1 - threshold) * n`` of them, so any larger choice of the item's shingles
has one that the document holds.  The choice is the item's smallest shingle
hashes, its MinHash sketch.  Items are partitioned by size, and all items of a
partition get the sketch length that its largest size needs.

A document that holds a sketch hash is a candidate and is verified on the
shingles themselves.  Everything is DataFrame functions; documents are scanned
where they lie, and only candidates move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.sizes import small

def words(text: str) -> Column:
    """Lower-case runs of letters and digits of a text column; none for NULL."""
    plain = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "))
    return F.filter(F.split(plain, " "), lambda w: w != "")


def _starts(size: int) -> Column:
    """Where shingles of ``words`` start; fewer words than ``size`` are one shingle."""
    return F.when(F.size("words") > 0, F.sequence(F.lit(0), F.greatest(F.size("words") - size, F.lit(0))))


def _shingles(size: int) -> Column:
    return F.array_distinct(F.transform(_starts(size), lambda i: F.array_join(F.slice("words", i + 1, size), " ")))


def contained_items(docs: DataFrame, items: DataFrame, threshold: float = 0.8, size: int = 5) -> DataFrame:
    """One row per document and benchmark item it contains: ``doc_id``,
    ``item_id``, ``shared`` (distinct shingles found) and ``containment`` (their
    share of the item's).

    NULL and empty texts contain nothing and are contained in nothing; rows
    without an id are ignored.  An item shorter than ``size`` words matches
    documents that consist of just these words."""
    texts = docs.filter("doc_id is not null").select("doc_id", words("text").alias("words"))
    wanted = items.filter("item_id is not null").select("item_id", words("text").alias("words")) \
        .select("item_id", _shingles(size).alias("wanted")).filter(F.size("wanted") > 0)

    # The same hash as for documents below: of the words, not of the joined text.
    hashed = wanted.select("item_id", F.size("wanted").alias("n"), F.explode("wanted").alias("shingle")) \
        .withColumn("w", F.split("shingle", " "))
    hashed = hashed.select("item_id", "n", F.xxhash64(*[F.get("w", F.lit(k)) for k in range(size)]).alias("hash"))
    largest = F.pow(F.lit(2.0), F.ceil(F.log2("n")))  # of the item's size partition
    order = F.row_number().over(Window.partitionBy("item_id").orderBy("hash"))
    sketches = hashed.withColumn("place", order) \
        .filter(F.col("place") <= F.floor((1 - threshold) * largest + 1e-9) + 1).select("item_id", "hash")

    found = texts.select("doc_id", "words", F.explode(_starts(size)).alias("i")) \
        .select("doc_id", F.xxhash64(*[F.get("words", F.col("i") + k) for k in range(size)]).alias("hash"))
    candidates = found.join(small(sketches), "hash").select("doc_id", "item_id").distinct().checkpoint(eager=True)

    held = texts.join(small(candidates.select("doc_id").distinct()), "doc_id").select("doc_id", _shingles(size).alias("held"))
    shared = F.size(F.array_intersect("held", "wanted"))
    return held.join(small(candidates), "doc_id").join(small(wanted, 20_000), "item_id") \
        .select("doc_id", "item_id", shared.alias("shared"), (shared / F.size("wanted")).alias("containment")) \
        .filter(F.col("containment") >= threshold).distinct()
