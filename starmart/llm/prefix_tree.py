"""Near-duplicate documents by the Jaccard similarity of their word n-grams,
joined exactly with prefix trees.

Which documents can be alike follows from one order of all n-grams, common ones
last.  Two sets that are alike share several n-grams among the first of each, so
every document is listed under those, and goes on only if others are listed under
enough of them, without those that list the most as far as it can do without.
N-grams that list the same documents are one key.

Documents meet in prefix trees over their sorted sets: a walk through a tree
carries, for all documents at once, how much they overlap with the path so far,
so sets that begin alike share that work, and a subtree is left as soon as what
remains of its sets is too short to make any pair alike.

Only links between documents that are not connected yet are looked for.  First
each document meets others under two of its keys, which connects most copies;
then those keys are joined in full whose documents are still apart.  A large key
is cut into blocks, and every two blocks meet unless all their documents are
connected already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.ngrams import in_pieces, mix, shingle_sets
from starmart.llm.sizes import most_frequent, small
from starmart.operators.crowds import tasks
from starmart.operators.graph import connected_components

COMMON = 1_000_000  # n-grams at most that are sent out as common; it sets their order only
OFTEN = 16  # documents, counted where two or more stand together, that make an n-gram common
MARGIN = 5  # n-grams, in % of a set, that are listed beyond those needed to share one
BLOCK = 500_000  # n-grams of a key that meet another block in one task
OVERHEAD = 250  # what a document costs there besides its n-grams, in n-grams


def _name(grams: np.ndarray) -> int:
    """A 64-bit hash of a set of n-grams, as a signed number."""
    return int(mix(grams ^ np.uint64(len(grams))).sum(dtype=np.uint64).view(np.int64)) if len(grams) else 0


def linked(sets: list[np.ndarray], sizes: np.ndarray, group: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of places in ``sets`` whose Jaccard similarity is at least ``percent`` %:
    as many as connect all that are alike and of different ``group``, directly or
    through others.  ``sizes`` has the full size of each set."""
    m, group, found = len(sets), group.copy(), []
    owner = np.repeat(np.arange(m), [len(s) for s in sets])
    _, gram, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(count), np.int64)
    rank[np.argsort(-count, kind="stable")] = np.arange(len(count))
    gram, shared = rank[gram], int((count > 1).sum())
    owner, gram = owner[gram < shared], gram[gram < shared]  # the others overlap with nothing here
    by_gram = np.lexsort((owner, gram))
    holders, at = owner[by_gram], np.searchsorted(gram[by_gram], np.arange(shared + 1))
    by_set = np.lexsort((gram, owner))
    paths = np.split(gram[by_set], np.searchsorted(owner[by_set], np.arange(1, m)))
    length = np.array([len(p) for p in paths])

    # Sorted, the sets are the tree's leaves from left to right; what neighbours share is its shape.
    leaves = np.array(sorted(range(m), key=lambda i: paths[i].astype(">u4").tobytes()))
    common = np.zeros(m, np.int64)
    for i in range(1, m):
        a, b = paths[leaves[i - 1]], paths[leaves[i]]
        n = min(len(a), len(b))
        apart = np.flatnonzero(a[:n] != b[:n])
        common[i] = apart[0] if len(apart) else n

    stack = [(0, m, 0, np.zeros(m, np.int64))]
    while stack:
        lo, hi, depth, overlap = stack.pop()
        below = leaves[lo:hi]
        end = int(common[lo + 1:hi].min()) if hi - lo > 1 else int(length[below[0]])
        edge = paths[below[0]][depth:end]
        if len(edge):
            n = at[edge + 1] - at[edge]
            overlap = overlap + np.bincount(holders[np.repeat(at[edge] - np.cumsum(n) + n, n) + np.arange(n.sum())], minlength=m)
        rest = np.minimum(length[below].max() - end, length - overlap)
        possible = (100 + percent) * (overlap + rest) >= percent * (sizes + sizes[below].min())
        if (group[below] == group[below[0]]).all():
            possible &= group != group[below[0]]
        if not possible.any():
            continue
        while lo < hi and length[leaves[lo]] == end:
            x = leaves[lo]
            for y in np.flatnonzero(possible & ((100 + percent) * overlap >= percent * (sizes + sizes[x])) & (group != group[x])):
                if group[y] != group[x]:
                    found.append((int(x), int(y)))
                    group[group == group[y]] = group[x]
            lo += 1
        if lo < hi:
            cuts = [lo, *(lo + 1 + np.flatnonzero(common[lo + 1:hi] == end)).tolist(), hi]
            stack += [(a, b, end, overlap) for a, b in zip(cuts, cuts[1:])]
    return found


def _named(docs: DataFrame, words: int) -> DataFrame:
    """``id``, ``n`` and ``name`` of every document's set, and in some rows ``common``:
    n-grams that several of the documents read together have, with their number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [grams for _, texts in in_pieces(batch.column(1)) for grams in shingle_sets(texts, words)]
            names = np.array([_name(s) for s in sets], np.int64)
            _, once = np.unique(names, return_index=True)
            grams, n = np.unique(np.concatenate([sets[i] for i in once] or [np.zeros(0, np.uint64)]), return_counts=True)
            common = [{"gram": g, "n": c} for g, c in zip(grams[n > 1].view(np.int64).tolist(), n[n > 1].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(names),
                 pa.array(([common] + [None] * len(sets))[:len(sets)], pa.list_(pa.struct([("gram", pa.int64()), ("n", pa.int64())])))],
                ["id", "n", "name", "common"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, n long, name long, common array<struct<gram:long,n:long>>").checkpoint(eager=True)


def _listed(docs: DataFrame, common: np.ndarray, words: int, percent: int) -> DataFrame:
    """``name`` of every document's set and ``gram``, the n-grams under which it is listed."""
    common = docs.sparkSession.sparkContext.broadcast(np.sort(common.view(np.uint64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        late = np.append(common.value, np.uint64(2**64 - 1))
        for batch in batches:
            for _, texts in in_pieces(batch.column(1)):
                names, listed = [], []
                for grams in shingle_sets(texts, words):
                    if len(grams):
                        last = late[np.searchsorted(late[:-1], grams)] == grams
                        first = np.concatenate([grams[~last], grams[last]])[:len(grams) * (100 - percent + MARGIN) // 100 + 1]
                        names.append(np.full(len(first), _name(grams)))
                        listed.append(first.view(np.int64))
                if names:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(names)), pa.array(np.concatenate(listed))], ["name", "gram"])

    return docs.mapInArrow(run, "name long, gram long")


def _keys(hits: DataFrame, distinct: DataFrame, percent: int) -> DataFrame:
    """``key`` and ``name``: the keys under which each set has to meet others.

    Sets alike share more than ``spare`` of the n-grams in ``hits``, counted for the
    smallest set that may be alike.  So each set leaves out that many, those with the
    largest ``crowd`` first: the last that two sets share in this order stays in both."""
    spare = F.floor(F.col("n") * (MARGIN * percent) / 10_000).cast("int")
    listed = hits.groupBy("name").agg(F.array_sort(F.collect_set(F.struct("crowd", "gram", "key"))).alias("hits")).join(distinct.select("name", "n"), "name") \
        .filter(F.size("hits") > spare).select("name", F.explode(F.array_distinct(F.slice("hits", F.lit(1), F.size("hits") - spare)["key"])).alias("key"))
    listed = listed.checkpoint(eager=True)
    met = listed.groupBy("key").agg(F.min("name").alias("lo"), F.max("name").alias("hi")).filter("lo < hi").select("key")
    return listed.join(met, "key")


def _grams(docs: DataFrame, words: int) -> DataFrame:
    """``name``, ``n`` and the n-grams, ``grams``, of each distinct set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in in_pieces(batch.column(0)):
                sets = shingle_sets(texts, words)
                yield pa.RecordBatch.from_pydict({"name": [_name(s) for s in sets], "n": [len(s) for s in sets], "grams": [s.view(np.int64) for s in sets]})

    return docs.select("text").mapInArrow(run, "name long, n long, grams array<long>").dropDuplicates(["name"]).checkpoint(eager=True)


def _join(meetings: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``src``, ``dst`` between the sets that meet: ``meetings`` has ``task``,
    ``name`` and ``component``, ``sets`` has ``name``, ``n`` and ``grams``."""
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks().sort_by("name")
        names, grams = rows["name"].to_numpy(), rows["grams"].combine_chunks()
        sets = np.split(grams.flatten().to_numpy().view(np.uint64), np.cumsum(grams.value_lengths().to_numpy())[:-1])
        pairs = np.array(linked(sets, rows["n"].to_numpy(), rows["component"].to_numpy(), percent), np.int64).reshape(-1, 2)
        return pa.table({"src": names[pairs[:, 0]], "dst": names[pairs[:, 1]]})

    # Few bytes, much work: a stated number of partitions keeps Spark from joining them into one task.
    return sets.join(small(meetings), "name").select("task", "name", "component", "n", "grams") \
        .repartition(tasks(sets), "task").groupBy("task").applyInArrow(run, "src long, dst long").checkpoint(eager=True)


def _first_meetings(listed: DataFrame) -> DataFrame:
    """Every set under two of its keys, large keys in blocks."""
    two = listed.groupBy("name", "weight").agg(*[F.min(F.struct(F.xxhash64("key", F.lit(i)), "key"))["key"].alias(f"key{i}") for i in (0, 1)])
    met = two.select("name", "weight", F.explode(F.array_distinct(F.array("key0", "key1"))).alias("key"))
    blocks = met.groupBy("key").agg(F.ceil(F.sum("weight") / BLOCK).alias("blocks"), F.count("*").alias("sets")).filter("sets > 1")
    return met.join(blocks, "key").select(F.xxhash64("key", F.pmod(F.xxhash64("name", "key"), "blocks")).alias("task"), "name", F.col("name").alias("component"))


def _last_meetings(listed: DataFrame) -> DataFrame:
    """All sets of every key that holds several components.  A component that fills
    a block has blocks of its own there, which do not meet each other."""
    apart = listed.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).filter("lo < hi").select("key")
    open_keys = listed.join(apart, "key").checkpoint(eager=True)
    weights = open_keys.groupBy("key", "component").agg(F.sum("weight").alias("weight"))
    large = weights.filter(F.col("weight") > BLOCK / 2).select("key", "component", F.lit(True).alias("alone"))
    homes = open_keys.join(large, ["key", "component"], "left") \
        .select("key", "name", "component", "weight", F.coalesce("alone", F.lit(False)).alias("alone"), F.when(F.col("alone"), F.col("component")).otherwise(0).alias("home"))
    blocks = homes.groupBy("key", "alone", "home").agg(F.ceil(F.sum("weight") * 2 / BLOCK).alias("blocks"))
    placed = homes.join(blocks, ["key", "alone", "home"]).select("key", "name", "component", F.struct("alone", "home", F.pmod(F.xxhash64("name"), "blocks").alias("i")).alias("block"))
    each = blocks.select("key", "alone", "home", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("i")) \
        .select("key", F.struct("alone", "home", "i").alias("block"))
    one = each.groupBy("key").agg(F.count("*").alias("n")).filter("n = 1").select("key")
    others = each.select("key", F.col("block").alias("other"))
    pairs = each.join(others, "key").filter(F.col("block") < F.col("other")) \
        .filter(~(F.col("block.alone") & F.col("other.alone") & (F.col("block.home") == F.col("other.home"))))
    pairs = pairs.unionByName(each.join(one, "key").withColumn("other", F.col("block")))
    sides = pairs.select("key", F.xxhash64("key", "block", "other").alias("task"), F.explode(F.array_distinct(F.array("block", "other"))).alias("block"))
    return placed.join(sides, ["key", "block"]).select("task", "name", "component")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, percent: int = 85) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``n_shingles``, the number of distinct
    ``words``-word shingles of its text, and ``component_id``, the smallest id reachable
    over pairs with a Jaccard similarity of at least ``percent`` % (its own if alone).

    Words are parted by ASCII white space, and A-Z count as a-z.  A text of fewer words is
    one shingle.  NULL texts and those without words link with nothing, nor do rows
    with a NULL id, whose component is NULL.  Rows that repeat an id all stay."""
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    named, known = _named(docs, words), docs.filter("id is not null")
    often = named.select(F.inline("common")).groupBy("gram").agg(F.sum("n").alias("n")).filter(F.col("n") >= OFTEN).checkpoint(eager=True)
    common = most_frequent(often, COMMON).select("gram").toArrow()["gram"].to_numpy()
    distinct = named.filter("id is not null and n > 0").groupBy("name", "n").agg(F.min("id").alias("first_id")).checkpoint(eager=True)
    listed = _listed(known, common, words, percent)
    shared = listed.groupBy("gram").agg(F.min("name").alias("lo"), F.max("name").alias("hi"), F.count("*").alias("crowd")).filter("lo < hi") \
        .select("gram", "crowd", F.xxhash64("lo", "hi").alias("key"))
    keys = _keys(listed.join(small(shared, 2_000_000), "gram"), distinct, percent).checkpoint(eager=True)
    firsts = distinct.join(keys.select("name").distinct(), "name").select(F.col("first_id").alias("id"))
    sets = _grams(known.join(small(firsts), "id"), words)
    weighted = keys.join(distinct.select("name", (F.col("n") + OVERHEAD).alias("weight")), "name")
    near = _join(_first_meetings(weighted), sets, percent)
    placed = weighted.join(connected_components(near), F.col("name") == F.col("node"), "left").select("key", "name", "weight", F.coalesce("component", "name").alias("component"))
    joined = connected_components(near.unionByName(_join(_last_meetings(placed), sets, percent)))

    groups = distinct.join(joined, F.col("name") == F.col("node"), "left").select("name", "first_id", F.coalesce("component", "name").alias("component"))
    smallest = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = groups.join(smallest, "component").select(F.col("name").alias("of"), "component_id")
    return named.join(found, (F.col("name") == F.col("of")) & F.col("id").isNotNull() & (F.col("n") > 0), "left") \
        .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
