"""The Merkle manifest, collocations and the prefix-tree join against brute-force
versions, on small made-up texts with odd rows."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import collocations, merkle, prefix_tree

SCHEMA = "doc_id long, text string, lang string, source string, root string, n string, component string, hash string"


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def frame(spark, rows):
    """Rows of doc_id, text, lang and source, with further columns under names that the operators use."""
    return spark.createDataFrame([(*r, "a", "b", "c", "d") for r in rows], SCHEMA)


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree_root(leaves):
    while len(leaves) > 1:
        leaves = [digest(*leaves[i:i + 16]) for i in range(0, len(leaves), 16)]
    return leaves[0]


@pytest.mark.parametrize("leaves", [1, 2, 16, 17, 255, 256])
def test_nodes_are_where_their_position_says(leaves):
    levels = merkle._levels(leaves)
    log = merkle.append_log([str(i) for i in range(leaves)], levels)
    level = [str(i) for i in range(leaves)]
    for k in range(levels + 1):
        assert [log[merkle.position(k, i, leaves)] for i in range(len(level))] == level
        level = [digest(*level[i:i + 16]) for i in range(0, len(level), 16)]
    assert len(log) == merkle.position(levels, 0, leaves) + 1


def test_every_proof_leads_to_the_root(spark, scratch):
    """Groups of 1 to 4,400 rows, some in three storeys; NULLs, repeated ids and rows."""
    sizes = {None: 1, "é": 16, "a": 257, "b": 4400, "B": 300}
    rows = [(None if i == 3 else i // 2 if i < 40 else i, None if i % 7 == 0 else f"Text {i // 2}", "en", source)
            for source, n in sizes.items() for i in range(n)]
    docs = frame(spark, rows)
    leaves = docs.withColumn("leaf", merkle.record_hash(*[F.col(c) for c in ("doc_id", "text", "source")]))
    merkle.write_manifest(leaves, f"{scratch}/manifest")
    found = merkle.proofs(spark, f"{scratch}/manifest")
    checked = found.withColumn("folded", merkle.fold(F.col("leaf"), F.col("proof"))) \
        .withColumn("forged", merkle.fold(F.sha2("leaf", 256), F.col("proof"))).collect()

    def leaf(doc_id, text, source):
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, text, source)))

    trees = defaultdict(list)
    for doc_id, text, _, source in rows:
        trees[source].append((doc_id is not None, doc_id or 0, leaf(doc_id, text, source)))
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    subroots = {s: tree_root([h for *_, h in sorted(trees[s])]) for s in order}
    root = tree_root([subroots[s] for s in order])
    assert len(checked) == len(rows)
    assert sorted(r.leaf for r in checked) == sorted(h for t in trees.values() for *_, h in t)
    assert all(r.root == r.folded == root != r.forged and r.subroot == subroots[r.source] for r in checked)


def test_manifest_of_one_row_and_of_none(spark, scratch):
    for n in (1, 0):
        leaves = frame(spark, [(1, "x", "en", "s")][:n]).select("doc_id", "source", F.sha2("text", 256).alias("leaf"))
        merkle.write_manifest(leaves, f"{scratch}/{n}")
        assert [(r.leaf == r.root, r.proof) for r in merkle.proofs(spark, f"{scratch}/{n}").collect()] == [(True, [])] * n


def plain_collocations(rows, least, top):
    f, n = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        for piece in re.split("[.,;:!?\n-\r]", lower(text)):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            for k in range(1, 6):
                f[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, count in f.items():
        kept = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inner = {q[i:i + k] for q, b in kept.items() for k in range(2, len(q)) for i in range(len(q) - k + 1) if b >= kept[q[i:i + k]]}
        ranked = []
        for p in kept.keys() - inner:
            score, k = min((1000 * kept[p] * n[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -kept[p], " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, n[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def test_collocations_equal_a_plain_count(spark):
    rng = random.Random(3)
    bits = ["ein", "Haus", "am", "See", "ein Haus am See", "é", "\x00", "🙂,", "so.", "\n", "\t", "x" * 4000]
    rows = [(i, rng.choice([" ", "  "]).join(rng.choices(bits, k=rng.randint(1, 60))), rng.choice(["de", "fr", None]), None) for i in range(300)]
    rows += [(1, None, "de", None), (2, "", None, None), (3, " ", "xx", None), (4, ".", "xx", None), rows[0]]
    found = collocations.collocations(frame(spark, rows), least=12, top=40)
    expected = plain_collocations(rows, 12, 40)
    assert sorted(map(tuple, found.collect())) == expected and len(expected) > 60
    assert collocations.collocations(frame(spark, []), least=1).count() == 0


def components(sets, percent):
    """The smallest place reachable from each place over pairs of sets that are alike."""
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for k, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and label[i] != label[k]:
                low, high = sorted((label[i], label[k]))
                label = [low if x == high else x for x in label]
    return label


def test_a_prefix_tree_connects_exactly_the_sets_that_are_alike():
    rng = random.Random(11)
    for _ in range(150):
        base = rng.sample(range(60), rng.randint(1, 30))
        sets = [set(x for x in base if rng.random() < 0.93) | set(rng.sample(range(60), rng.randint(0, 2))) or {1} for _ in range(rng.randint(1, 25))]
        arrays = [np.array(sorted(s), np.uint64) for s in sets]
        links = prefix_tree.linked(arrays, np.array([len(s) for s in sets]), np.arange(len(sets)), 85)
        label = list(range(len(sets)))
        for i, k in links:
            low, high = sorted((label[i], label[k]))
            assert low != high
            label = [low if x == high else x for x in label]
        assert label == components(sets, 85)


def crowd_of_texts():
    """Copies with up to three words changed, and texts made of the same few passages."""
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdeé", k=4))
    base, passages = [word() for _ in range(70)], [" ".join(word() for _ in range(12)) for _ in range(7)]
    texts = [None, "", "  ", "one two", "ONE two", "one two three"]
    for i in range(70):
        copy = list(base)
        for _ in range(i % 4):
            copy[rng.randrange(len(copy))] = word()
        texts += [" ".join(copy), " ".join(rng.sample(passages, rng.randint(2, 6)))]
    return texts + [" ".join(word() for _ in range(3000))] * 2


@pytest.mark.parametrize("block", [500_000, 3_000])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, block):
    """Also where keys are cut into many blocks."""
    monkeypatch.setattr(prefix_tree, "BLOCK", block)
    texts = crowd_of_texts()
    found = prefix_tree.near_duplicates(frame(spark, [(i, t, None, None) for i, t in enumerate(texts)])).orderBy("doc_id").collect()
    words = [re.findall("[^ \t-\r]+", lower(t)) for t in texts]
    sets = [{tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set() for w in words]
    assert [(r.doc_id, r.n_shingles, r.component_id) for r in found] == \
        [(i, len(s), c) for i, (s, c) in enumerate(zip(sets, components(sets, 85)))]


def test_sets_do_not_meet_under_crowded_keys_they_can_do_without(spark):
    """Of 400 n-grams, sets alike share more than 17 of those listed.  Here all sets
    share 17, and sets 0 and 1 another one."""
    crowded = [(name, gram, 30, 5) for name in range(30) for gram in range(17)]
    hits = spark.createDataFrame([*crowded, (0, 99, 2, 6), (1, 99, 2, 6), (0, 99, 2, 6)], "name long, gram long, crowd long, key long")
    distinct = spark.createDataFrame([(name, 400, name) for name in range(30)], "name long, n long, first_id long")
    assert sorted(map(tuple, prefix_tree._keys(hits, distinct, 85).select("key", "name").collect())) == [(6, 0), (6, 1)]


def test_near_duplicates_keep_repeated_ids_and_null_ids(spark):
    rows = [(7, "a b c d e", None, None), (7, "a b c d e", None, None), (None, "a b c d e", None, None), (5, "A b\tc d  e", None, None), (9, None, None, None)]
    found = prefix_tree.near_duplicates(frame(spark, rows))
    assert sorted(map(tuple, found.collect()), key=str) == sorted([(7, 2, 5), (7, 2, 5), (None, 2, None), (5, 2, 5), (9, 0, 9)], key=str)
    assert prefix_tree.near_duplicates(frame(spark, [])).count() == 0
