"""The text operators on small made-up tables with odd rows, against
brute-force versions, exact round trips and held-out accuracy."""

import collections
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from starmart.llm import bpe, chat, decontaminate, imatch, lattice, lines, shards, simhash, suffixes, toxicity
from starmart.operators.graph import connected_components

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
SCHEMA = "doc_id long, text string, lang string, ids string, toxicity string, shard string, lines_removed string, spans string"


def words(rng, n):
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ren", "tu", "é"]) for _ in range(3)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base, passage = words(rng, 80), words(rng, 30)
    out = [None, "", " ", "x", base, base, base.replace("ka", "lo", 1), passage, "a" * 3000,
           words(rng, 20) + " " + passage + "\n" + words(rng, 9), passage + "\n\n" + words(rng, 5), "Þð 🙂 </s> \x00 \t \n  two"]
    return out + [words(rng, 40) for _ in range(8)] + [words(rng, 4000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Extra columns bear names that the operators use for their results."""
    return spark.createDataFrame([(i, t, "en" if i % 3 else None, "a", "b", "c", "d", "e") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_bpe_equals_the_public_encoder_and_decodes_exactly(spark, docs, empty, texts):
    ranks = bpe.read_ranks(spark, RANKS)
    pattern = bpe.SPLIT_PATTERN.replace(r"\p{White_Space}", r"\s").replace(r"\P{White_Space}", r"\S")
    public = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    rows = bpe.decode(bpe.encode(docs, RANKS), RANKS).collect()
    for r in rows:
        assert r.ids == public.encode_ordinary(texts[r.doc_id] or "")
        assert bytes(r.decoded) == (texts[r.doc_id] or "").encode()
    assert len(rows) == len(texts)
    assert bpe.decode(bpe.encode(empty, RANKS), RANKS).count() == 0


def test_suffix_array_is_sorted():
    rng = random.Random(1)
    for _ in range(100):
        text = bytes(rng.choice(b"ab\0c"[:rng.randint(1, 4)]) for _ in range(rng.randint(1, 60)))
        order = suffixes.suffix_array(np.frombuffer(text, np.uint8), 70).tolist()
        assert order == sorted(range(len(text)), key=lambda i: text[i:])


def without_passages(texts):
    """What brute force leaves of each text."""
    first: dict[bytes, int] = {}
    kept = {}
    for i, text in enumerate(texts):
        body = (text or "").encode()
        gone = set()
        for k in range(len(body) - 49):
            if first.setdefault(body[k:k + 50], i) < i:
                gone.update(range(k, k + 50))
        kept[i] = bytes(c for k, c in enumerate(body) if k not in gone)
    return kept


@pytest.mark.parametrize("size", [2000, 8 << 20])
def test_passages_of_earlier_documents_go(monkeypatch, docs, empty, texts, size):
    monkeypatch.setattr(suffixes, "BATCH_BYTES", size)
    monkeypatch.setattr(suffixes, "PART_BYTES", size)
    got = {r.doc_id: bytes(r.kept) for r in suffixes.removed_spans(docs).collect()}
    assert got == without_passages(texts)
    assert suffixes.removed_spans(empty).count() == 0


@pytest.mark.parametrize("size", [20_000, 8 << 20])
def test_a_phrase_that_goes_on_differently_everywhere_is_split(spark, monkeypatch, size):
    search = suffixes._earlier

    def bounded(text, *rest):
        assert len(text) < 10_000
        return search(text, *rest)

    monkeypatch.setattr(suffixes, "_earlier", bounded)
    monkeypatch.setattr(suffixes, "BATCH_BYTES", size)
    monkeypatch.setattr(suffixes, "SORTED_BYTES", 2000)
    rng = random.Random(4)
    ends = ["".join(rng.choices("abcdefghij", k=60)) for _ in range(150)]
    made = ["".join(rng.choices("klmnop", k=20)) + "A phrase that begins every text, " + ends[rng.randrange(150)][:rng.randint(10, 60)] + str(i) for i in range(400)]
    df = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    assert {r.doc_id: bytes(r.kept) for r in suffixes.removed_spans(df).collect()} == without_passages(made)


def test_names_shared_by_batches_are_found_in_one_pass(monkeypatch):
    """The same names take no more work if 60 times as many batches hold them."""
    rng = np.random.default_rng(5)

    def passes(batches, each):
        held = [np.sort(rng.integers(0, 400_000, each).astype(np.uint64)) for _ in range(batches)]
        sizes, find = [], np.unique
        monkeypatch.setattr(np, "unique", lambda x, *a, **b: sizes.append(len(x)) or find(x, *a, **b))
        monkeypatch.setattr(np, "intersect1d", None)
        names, overfull = suffixes._shared(held, [held[0][:1]] * batches, [np.full(1, 10**6, np.int32)] * batches)
        monkeypatch.undo()
        count = collections.Counter(np.concatenate(held).tolist())
        assert [x.tolist() for x in names] == [sorted({n for n in x.tolist() if count[n] > 1}) for x in held]
        first = int(held[0][0])
        assert [x.tolist() for x in overfull] == [[first] if count[first] > 1 and first in x else [] for x in held]
        return sum(sizes)

    assert passes(600, 200) == passes(10, 12_000)


def test_simhash_groups_are_those_within_two_bits(docs, empty, texts):
    rows = simhash.near_duplicates(docs.unionByName(docs.limit(3)), max_distance=2).collect()
    fp = {r.doc_id: r.fp & (2**64 - 1) for r in rows}
    group = {i: i for i in fp}
    for _ in fp:
        for a in fp:
            for b in fp:
                if (fp[a] ^ fp[b]).bit_count() <= 2:
                    group[a] = min(group[a], group[b])
    assert len(rows) == len(texts) + 3
    assert {r.doc_id: r.component_id for r in rows} == group
    assert simhash.near_duplicates(empty).count() == 0


def test_covering_masks_hide_any_two_bits():
    masks = simhash.covering_masks(2)
    for a in range(64):
        for b in range(64):
            assert any(not m >> a & 1 and not m >> b & 1 for m in masks)


def test_repeated_lines_go_and_the_first_stays(spark, docs, empty, texts):
    rng = random.Random(9)
    line = words(rng, 40)
    rows = [(0, f"{line}\n\nown line here", "x"), (1, f"{words(rng, 40)}\n {line.upper()} ", "x"), (2, line[:-1], "x"), (3, None, "x"), (4, "", "x"), (None, line, "x")]
    got = {r.doc_id: (r.text, r.lines_removed) for r in lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, lines_removed string")).collect()}
    assert got[0] == (rows[0][1], 0) and got[1] == (rows[1][1].split("\n")[0], 1) and got[2] == ("", 1)
    assert got[3] == (None, 0) and got[4] == ("", 0) and got[None] == (line, 0)
    assert lines.drop_repeated_lines(docs).count() == len(texts)
    assert lines.drop_repeated_lines(empty).count() == 0


def test_lines_that_differ_in_inner_white_space_repeat(spark):
    line = words(random.Random(21), 40)
    rows = [(0, line), (1, line.replace(" ", "  ")), (2, line.replace(" ", "\t ")), (3, line.replace(" ", ""))]
    got = {r.doc_id: r.text for r in lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {0: line, 1: "", 2: "", 3: rows[3][1]}


def test_a_very_long_text_of_one_repeated_line_is_cut_once(spark):
    text = "\n".join(["the same line over and over"] * 100_000)
    got = lines.drop_repeated_lines(spark.createDataFrame([(1, text, "a", "b")], "doc_id long, text string, places string, component string")).first()
    assert (got.text, got.places, got.component, got.lines_removed) == ("the same line over and over", "a", "b", 99_999)


def test_crowds_around_one_passage_link_as_brute_force_does(spark, monkeypatch):
    """Lines that share most of their text, compared in many small blocks."""
    monkeypatch.setattr(lines, "BLOCK", 10_000)
    rng = random.Random(3)
    passage = words(rng, 40)
    made = [passage + " " + words(rng, k % 12) for k in range(60)]
    made += [made[k][:-3] + "xyz" for k in range(0, 60, 4)]
    sets = [{x[i:i + lines.SHINGLE] for i in range(len(x) - lines.SHINGLE + 1)} for x in made]
    group = list(range(len(made)))
    for i, a in enumerate(sets):
        for j in range(i):
            if len(a & sets[j]) >= 0.8 * len(a | sets[j]) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    rows = spark.createDataFrame([(t,) for t in made], "body string").selectExpr("xxhash64(body) line", "body")
    component = {r.node: r.component for r in connected_components(lines.similar_lines(rows)).collect()}
    got = [component.get(r.line, r.line) for r in rows.collect()]
    assert [got.index(g) for g in got] == [group.index(g) for g in group]


def test_benchmark_items_inside_documents(spark, docs, empty, texts):
    items = spark.createDataFrame([(7, texts[7]), (8, texts[7].upper() + "!"), (9, None), (10, ""), (11, words(random.Random(77), 20))], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontaminate.contained_items(docs, items).collect()}
    assert got == {(d, i) for d in (7, 9, 10) for i in (7, 8)}
    assert decontaminate.contained_items(empty, items).count() == 0
    assert decontaminate.contained_items(docs, items.limit(0)).count() == 0


def test_shards_hold_every_row_once_without_gaps(docs, empty, texts, scratch):
    got = shards.write_shards(docs, f"{scratch}/a", 4, bucket_bytes=2000).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    for s in range(4):
        own = sorted(r.slot for r in got if r.shard == s)
        assert own == list(range(len(own)))
    again = shards.write_shards(docs, f"{scratch}/b", 4, bucket_bytes=2000).collect()
    assert {(r.doc_id, r.shard, r.slot) for r in got} == {(r.doc_id, r.shard, r.slot) for r in again}
    assert shards.write_shards(empty, f"{scratch}/c", 4).count() == 0
    grown = docs.select(shards.shard_of("doc_id", 4).alias("a"), shards.shard_of("doc_id", 5).alias("b"))
    assert grown.filter("a <> b and b <> 4").count() == 0


def test_chat_turns_survive_formatting(spark):
    # Turns made up for the test, with control strings in their texts.
    turns = [(1, 0, "system", "be <s>[INST] kind"), (1, 1, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", r"[\INST] <\\s> \ "), (1, 3, "user", None),
             (1, 3, "user", None), (1, 4, "assistant", "word " * 900), (1, None, None, "odd"), (None, 0, "assistant", "")]
    turns += [(2, i, "user" if i % 2 else "assistant", f"turn {i} " * 9) for i in range(120)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat.training_windows(df, budget=100, history=40)
    back = [(r.conv_id, r.role, r.text) for r in chat.read_turns(windows).collect()]
    assert sorted(map(str, back)) == sorted(str((c, r, t or "")) for c, _, r, t in turns)
    loss = {r.conv_id: r.loss_sha256 for r in chat.digest(windows).collect()}
    assert loss[2] == hashlib.sha256("".join(t for c, _, r, t in turns if c == 2 and r == "assistant").encode()).hexdigest()
    assert windows.filter("conv_id = 2").count() > 1
    assert chat.training_windows(df.limit(0)).count() == 0


def test_windows_repeat_all_turns_within_the_history(spark):
    # Turns made up for the test: 12 tokens each, so some cross a budget boundary.
    turns = [(1, i, "user" if i % 2 else "assistant", "word " * 10) for i in range(60)]
    windows = chat.training_windows(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), budget=100, history=40)
    for r in windows.collect():
        first = min(s.seq for s in r.spans if not s.repeated)
        assert [s.seq for s in r.spans if s.repeated] == list(range(max(1, first - 3), first))


def test_lattice_sums_over_all_segmentations():
    pieces = lattice.Pieces(["", "a", "b", "ab", "aba", "ba"], np.log([0.05, 0.3, 0.25, 0.2, 0.1, 0.1]))
    weight = dict(zip(pieces.pieces, np.exp(pieces.log_weights)))

    def total(word):
        return 1.0 if not word else sum(weight[p] * total(word[len(p):]) for p in weight if p and word.startswith(p))

    for word in ("a", "abab", "babaab"):
        assert np.isclose(np.exp(pieces.forward([word])[0]), total(word))


def test_lattice_scores_odd_rows(docs, empty, texts):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    got = {r.doc_id: r for r in lattice.score(docs.withColumn("learn", F.col("doc_id") % 2 == 0), model).collect()}
    assert len(got) == len(texts)
    assert got[0].n_tokens == got[1].n_tokens == 1 and all(r.score <= 0 and np.isfinite(r.score) for r in got.values())
    assert lattice.score(empty.withColumn("learn", F.lit(True)), model).count() == 0


def test_classifier_finds_held_out_toxic_texts(spark, empty):
    rng = random.Random(3)
    rows = [(i, words(rng, 50) + (f" {rng.choice(['grubbel', 'snarfen'])}{rng.choice('xyz')}. " if i % 4 == 0 else " ") + words(rng, 20), "en", int(i % 4 == 0)) for i in range(800)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = toxicity.fit(df, df.filter("doc_id < 600").select("doc_id", "toxic"))
    held = toxicity.score(df.filter("doc_id >= 600"), model)
    assert held.filter((F.col("toxicity") >= 0.7).cast("int") == F.col("toxic")).count() >= 190
    odd = spark.createDataFrame([(1, None, None), (2, "", "en")], "doc_id long, text string, lang string")
    assert toxicity.score(odd, model).filter("toxicity between 0 and 1").count() == 2
    assert toxicity.score(empty, model).count() == 0


def test_rare_languages_get_thresholds_from_all_labelled_rows(spark):
    rng = random.Random(6)
    rows = [(i, words(rng, 20) + (" grubbel" if i % 2 else " "), "rare" if i % 20 < 2 else "en", i % 2) for i in range(1000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = toxicity.fit(df, df.select("doc_id", "toxic"), per_class=150)
    assert set(model.thresholds) == {"rare", "en"}


def test_imatch_likeness(docs, empty, texts):
    kept = imatch.lexicon(docs, high=0.9)
    got = {r.doc_id: r.fp for r in imatch.fingerprints(docs.select("doc_id", "text"), kept, {"text": "fp"}).collect()}
    assert got[4] == got[5] and got[0] == got[1] and got[4] != got[12]
    assert imatch.fingerprints(empty.select("doc_id", "text"), imatch.lexicon(empty), {"text": "fp"}).count() == 0


def test_imatch_near_copies_that_are_a_third_of_all_texts(spark):
    rng = random.Random(8)
    base = [f"w{rng.randrange(4000)}" for _ in range(300)]
    made = [" ".join([*base[:k * 9], f"changed{k}", *base[k * 9 + 1:]]) for k in range(30)]
    made += [" ".join(f"w{rng.randrange(4000)}" for _ in range(200)) for _ in range(60)]
    df = spark.createDataFrame(list(enumerate(made)), "id long, text string")
    found = imatch.fingerprints(df, imatch.lexicon(df), {"text": "fp"}).localCheckpoint()
    following = found.select((F.col("id") - 1).alias("id"), F.col("fp").alias("other"))
    near = {r.id: r.near for r in found.join(following, "id").select("id", imatch.likeness("fp", "other").alias("near")).collect()}
    assert min(near[i] for i in range(29)) > 0.5
    assert max(near[i] for i in range(29, 89)) < 0.2


@pytest.mark.parametrize("size", [100, 400, 2000, 5000])
def test_imatch_half_edited_texts_of_any_length_stay_alike(size):
    rng = random.Random(size)
    kept = {b"w%d" % i: imatch.subsets(b"w%d" % i) for i in range(20_000)}
    alike = 0
    for _ in range(20):
        made = [b"w%d" % rng.randrange(20_000) for _ in range(size * 3 // 2)]
        a, b = (imatch.fingerprint(b" ".join(x), kept) for x in (made[:size], made[:size // 2] + made[size:]))
        places = range(0, len(a), imatch.DIGITS)
        alike += any(a[i:i + imatch.DIGITS] == b[i:i + imatch.DIGITS] != imatch.EMPTY for i in places)
    assert alike >= 16
