"""Phrases of two to five words that occur more often than their parts suggest.

Every word starts one window: itself and the words that follow it, each in a
column of its own, padded with 0 where the piece of text ends.  Only these
longest windows are counted.  A phrase occurs as often as windows begin with it,
so one ROLLUP over the columns sums the counts of all shorter phrases.

Most windows are unique, and a phrase that is frequent has frequent words, pairs
and triples of words only.  So a window ends early, without changing the count of
any frequent phrase, where one of these is rare.  What is frequent is known from
counts and sent out as bitmaps of fixed size; as a corpus outgrows them, they cut
fewer windows, which costs time and no accuracy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.ngrams import BASE, byte_set, in_pieces, mix, words

LONGEST = 5
COLUMNS = [f"w{i}" for i in range(1, LONGEST + 1)]
BREAKS = byte_set(b".,;:!?\n\v\f\r")
GAPS = BREAKS | byte_set(b" \t")
SLOTS = 21  # bits of an id that choose one of the bitmap's 64-bit slots, 16 MB in all
CHECKED = 3  # words in the longest runs that are known to be frequent or rare


def _word_ids(texts: list[bytes], langs: list[str]) -> tuple:
    """The words of all texts, an id for each that depends on its language as
    well, the text it is in, and whether the next word continues its piece."""
    found = words(texts, GAPS)
    text = np.repeat(np.arange(len(texts)), np.diff(found.first))
    seeds = {lang: words([b"-" + lang.encode()]).hashes.sum() for lang in set(langs)}
    ids = mix(found.hashes ^ np.array([seeds[lang] for lang in langs], np.uint64)[text])
    piece = np.cumsum(BREAKS[found.data])[found.start]  # a line feed parts the texts
    return found, ids, text, np.append(piece[1:] == piece[:-1], False)[:len(ids)]


def _each_piece(docs: DataFrame, run: Callable, schema: str) -> DataFrame:
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            langs = batch.column(0).to_pylist()
            for first, texts in in_pieces(batch.column(1)):
                yield pa.RecordBatch.from_pydict(run(texts, langs[first:first + len(texts)]))

    return docs.mapInArrow(batches, schema)


def _count_words(texts: list[bytes], langs: list[str]) -> dict[str, pa.Array]:
    """Distinct words with their counts, and per language all words under no name."""
    found, ids, text, _ = _word_ids(texts, langs)
    distinct, at, n = np.unique(ids, return_index=True, return_counts=True)
    whole = found.data.tobytes()
    names = [whole[a:b].decode("utf-8", "replace").translate(_LOWER) for a, b in zip(found.start[at].tolist(), found.stop[at].tolist())]
    totals: dict[str, int] = {}
    for lang, count in zip(langs, np.diff(found.first).tolist()):
        totals[lang] = totals.get(lang, 0) + count
    return {"lang": pa.array([langs[i] for i in text[at]] + list(totals), pa.string()), "word": pa.array(names + [""] * len(totals), pa.string()),
            "id": pa.array(np.append(distinct.view(np.int64), np.zeros(len(totals), np.int64))), "n": pa.array(np.append(n, list(totals.values())).astype(np.int64))}


_LOWER = {c: c + 32 for c in range(65, 91)}


def _bitmap(ids: DataFrame) -> np.ndarray:
    """The set of 64-bit ``id`` values by their first bits, so it may hold others as well."""
    slots = ids.groupBy(F.shiftrightunsigned("id", 64 - SLOTS).alias("slot")) \
        .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(id, {58 - SLOTS}) & 63 as int))")).alias("bits")).toPandas()
    bits = np.zeros(1 << SLOTS, np.uint64)
    bits[slots["slot"].to_numpy(np.int64)] = slots["bits"].to_numpy(np.int64).view(np.uint64)
    return bits


def _held(ids: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    return (bitmap[ids >> np.uint64(64 - SLOTS)] >> (ids >> np.uint64(58 - SLOTS) & np.uint64(63)) & np.uint64(1)).astype(bool)


def _open_runs(ids: np.ndarray, follows: np.ndarray, frequent: list[np.ndarray], longest: int) -> tuple[list[np.ndarray], np.ndarray]:
    """For 1 to ``longest`` words, whether the run of so many words from each place on
    may be frequent, by the bitmaps of the runs of 1, 2, ... words; and the longest
    runs' hashes."""
    runs, may = ids, [_held(ids, frequent[0])]
    for k in range(1, longest):
        runs = mix(runs[:-1] * np.uint64(BASE) + ids[k:])
        on = may[-1][:-1] & may[-1][1:] & follows[:len(runs)]
        may.append(on & _held(runs, frequent[k]) if k < len(frequent) else on)
    return may, runs


def phrase_counts(docs: DataFrame, least: int, text_col: str = "text", lang_col: str = "lang") -> tuple[DataFrame, DataFrame]:
    """How often words and phrases occur, if at least ``least`` times: ``lang``,
    ``words`` (ids) and ``f``.  Also the words' names: ``lang``, ``word``, ``id`` and
    ``n``, where the empty word stands for all words of its language."""
    sent = docs.sparkSession.sparkContext.broadcast
    docs = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    names = _each_piece(docs, _count_words, "lang string, word string, id long, n long") \
        .groupBy("lang", "word", "id").agg(F.sum("n").alias("n")).filter((F.col("n") >= least) | (F.col("word") == "")).checkpoint(eager=True)
    frequent = [sent(_bitmap(names.filter("word <> ''")))]

    def count_runs(texts: list[bytes], langs: list[str]) -> dict[str, np.ndarray]:
        _, ids, _, follows = _word_ids(texts, langs)
        may, runs = _open_runs(ids, follows, [f.value for f in frequent], len(frequent) + 1)
        # 40 bits move in fewer bytes; runs that share them count together, never less.
        found, n = np.unique(runs[may[-1]] >> np.uint64(24), return_counts=True)
        return {"n": n, "id": found.view(np.int64)}

    while len(frequent) < CHECKED:
        counted = _each_piece(docs, count_runs, "n long, id long").groupBy("id").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
        frequent.append(sent(_bitmap(counted.select(F.shiftleft("id", 24).alias("id")))))

    def windows(texts: list[bytes], langs: list[str]) -> dict[str, np.ndarray]:
        _, ids, text, follows = _word_ids(texts, langs)
        may, _ = _open_runs(ids, follows, [f.value for f in frequent], LONGEST)
        starts = np.flatnonzero(may[0])
        columns = [ids[starts]]
        for k in range(1, LONGEST):
            column = np.zeros(len(ids), np.uint64)
            column[:len(may[k])] = np.where(may[k], ids[k:], np.uint64(0))
            columns.append(column[starts])
        order = np.lexsort(columns[::-1])
        rows = np.stack(columns, 1)[order]
        new = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]).any(1))[:len(rows)])
        return {"lang": [langs[i] for i in text[starts[order[new]]]], "n": np.diff(np.append(new, len(rows))),
                **dict(zip(COLUMNS, rows[new].view(np.int64).T))}

    counted = _each_piece(docs, windows, "lang string, n long, " + ", ".join(f"{c} long" for c in COLUMNS))
    summed = counted.rollup("lang", *COLUMNS).agg(F.sum("n").alias("f"), F.grouping_id().alias("rolled")).filter(F.col("f") >= least)
    # A subtotal over k columns counts a phrase of k words, unless the last is padding.
    size = sum((F.when(F.col("rolled") < 2 ** i, 1).otherwise(0) for i in range(1, LONGEST)), F.when(F.col("rolled") == 0, 1).otherwise(0))
    phrases = summed.filter(F.col("rolled") < 2 ** LONGEST - 1).select("lang", F.slice(F.array(*COLUMNS), 1, size).alias("words"), "f") \
        .filter(F.element_at("words", -1) != 0)
    return phrases.checkpoint(eager=True), names


def _subphrases(words: Column, size: Column) -> Column:
    """All runs of two or more of ``words``, but not all of them."""
    return F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda k: F.transform(F.sequence(F.lit(1), size - k + 1), lambda i: F.slice(words, i, k))))


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Each language's ``top`` phrases: ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``,
    ``r``, ``n`` and ``score``.

    A phrase of two to five words counts if it occurs ``a`` >= ``least`` times within
    pieces of text (parted by ``.,;:!?`` and line breaks).  It is cut in two where
    1000 * a * n / (l * r), rounded down, is lowest, with ``l`` and ``r`` the counts of
    its parts and ``n`` that of all words of the language.  A phrase that occurs
    only within one longer phrase is left out.  Ties rank by ``a``, then by the
    phrase's bytes.  Texts without a language form one of their own, ``und``."""
    found, names = phrase_counts(docs, least, text_col, lang_col)
    size = F.size("words")
    phrases = found.filter(size > 1)
    inner = phrases.filter(size > 2).select("lang", F.explode(_subphrases(F.col("words"), F.size("words"))).alias("words"), "f") \
        .groupBy("lang", "words").agg(F.max("f").alias("within"))
    kept = phrases.join(inner, ["lang", "words"], "left").filter(F.col("within").isNull() | (F.col("within") < F.col("f"))) \
        .select("lang", "words", F.col("f").alias("a"))

    totals = names.filter("word = ''").select("lang", F.col("n").cast("decimal(20,0)").alias("n"))
    cuts = kept.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")) \
        .select("lang", "words", "a", "k", F.slice("words", F.lit(1), F.col("k")).alias("head"), F.slice("words", F.col("k") + 1, size - F.col("k")).alias("tail"))
    parts = cuts.join(found.select("lang", F.col("words").alias("head"), F.col("f").alias("l")), ["lang", "head"]) \
        .join(found.select("lang", F.col("words").alias("tail"), F.col("f").alias("r")), ["lang", "tail"]).join(totals, "lang")
    score = F.expr("(1000 * cast(a as decimal(18,0)) * n) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    lowest = parts.select("lang", "words", "a", F.struct(score.alias("score"), "k", "l", "r", "n").alias("cut")) \
        .groupBy("lang", "words", "a").agg(F.min("cut").alias("cut")).select("lang", "words", "a", "cut.*")

    spelled = lowest.select("*", F.posexplode("words").alias("i", "id")).join(names.select("lang", "id", "word"), ["lang", "id"]) \
        .groupBy("lang", "words").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("i", "word"))), lambda x: x["word"]), " ").alias("phrase"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return lowest.join(spelled, ["lang", "words"]).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top) \
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("n").cast("long").alias("n"), "score")
