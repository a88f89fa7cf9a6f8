"""Toxic text classifier: a small convolutional network trained in numpy.

A word's embedding is the sum of two hashed rows, one for the whole word and
one for its first letters, so inflected forms that were never seen still carry
their stem.  Filters one, two and three words wide slide over the text, each
keeps its strongest response anywhere in it (max pooling), and a logistic
layer turns these into a score.  Only the text is an input.  Scores are
calibrated on all labelled rows that the network was not trained on, and each
language gets the threshold that separates its own ones best.

The network is fitted in the driver process on a bounded sample of labelled
rows (``SAMPLE_PER_CLASS``); scoring covers whole texts on the executors, and
calibration needs only histograms of the scores there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: At most this many labelled rows of each class are used for fitting.
SAMPLE_PER_CLASS = 3000
STEPS, FARTHEST = 64, 40  # of the histograms: bins per unit of the logit, largest logit
WIDTHS = (1, 2, 3)
FILTERS, SIZE, BUCKETS, STEM_BYTES = 12, 16, 1 << 17, 4
#: ASCII letters in lower case and bytes of other letters stay; the rest separates words.
_FOLD = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))


@dataclass
class Model:
    embedding: np.ndarray  # (2 * BUCKETS, SIZE): whole words, then stems
    filters: list[np.ndarray]  # by width: (width, SIZE, FILTERS)
    bias: np.ndarray
    out: np.ndarray
    out_bias: float
    scale: float = 1.0
    shift: float = 0.0
    thresholds: dict[str | None, float] = field(default_factory=dict)


def _batch(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed rows of the distinct words, word number at each position, and
    where texts start.  Word 0 is padding: it stands around every text, so no
    filter spans two texts and every text has a position."""
    numbers: dict[bytes, int] = {b"": 0}
    number = numbers.setdefault
    flat, starts = [0] * (WIDTHS[-1] - 1), []
    for t in texts:
        starts.append(len(flat))
        flat += [number(w, len(numbers)) for w in t.translate(_FOLD).split()]
        flat += [0] * (WIDTHS[-1])
    rows = np.array([(crc32(w) % BUCKETS, BUCKETS + crc32(w[:STEM_BYTES]) % BUCKETS) for w in numbers])
    return rows, np.array(flat), np.array(starts)


def _pooled(m: Model, batch: tuple[np.ndarray, np.ndarray, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """By width: responses at each position, and their largest in each text."""
    rows, flat, starts = batch
    words = m.embedding[rows].sum(axis=1)
    words[0] = 0
    for w, kernel in zip(WIDTHS, m.filters):
        # Each word's product with each tap once; a filter is then a sum of shifted rows.
        taps = [(words @ kernel[i])[flat[i:len(flat) - w + 1 + i]] for i in range(w)]
        response = sum(taps[1:], taps[0])
        yield response, np.maximum.reduceat(response, starts, axis=0)


def logits(m: Model, texts: list[bytes]) -> np.ndarray:
    if not texts:
        return np.zeros(0)
    best = np.concatenate([top for _, top in _pooled(m, _batch(texts))], axis=1)
    return np.maximum(best + m.bias, 0) @ m.out + m.out_bias


def scores(m: Model, texts: list[bytes]) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(m.scale * logits(m, texts) + m.shift, -30, 30)))


def train(texts: list[bytes], labels: np.ndarray, epochs: int = 12, rate: float = 0.05, seed: int = 7) -> Model:
    """Adagrad on the logistic loss.  Only the positions that max pooling
    picked carry a gradient, so a step touches few embedding rows."""
    rng = np.random.default_rng(seed)
    m = Model(rng.normal(0, 0.1, (2 * BUCKETS, SIZE)).astype(np.float32),
              [rng.normal(0, 0.3, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS],
              np.zeros(len(WIDTHS) * FILTERS, np.float32), rng.normal(0, 0.3, len(WIDTHS) * FILTERS).astype(np.float32), 0.0)
    seen = {k: np.full_like(v, 1e-3) for k, v in (("e", m.embedding), ("b", m.bias), ("o", m.out))}
    seen_filters = [np.full_like(k, 1e-3) for k in m.filters]
    groups = [order for order in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // 32))]
    batches = [(_batch([texts[i] for i in g]), labels[g]) for g in groups if len(g)]
    for _ in range(epochs):
        for k in rng.permutation(len(batches)):
            (rows, flat, starts), y = batches[k]
            ends = np.append(starts[1:], len(flat))
            pooled, picked = [], []
            for response, top in _pooled(m, batches[k][0]):
                pooled.append(top)
                picked.append(np.array([a + response[a:b].argmax(axis=0) for a, b in zip(starts, ends)]))
            hidden = np.maximum(np.concatenate(pooled, axis=1) + m.bias, 0)
            error = (1 / (1 + np.exp(-np.clip(hidden @ m.out + m.out_bias, -30, 30))) - y) / len(y)
            back = (error[:, None] * m.out) * (hidden > 0)
            for value, grad, sums in ((m.out, hidden.T @ error + 1e-4 * m.out, seen["o"]), (m.bias, back.sum(axis=0), seen["b"])):
                sums += grad ** 2
                value -= rate * grad / np.sqrt(sums)
            m.out_bias -= rate * float(error.sum())
            where, grads = [], []
            for j, (w, kernel) in enumerate(zip(WIDTHS, m.filters)):
                g = back[:, j * FILTERS:(j + 1) * FILTERS]
                change = np.zeros_like(kernel)
                for i in range(w):
                    word = flat[picked[j] + i]  # (texts, filters)
                    vectors = m.embedding[rows[word]].sum(axis=2) * (word > 0)[..., None]
                    change[i] = np.einsum("tfs,tf->sf", vectors, g)
                    live = (g != 0) & (word > 0)
                    into = (g[..., None] * kernel[i].T[None])[live]
                    where += [rows[word[live]][:, 0], rows[word[live]][:, 1]]
                    grads += [into, into]
                seen_filters[j] += change ** 2
                kernel -= rate * change / np.sqrt(seen_filters[j])
            at, inverse = np.unique(np.concatenate(where), return_inverse=True)
            grad = np.zeros((len(at), SIZE), np.float32)
            np.add.at(grad, inverse, np.concatenate(grads))
            seen["e"][at] += grad ** 2
            m.embedding[at] -= rate * grad / np.sqrt(seen["e"][at])
    return m


def _best_threshold(values: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> float:
    """The cut with the highest F1, midway between the neighbouring values;
    ``rows`` says how many rows have each value and label."""
    v, place = np.unique(-values, return_inverse=True)
    hits = np.cumsum(np.bincount(place, rows * labels))
    f1 = 2 * hits / (np.cumsum(np.bincount(place, rows)) + hits[-1])
    k = int(f1.argmax())
    return float(-(v[k] + v[k + 1]) / 2) if k + 1 < len(v) else float(-v[k])


def calibrate(m: Model, z: np.ndarray, labels: np.ndarray, langs: list[str | None], rows: np.ndarray, cut: float = 0.7) -> None:
    """Scale scores so that ``cut`` separates all rows best, then find each
    language's own threshold; one with under 20 rows of either class keeps
    ``cut``.  ``rows`` says how many rows have each logit, label and language."""
    toxic = rows * labels
    if not 0 < toxic.sum() < rows.sum():
        return
    apart = np.average(z, weights=toxic) - np.average(z, weights=rows - toxic)
    m.scale = 6 / max(float(apart), 1e-6) if apart > 0 else 1.0
    m.shift = float(np.log(cut / (1 - cut))) - m.scale * _best_threshold(z, labels, rows)
    for lang in set(langs):
        own = np.array([x == lang for x in langs])
        if min(toxic[own].sum(), (rows - toxic)[own].sum()) >= 20:
            best = m.scale * _best_threshold(z[own], labels[own], rows[own]) + m.shift
            m.thresholds[lang] = float(1 / (1 + np.exp(-np.clip(best, -30, 30))))


def _histograms(docs: DataFrame, known: DataFrame, model: Model) -> DataFrame:
    """``rows``, the number of documents in ``known``, by ``lang``, ``toxic`` and ``z``, their rounded logit."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                z = np.clip(logits(shared.value, [t or b"" for t in b.column(2).to_pylist()]), -FARTHEST, FARTHEST)
                yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(np.round(z * STEPS).astype(np.int32))], ["doc_id", "lang", "z"])

    texts = docs.select("doc_id", "lang", F.col("text").cast("binary").alias("body"))
    found = texts.mapInArrow(run, docs.select("doc_id", "lang", F.lit(0).alias("z")).schema)
    return found.join(known, "doc_id").groupBy("lang", "toxic", "z").agg(F.count("*").alias("rows"))


def fit(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> Model:
    """Fit on at most ``per_class`` labelled rows of each class, chosen by a
    hash of ``doc_id``, without every fifth; all other labelled rows calibrate.
    ``labels`` has ``doc_id`` and
    ``toxic`` (0 or 1; other values are ignored).  Without rows of both
    classes every text scores the same."""
    known = labels.filter("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic")
    chosen = None
    for toxic in (0, 1):
        part = known.filter(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        chosen = part if chosen is None else chosen.unionByName(part)
    rows = docs.select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id") \
        .select("doc_id", F.col("text").cast("binary").alias("body"), "lang", "toxic").collect()
    rows.sort(key=lambda r: (crc32(str(r.doc_id).encode()), r.doc_id, r.body or b""))
    texts, y = [bytes(r.body or b"") for r in rows], np.array([r.toxic for r in rows], np.float32)
    held = np.arange(len(rows)) % 5 == 0
    m = train([t for t, h in zip(texts, held) if not h], y[~held])
    trained = docs.sparkSession.createDataFrame([(r.doc_id,) for r, h in zip(rows, held) if not h], docs.select("doc_id").schema)
    counts = _histograms(docs, known.join(F.broadcast(trained), "doc_id", "left_anti"), m).collect()
    z, toxic, n = (np.array([r[c] for r in counts], float) for c in ("z", "toxic", "rows"))
    calibrate(m, z / STEPS, toxic, [r.lang for r in counts], n)
    return m


def score(docs: DataFrame, model: Model, cut: float = 0.7) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``is_toxic``, whether it reaches
    the threshold of the row's ``lang`` (``cut`` for languages without one);
    columns of these names are replaced.  NULL texts count as empty."""
    docs = docs.drop("toxicity", "is_toxic")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    text, lang = docs.columns.index("text"), docs.columns.index("lang")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            for b in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                got = scores(m, [t or b"" for t in b.column(text).cast(pa.binary()).to_pylist()]).astype(float)
                over = [bool(s >= m.thresholds.get(x, cut)) for s, x in zip(got, b.column(lang).to_pylist())]
                yield pa.RecordBatch.from_arrays([*b.columns, pa.array(got), pa.array(over)],
                                                 [*b.schema.names, "toxicity", "is_toxic"])

    schema = docs.withColumns({"toxicity": F.lit(0.0), "is_toxic": F.lit(True)}).schema
    return docs.mapInArrow(run, schema)
