"""Remove passages that an earlier document has as well, byte for byte.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts in a
document with a smaller id.  Such strings are found with suffix arrays, built
in two stages: only suffixes smaller than their successor are sorted, the
others are induced from them by a scan over the buckets of first bytes.  Equal
strings are then neighbours with a common prefix of ``LENGTH`` bytes.

One suffix array over the corpus would need all of it in one place.  Instead,
each window of ``LENGTH`` bytes is named by the smallest hash among its k-grams.
Equal windows have equal names, and neighbouring windows mostly share one, so a
text is a sequence of short runs of windows with one name:

1. batches of documents report the names they hold, and learn which of them
   another document holds as well;
2. only runs with such a name are sent on, dealt out by name, each different
   run once per batch, and sorted where runs of one name meet;
3. what was found returns to the batches, which cut the texts.

A phrase that many documents continue differently gives one name to very many
different runs.  Such runs are split into their windows, each dealt out by a hash
of all its bytes: equal windows still meet, and no group grows with the corpus.
So memory is bounded by the size of a batch and of a part, both set in bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LENGTH = 50
GRAM = 16
BATCH_BYTES = 8 << 20
PART_BYTES = 8 << 20
SORTED_BYTES = 2 << 20  # text per suffix array, unless one name has more
CHUNK_BYTES = 1 << 20
FEW = 16  # different runs of one name in a batch that are not counted
_BYTE = np.random.default_rng(3).integers(1, 2**63, 256, np.uint64)
_B = np.uint64(0x9E3779B97F4A7C15)


def _names(text: np.ndarray) -> np.ndarray:
    """48-bit name of the window at each position of ``text`` that has one."""
    h, factor, span = _BYTE[text], np.full(1, _B), 1
    while span < GRAM:
        h = h[:-span] * factor + h[span:]
        factor, span = factor * factor, span * 2
    h = (h ^ (h >> np.uint64(29))) * _B
    h ^= h >> np.uint64(32)
    width, span = LENGTH - GRAM + 1, 1
    while span * 2 <= width:
        h, span = np.minimum(h[:-span], h[span:]), span * 2
    return np.minimum(h[:len(h) - (width - span)], h[width - span:]) >> np.uint64(16)


def _runs(text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of at most 64 windows with one name inside one document: first
    window, number of windows, name.  ``ends`` are the documents' ends."""
    found = []
    begin = 0
    while begin < len(ends):
        offset = int(ends[begin - 1]) if begin else 0
        stop = max(begin + 1, int(np.searchsorted(ends, offset + CHUNK_BYTES)))
        part, own = text[offset:ends[stop - 1]], ends[begin:stop] - offset
        begin = stop
        if len(part) < LENGTH:
            continue
        names = _names(part)
        starts = np.append(0, own[:-1])
        opens = np.append(True, names[1:] != names[:-1])
        inside = np.ones(len(names), bool)
        for end in own[:-1]:  # windows that reach into the next document
            inside[max(0, end - LENGTH + 1):end] = False
        opens[starts[starts < len(names)]] = True
        opens |= np.append(True, inside[1:] & ~inside[:-1])
        at = np.flatnonzero(opens)
        since = np.arange(len(names)) - np.repeat(at, np.diff(np.append(at, len(names))))
        at = np.flatnonzero(inside & (since % 64 == 0))
        closed = np.append(np.flatnonzero((since % 64 == 0) | ~inside), len(names))
        found.append((at + offset, closed[np.searchsorted(closed, at, "right")] - at, names[at]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return tuple(np.concatenate(x) for x in zip(*found))


def _pack(names: np.ndarray) -> bytes:
    return names.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpack(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // 6, 8), np.uint8)
    wide[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return wide.view("<u8").ravel()


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` (bytes) in the order of their suffixes, compared
    over ``depth`` bytes at least."""
    n = len(text)
    symbols = np.append(text.astype(np.int16) + 1, 0)  # an end smaller than any byte
    steps = np.sign(np.diff(symbols))
    nearest = np.where(steps != 0, np.arange(n), n - 1)
    smaller = np.append(steps[np.minimum.accumulate(nearest[::-1])[::-1]] > 0, True)

    # Stage one: sort the suffixes smaller than their successor, eight bytes at
    # a time; only those still equal go on.
    words = np.append(text, np.zeros(depth + 16, np.uint8)).astype(np.uint64)
    for span in (1, 2, 4):
        words = (words[:-span] << np.uint64(8 * span)) | words[span:]
    order = np.flatnonzero(smaller[:n])
    order = order[np.argsort(words[order], kind="stable")]
    tied, level = np.append(False, words[order[1:]] == words[order[:-1]]), 8
    while tied.any() and level < depth + 1:
        places = np.flatnonzero(tied | np.append(tied[1:], False))
        group = np.cumsum(~tied)[places]
        key = words[np.minimum(order[places] + level, len(words) - 1)]
        inner = np.lexsort((key, group))
        order[places] = order[places][inner]
        key = key[inner]
        tied[places] &= np.append(False, key[1:] == key[:-1])
        level += 8

    # Stage two: scan the buckets of first symbols upwards; a scanned suffix puts
    # its predecessor, if that is the larger of the two, next in its bucket.
    sorted_part = np.searchsorted(symbols[order], np.arange(258))
    induced: list[list[np.ndarray]] = [[] for _ in range(258)]
    out = []

    def induce(scanned: np.ndarray, symbol: int) -> np.ndarray:
        before = scanned[scanned > 0] - 1
        before = before[~smaller[before]]
        first = symbols[before]
        ranked = np.argsort(first, kind="stable")
        first, before = first[ranked], before[ranked]
        cuts = np.append(np.flatnonzero(np.append(True, first[1:] != first[:-1])), len(first)) if len(first) else [0]
        again = before[:0]
        for a, b in zip(cuts, cuts[1:]):
            if first[a] == symbol:
                again = before[a:b]
            else:
                induced[first[a]].append(before[a:b])
        return again

    induce(np.array([n]), 0)
    for symbol in np.unique(symbols[:n]).tolist():
        scanned = np.concatenate(induced[symbol]) if induced[symbol] else order[:0]
        while len(scanned):
            out.append(scanned)
            scanned = induce(scanned, symbol)
        scanned = order[sorted_part[symbol]:sorted_part[symbol + 1]]
        out.append(scanned)
        induce(scanned, symbol)
    return np.concatenate(out) if out else order


def _earlier(text: np.ndarray, starts: np.ndarray, windows: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each run, a mask of its windows that a smaller document holds."""
    run_of = np.repeat(np.arange(len(starts)), windows)
    window = np.arange(len(run_of)) - np.repeat(np.cumsum(windows) - windows, windows)
    at = starts[run_of] + window
    run_at = np.full(len(text), -1)
    run_at[at] = run_of
    order = suffix_array(text, LENGTH)
    order = order[run_at[order] >= 0]
    same = np.ones(len(order) - 1, bool)  # neighbours with a common prefix of LENGTH bytes
    for k in range(LENGTH):
        live = np.flatnonzero(same)
        same[live] = text[order[live] + k] == text[order[live + 1] + k]
    first = np.append(0, np.flatnonzero(~same) + 1)
    doc = docs[run_at[order]]
    least = np.repeat(np.minimum.reduceat(doc, first), np.diff(np.append(first, len(order))))
    late = order[doc > least]
    masks = np.zeros(len(starts), np.uint64)
    np.bitwise_or.at(masks, run_at[late], np.uint64(1) << (late - starts[run_at[late]]).astype(np.uint64))
    return masks


class _Batch:
    """Texts of one batch in the order of their ids, and their runs."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by("doc_id")
        self.docs = rows.column("doc_id").to_numpy()
        self.bodies = [x or b"" for x in rows.column("body").to_pylist()]
        self.text = np.frombuffer(b"".join(self.bodies), np.uint8)
        self.ends = np.cumsum([len(x) for x in self.bodies], dtype=np.int64)
        self.starts, self.windows, self.names = _runs(self.text, self.ends)
        self.doc_of = self.docs[np.searchsorted(self.ends, self.starts, "right")]


    def crowded(self) -> tuple[np.ndarray, np.ndarray]:
        """Names with more than ``FEW`` different runs, and how many.  Runs with the
        same length and the same bytes at both ends count as equal."""
        names, counts = np.unique(self.names, return_counts=True)
        names = names[counts > FEW]
        if not len(names):
            return names, np.zeros(0, "<i4")
        runs = np.flatnonzero(names[np.minimum(np.searchsorted(names, self.names), len(names) - 1)] == self.names)
        start, sign = self.starts[runs], self.windows[runs].astype(np.uint64)
        for k in range(8):
            for at in (start + k, start + self.windows[runs] + LENGTH - 2 - k):
                sign = sign * _B + _BYTE[self.text[at]]
        order = np.lexsort((sign, self.names[runs]))
        own, sign = self.names[runs][order], sign[order]
        own = own[np.append(True, (own[1:] != own[:-1]) | (sign[1:] != sign[:-1]))]
        names, counts = np.unique(own, return_counts=True)
        return names[counts > FEW], counts[counts > FEW].astype("<i4")


def _shared(held: list[np.ndarray], crowded: list[np.ndarray], runs: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For each batch, the names it holds that occur twice in ``held``, and those of
    them with too many different runs for one suffix array.  Each name is looked at
    once per batch that holds it, so the work follows the text and not its square."""
    names, place, counts = np.unique(np.concatenate(held), return_inverse=True, return_counts=True)
    most = counts * FEW  # different runs of each name, at most
    for own, n in zip(crowded, runs):
        most[np.searchsorted(names, own)] += n
    shared = counts > 1
    overfull = shared & (most > SORTED_BYTES // LENGTH)
    places = [np.unique(x) for x in np.split(place, np.cumsum([len(x) for x in held])[:-1])]
    return [names[x[shared[x]]] for x in places], [names[x[overfull[x]]] for x in places]


def _masks(firsts: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Bits of ``windows`` windows (1 to 64) from number ``firsts`` on."""
    return (np.uint64(2**64 - 1) >> (64 - windows).astype(np.uint64)) << firsts.astype(np.uint64)


def _by_part(names: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    part = (names % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
        if len(rows):
            yield int(part[rows[0]]), rows


def removed_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``doc_id``, ``n_bytes``, ``spans`` (``start`` and ``end`` in bytes of each
    maximal removed run, judged on the whole input) and ``kept``, the remaining
    bytes in order.  A NULL text is empty; rows with a NULL id are left out;
    rows that repeat an id are one document to each other."""
    rows = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("body"))
    size = rows.agg(F.coalesce(F.sum(F.octet_length("body")), F.lit(0))).first()[0]
    batches, parts = size // BATCH_BYTES + 1, size // PART_BYTES + 1
    texts = rows.withColumn("batch", F.pmod(F.xxhash64("doc_id"), F.lit(batches)).cast("int")).repartition("batch")

    def report(group: pa.Table) -> pa.Table:
        b = _Batch(group)
        order = np.argsort(b.names, kind="stable")  # runs of one name stay in the order of their documents
        names, doc_of = b.names[order], b.doc_of[order]
        names = names[np.append(np.ones(min(1, len(names)), bool), (names[1:] != names[:-1]) | (doc_of[1:] != doc_of[:-1]))]
        names = names[np.append(np.ones(min(2, len(names)), bool), names[2:] != names[:-2])]  # twice says that two documents hold it
        own = group.column("batch")[0].as_py()
        crowded, runs = b.crowded()
        part = crowded % np.uint64(parts)
        found = [(p, own, _pack(names[r]), _pack(crowded[part == p]), runs[part == p].tobytes()) for p, r in _by_part(names, parts)]
        kinds = (pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary())
        return pa.table([pa.array(c, t) for c, t in zip(zip(*found) if found else [[]] * 5, kinds)],
                        ["part", "batch", "names", "crowded", "runs"])

    def compare(group: pa.Table) -> pa.Table:
        held, crowded = ([_unpack(x) for x in group.column(c).to_pylist()] for c in ("names", "crowded"))
        runs = [np.frombuffer(x, "<i4") for x in group.column("runs").to_pylist()]
        replies = [pa.array([_pack(x) for x in found], pa.binary()) for found in _shared(held, crowded, runs)]
        return pa.table([group.column("batch"), *replies], ["batch", "names", "overfull"])

    def send(group: pa.Table, replies: pa.Table) -> pa.Table:
        out: dict[str, list] = {c: [] for c in ("part", "batch", "runs", "docs", "firsts", "windows", "names", "body")}
        if group.num_rows and replies.num_rows:
            b, own = _Batch(group), group.column("batch")[0].as_py()
            shared = np.sort(np.concatenate([_unpack(x) for x in replies.column("names").to_pylist()]))
            spot = np.minimum(np.searchsorted(shared, b.names), max(len(shared) - 1, 0))
            runs = np.flatnonzero(shared[spot] == b.names) if len(shared) else np.zeros(0, np.int64)
            seen: dict[bytes, int] = {}
            windows_seen: dict[bytes, int] = {}
            overfull = set(np.concatenate([_unpack(x) for x in replies.column("overfull").to_pylist()]).tolist())
            fresh, known = [], []  # run, its first window meant, number of windows, name
            whole = b.text.tobytes()
            for r, a, n, doc, name in zip(runs.tolist(), b.starts[runs].tolist(), b.windows[runs].tolist(), b.doc_of[runs].tolist(), b.names[runs].tolist()):
                # Documents come in the order of their ids: a run seen before is a smaller one's, or this one's.
                if seen.setdefault(whole[a:a + n + LENGTH - 1], doc) != doc:
                    known.append((r, 0, n, name))
                elif name not in overfull:
                    fresh.append((r, 0, n, name))
                else:
                    for k in range(n):
                        window = whole[a + k:a + k + LENGTH]
                        first = windows_seen.setdefault(window, doc)
                        (fresh if first == doc else known).append((r, k, 1, xxhash.xxh64_intdigest(window) >> 16))
            r, firsts, windows, names = (np.array(x, t) for x, t in zip(zip(*fresh) if fresh else [[]] * 4, (np.int64, np.int64, np.int64, np.uint64)))
            starts = b.starts[r] + firsts
            for p, rows in _by_part(names, parts):
                body = b"".join([whole[a:a + n + LENGTH - 1] for a, n in zip(starts[rows].tolist(), windows[rows].tolist())])
                for c, v in zip(out, (p, own, r[rows].astype("<i4").tobytes(), b.doc_of[r[rows]].astype("<i8").tobytes(), firsts[rows].astype("u1").tobytes(),
                                      windows[rows].astype("u1").tobytes(), _pack(names[rows]), body)):
                    out[c].append(v)
            if known:  # settled here; a part of its own returns it
                r, firsts, windows, _ = zip(*known)
                for c, v in zip(out, (-1 - own, own, np.array(r, "<i4").tobytes(), b"", bytes(firsts), bytes(windows), b"", b"")):
                    out[c].append(v)
        return pa.table({c: pa.array(v, pa.int32() if c in ("part", "batch") else pa.binary()) for c, v in out.items()})

    def search(group: pa.Table) -> pa.Table:
        def column(name: str, kind: str) -> np.ndarray:
            return np.frombuffer(b"".join(group.column(name).to_pylist()), kind)

        windows, firsts = column("windows", "u1").astype(np.int64), column("firsts", "u1")
        cuts = np.cumsum([len(x) // 4 for x in group.column("runs").to_pylist()])

        def reply(masks: np.ndarray) -> pa.Table:
            return pa.table([group.column("batch"), group.column("runs"), pa.array([m.tobytes() for m in np.split(masks, cuts[:-1])], pa.binary())],
                            ["batch", "runs", "masks"])

        if group.column("part")[0].as_py() < 0:
            return reply(_masks(firsts, windows))

        doc_of, body = column("docs", "<i8"), column("body", "u1")
        names = np.concatenate([_unpack(x) for x in group.column("names").to_pylist()])
        sizes = windows + LENGTH - 1
        ends = np.cumsum(sizes)

        # Equal runs are compared once, as the smallest document's; larger ones lose all of it.
        whole, slot, number = body.tobytes(), {}, np.zeros(len(names), np.int64)
        for i, (a, b) in enumerate(zip((ends - sizes).tolist(), ends.tolist())):
            number[i] = slot.setdefault(whole[a:b], len(slot))
        order = np.lexsort((doc_of, number))
        leads = order[np.append(True, number[order[1:]] != number[order[:-1]])]
        least = doc_of[leads][number]
        masks = np.where(doc_of > least, np.uint64(2**64 - 1), np.uint64(0))

        # Only names with different runs are left to sort, in texts of bounded size.
        order = leads[np.argsort(names[leads], kind="stable")]
        same = names[order[1:]] == names[order[:-1]]
        order = order[np.append(False, same) | np.append(same, False)]
        ordered, filled = names[order], np.cumsum(sizes[order])
        found = np.zeros(len(names), np.uint64)
        a = 0
        while a < len(order):
            b = int(np.searchsorted(filled, (filled[a - 1] if a else 0) + SORTED_BYTES))
            b = max(int(np.searchsorted(ordered, ordered[b])), int(np.searchsorted(ordered, ordered[a], "right"))) if b < len(order) else len(order)
            chosen, a = order[a:b], b
            stops = np.cumsum(sizes[chosen])
            source = np.repeat(ends[chosen] - stops, sizes[chosen]) + np.arange(stops[-1])
            found[chosen] = _earlier(body[source], stops - sizes[chosen], windows[chosen], doc_of[chosen])
        masks |= found[leads[number]] * (doc_of == least)
        return reply((masks << firsts.astype(np.uint64)) & _masks(firsts, windows))

    def cut(group: pa.Table, found: pa.Table) -> pa.Table:
        b = _Batch(group)
        gone = np.zeros(len(b.text) + 1, np.int32)
        runs = np.frombuffer(b"".join(found.column("runs").to_pylist()), "<i4")
        masks = np.frombuffer(b"".join(found.column("masks").to_pylist()), np.uint64)
        bits = np.unpackbits(masks.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        row, window = np.nonzero(bits)
        inside = window < b.windows[runs[row]]
        at = b.starts[runs[row[inside]]] + window[inside]
        np.add.at(gone, at, 1)
        np.add.at(gone, at + LENGTH, -1)
        gone = np.cumsum(gone[:-1]) > 0
        spans, kept = [], []
        for a, e in zip(np.append(0, b.ends[:-1]).tolist(), b.ends.tolist()):
            own = gone[a:e]
            edges = np.flatnonzero(np.diff(own, prepend=False, append=False)).tolist() if own.any() else []
            spans.append([{"start": s, "end": t} for s, t in zip(edges[::2], edges[1::2])])
            kept.append(b.text[a:e][~own].tobytes() if edges else b.text[a:e].tobytes())
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.table([pa.array(b.docs), pa.array([len(x) for x in b.bodies], pa.int64()), pa.array(spans, kind), pa.array(kept, pa.binary())],
                        ["doc_id", "n_bytes", "spans", "kept"])

    held = texts.groupBy("batch").applyInArrow(report, "part int, batch int, names binary, crowded binary, runs binary")
    shared = held.groupBy("part").applyInArrow(compare, "batch int, names binary, overfull binary")
    runs = texts.groupBy("batch").cogroup(shared.groupBy("batch")) \
        .applyInArrow(send, "part int, batch int, runs binary, docs binary, firsts binary, windows binary, names binary, body binary")
    found = runs.groupBy("part").applyInArrow(search, "batch int, runs binary, masks binary")
    return texts.groupBy("batch").cogroup(found.groupBy("batch")) \
        .applyInArrow(cut, "doc_id bigint, n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept binary")
