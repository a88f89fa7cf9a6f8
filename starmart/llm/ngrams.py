"""Hash the words and word shingles of many texts at once, without a Python
object per word.

Texts are UTF-8 bytes in which A-Z count as a-z; words are what stands between
gaps, by default ASCII white space.  A word's hash is a polynomial over its
bytes, taken from running sums over all texts at hand, so the work per byte is
a few array operations whatever the length of texts and words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64)
_CODES[65:91] = _CODES[97:123]


def byte_set(members: bytes) -> np.ndarray:
    """A table that says of each byte value whether it is one of ``members``."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


BLANK = byte_set(b" \t\n\v\f\r")


class Words(NamedTuple):
    """The words of several texts, laid end to end in ``data``."""

    data: np.ndarray  # bytes
    start: np.ndarray  # of each word in ``data``
    stop: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # each text's first word; at the end, the number of words


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64."""
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(n - 1, base, np.uint64))) for base in (BASE, pow(BASE, -1, 2**64)))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits, one to one."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def in_pieces(texts: pa.Array, size: int = 1 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """``texts`` in runs of some ``size`` bytes (at least one text): the place of
    the first, and the texts, NULL as empty."""
    run, held, first = [], 0, 0
    for i, text in enumerate(texts):
        run.append((text.as_py() or "").encode("utf-8", "surrogatepass"))
        held += len(run[-1])
        if held >= size:
            yield first, run
            run, held, first = [], 0, i + 1
    if run:
        yield first, run


def words(texts: list[bytes], gaps: np.ndarray = BLANK) -> Words:
    """All words of ``texts``, parted by the bytes in ``gaps`` (line feeds among them)."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    edge = np.flatnonzero(np.diff(gaps[data], prepend=True))
    start, stop = edge[::2], edge[1::2]
    power, inverse = _powers(1 << max(20, len(data).bit_length()))
    sums = np.append(np.uint64(0), np.cumsum(_CODES[data] * power[:len(data)]))
    first = np.append(0, np.searchsorted(start, np.cumsum([len(t) + 1 for t in texts])))
    return Words(data, start, stop, mix((sums[stop] - sums[start]) * inverse[start]), first)


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """The distinct shingles of ``size`` words of every text as sorted hashes.  A
    text of fewer words has one, all its words; one without words has none."""
    found = words(texts)
    n = max(0, len(found.hashes) - size + 1)
    shingles = np.zeros(n, np.uint64)
    for k in range(size):
        shingles = shingles * np.uint64(BASE) + found.hashes[k:k + n]
    shingles, sets = mix(shingles), []
    for a, b in zip(found.first, found.first[1:]):
        if b - a >= size:
            sets.append(np.unique(shingles[a:b - size + 1]))
        else:
            whole = np.full(min(1, b - a), b - a, np.uint64)
            for word in found.hashes[a:b]:
                whole = whole * np.uint64(BASE) + word
            sets.append(mix(whole))
    return sets
