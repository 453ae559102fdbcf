"""Words of Arrow text columns as 64-bit hashes, computed with numpy over whole batches.

A word is a maximal run of bytes other than space and 0x09-0x0D, with A-Z lower-cased. Word hashes
are polynomial hashes over a fixed random byte table, finished with a bit mixer, so equal words
have equal hashes in every task and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

PIECE = 1 << 18
_BASE = 0x9E3779B97F4A7C15
EXACT = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LOWER = EXACT.copy()
LOWER[65:91] = EXACT[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (a one-to-one mapping)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 2**64)
    steps = [np.full(n, b, np.uint64) for b in (_BASE, inverse)]
    for s in steps:
        s[0] = 1
        np.multiply.accumulate(s, out=s)
    return steps[0], steps[1]


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each starts (one more entry than texts). Null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, at, data = texts.buffers()
    offsets = np.frombuffer(at, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray = EXACT) -> np.ndarray:
    """Hash of each span of ``data``; spans are in order and don't overlap."""
    out = np.zeros(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + PIECE)))
        first, last = int(starts[at]), int(ends[to - 1])
        up, down = _powers(max(PIECE * 2, 1 << (last - first).bit_length()))
        sums = np.zeros(last - first + 1, np.uint64)
        np.cumsum(table[data[first:last]] * up[:last - first], out=sums[1:])
        a, b = starts[at:to] - first, ends[at:to] - first
        out[at:to] = mix((sums[b] - sums[a]) * down[a] + (b - a).astype(np.uint64))
        at = to
    return out


def word_spans(texts: pa.Array, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts, start and end of every word, and the number of words before each text.
    ``between`` marks the byte values that separate words."""
    data, cuts = utf8(texts)
    word = ~between[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[cuts] = True
    first, last = word & edge[:-1], word & edge[1:]
    first[1:] |= word[1:] & ~word[:-1]
    last[:-1] |= word[:-1] & ~word[1:]
    starts = np.flatnonzero(first)
    return data, starts, np.flatnonzero(last) + 1, np.searchsorted(starts, cuts)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of every text in order, and the number of words before each text."""
    data, starts, ends, cuts = word_spans(texts)
    return span_hashes(data, starts, ends, LOWER), cuts


def slices(texts: pa.Array, most: int = 8 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of ``texts`` of at most ``most`` bytes each, or of one text."""
    _, cuts = utf8(texts)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(cuts, cuts[at] + most, "right")) - 1)
        yield at, min(to, len(texts))
        at = to


def ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n words from each position on, across the whole array; the last n - 1 positions
    are left out. Callers skip those that reach into the next text."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    total = np.full(len(words) - n + 1, n, np.uint64)
    for k in range(n):
        total = total * np.uint64(_BASE) + words[k:len(words) - n + 1 + k]
    return mix(total)


def shingle_sets(words: np.ndarray, offsets: np.ndarray, n: int) -> list[np.ndarray]:
    """The sorted distinct n-word shingles of each text; a text of fewer words has its whole
    sequence as its one shingle, and a text without words has none."""
    grams = ngrams(words, n)
    out = []
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        if b - a >= n:
            s = np.sort(grams[a:b - n + 1])
            out.append(s[np.concatenate(([True], s[1:] != s[:-1]))])
        else:
            out.append(ngrams(words[a:b], b - a) if b > a else np.zeros(0, np.uint64))
    return out
