"""Whole batches of text as numpy arrays: words, hashes and n-grams without a Python loop.

A batch of documents is one byte array plus the end of each document in it. Words are
runs of bytes other than ASCII white space, and never cross a document's end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BYTE = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 0x9E3779B97F4A7C15 | 5
_BACK = pow(_STEP, -1, 2**64)
_PART = 1 << 15


def _table(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``."""
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


# A power is the product of one within a part and one of whole parts, so these small tables do for 2**32 items.
_UP, _DOWN = ((_table(base, _PART), _table(pow(base, _PART, 2**64), 1 << 17)) for base in (_STEP, _BACK))


def utf8(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in a row, and where each text ends. NULL counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(0, np.int64)
    _, at, data = texts.buffers()
    at = np.frombuffer(at, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    return data, at[1:] - at[0]


def cuts(ends: np.ndarray, size: int) -> np.ndarray:
    """Document numbers at which to cut a batch into runs of about ``size`` bytes, 0 and the last included."""
    group = (ends - 1).clip(0) // size
    return np.concatenate([np.flatnonzero(np.diff(group, prepend=-1)), [len(ends)]])


def slices(batches: Iterator[pa.RecordBatch], size: int = 1 << 20) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Ids (first column), bytes and ends of the texts (second column), about ``size`` bytes at a time."""
    for batch in batches:
        data, ends = utf8(batch.column(1))
        at = cuts(ends, size)
        for a, b in zip(at, at[1:]):
            begin = int(ends[a - 1]) if a else 0
            yield batch.column(0)[a:b], data[begin:ends[b - 1]], ends[a:b] - begin


@dataclass
class Words:
    """Byte range of every word, and the first word of every document (one more at the end)."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def per_doc(self) -> np.ndarray:
        return np.diff(self.first)

    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.per_doc())


def find_words(data: np.ndarray, ends: np.ndarray, gap: np.ndarray = SPACE) -> Words:
    """The runs of bytes that ``gap`` does not mark."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~gap[data]
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    cuts = ends[(ends > 0) & (ends < len(data))]
    opens[cuts] = inside[cuts + 1]
    closes[cuts - 1] = inside[cuts]
    start = np.flatnonzero(opens)
    return Words(start, np.flatnonzero(closes) + 1, np.searchsorted(start, np.concatenate([[0], ends])))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Hasher:
    """64-bit hashes of any ranges of one array of bytes or hashes, from one running sum."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        for at in range(0, len(data), _PART):
            part = data[at:at + _PART]
            own = (_BYTE[part] if data.dtype == np.uint8 else part) * _UP[0][:len(part)]
            own *= _UP[1][at // _PART]
            own[:1] += self.sums[at:at + 1]
            np.cumsum(own, out=self.sums[at + 1:at + 1 + len(part)])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        sums = (self.sums[end] - self.sums[start]) * _DOWN[0][start & (_PART - 1)] * _DOWN[1][start // _PART]
        return mix(sums + (end - start).astype(np.uint64))

    def runs(self, k: int, begin: int = 0, stop: int | None = None) -> np.ndarray:
        """The hash of the ``k`` items from each place on, as far as they fit."""
        stop = max(begin, len(self.sums) - k if stop is None else stop)
        sums = self.sums[begin + k:stop + k] - self.sums[begin:stop]
        for part in range(begin // _PART, -(-stop // _PART)):
            a, b = max(begin, part * _PART), min(stop, (part + 1) * _PART)
            own = sums[a - begin:b - begin]
            own *= _DOWN[0][a - part * _PART:b - part * _PART]
            own *= _DOWN[1][part]
        return mix(sums + np.uint64(k))


def grams(h: np.ndarray, k: int) -> np.ndarray:
    """One hash for each run of ``k`` neighbouring hashes; document ends are the caller's matter."""
    n = max(0, len(h) - k + 1)
    out = h[:n] + np.uint64(k)
    for j in range(1, k):
        out = (out ^ (out >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + h[j:j + n]
    return mix(out)


def gram_starts(first: np.ndarray, k: int) -> np.ndarray:
    """True for each item from which ``k`` items of the same document follow, itself included."""
    fits = np.ones(first[-1], bool)
    for j in range(1, k):
        last = first[1:] - j
        fits[last[last >= first[:-1]]] = False
    return fits


def ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All indices of the given ranges, one range after another."""
    total = int(length.sum())
    shift = np.repeat(start - (np.cumsum(length) - length), length)
    return np.arange(total) + shift


def doc_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of the values of each document, 0 where it has none."""
    total = np.concatenate([np.zeros(1, values.dtype if values.dtype.kind == "f" else np.int64), np.cumsum(values)])
    return total[first[1:]] - total[first[:-1]]
