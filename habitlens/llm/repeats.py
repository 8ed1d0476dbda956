"""Which windows of each document also start in an earlier document, over a whole corpus.

A window is a fixed number of neighbouring items: bytes or words. Each window has an
anchor, the smallest hash of the short runs inside it, so equal windows have equal
anchors wherever they stand. First the blocks learn which anchors more than one document
holds. Then only text around those goes to the bucket that owns the anchor, each distinct
piece once per block. There an index finds each window's first owner, and the answers
return to the blocks. Around an anchor with very much text, each window goes by its own
hash instead: equal windows still meet, but the text spreads over all buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from habitlens.llm import blocks as B
from habitlens.llm.text import Hasher, gram_starts, mix, ranges

# With the windows around it, a run of bytes stays within what the index sorts in four doublings.
_LONGEST_RUN = 31
# A bucket's pieces are looked through in this many parts, each small enough for the processor's cache.
_PARTS = 8
_STRETCH = 1 << 14
_MOST_RUNS = 1 << 13


@dataclass
class Pieces:
    """Distinct texts with the smallest and largest id of the documents that hold them."""

    items: np.ndarray
    length: np.ndarray
    least: np.ndarray
    most: np.ndarray


    def of(self, which: np.ndarray) -> Pieces:
        start = np.cumsum(self.length) - self.length
        return Pieces(self.items[ranges(start[which], self.length[which])], self.length[which], self.least[which], self.most[which])


@dataclass
class Runs:
    """Neighbouring windows with one anchor: the first window, their number and the document."""

    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    doc: np.ndarray

    def keep(self, which: np.ndarray) -> Runs:
        return Runs(self.start[which], self.count[which], self.anchor[which], self.doc[which])


def _minima(hashed: Hasher, window: int, short: int) -> np.ndarray:
    """The smallest hash of ``short`` items within each window, a cache-sized stretch at a time."""
    reach, n = window - short + 1, len(hashed.sums) - 1
    out = np.zeros(max(0, n - window + 1), np.uint64)
    for begin in range(0, len(out), _STRETCH):
        stop = min(len(out), begin + _STRETCH)
        least, width = hashed.runs(short, begin, stop + reach - 1), 1
        while width < reach:
            step = min(width, reach - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        out[begin:stop] = least
    return out


def anchored_runs(hashed: Hasher, first: np.ndarray, window: int, short: int) -> Runs:
    """All windows of all documents. ``first`` has each document's first item and the end."""
    least = _minima(hashed, window, short)
    fits = gram_starts(first, window)[:len(least)]
    new, last = fits.copy(), fits.copy()
    new[1:] &= (least[1:] != least[:-1]) | ~fits[:-1]
    last[:-1] &= new[1:] | ~fits[1:]
    begin = np.flatnonzero(new)
    count = np.flatnonzero(last) + 1 - begin
    parts = -(-count // _LONGEST_RUN)
    skip = _LONGEST_RUN * ranges(np.zeros(len(parts), np.int64), parts)
    begin, count = np.repeat(begin, parts) + skip, np.minimum(np.repeat(count, parts) - skip, _LONGEST_RUN)
    return Runs(begin, count, mix(least[begin]), np.searchsorted(first, begin, "right") - 1)


def _grouped(keys: np.ndarray, *more: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal keys together, and where each group starts in it."""
    order = np.lexsort((*more, keys)) if more else np.argsort(keys, kind="stable")
    new = np.ones(len(order), bool)
    if len(order):
        new[1:] = np.any([k[order][1:] != k[order][:-1] for k in (keys, *more)], axis=0)
    return order, np.flatnonzero(new)


def _brief(row: np.ndarray) -> list[np.ndarray]:
    """Items for sending. Words, unlike bytes, are long and recur: each distinct one is sent once, with numbers in their place."""
    if row.dtype == np.uint8:
        return [row]
    distinct, which = np.unique(row, return_inverse=True)
    return [np.diff(distinct, prepend=np.uint64(0)), which.astype(np.uint32)]


def _full(sent: list[np.ndarray]) -> np.ndarray:
    """The items that ``_brief`` was given."""
    return sent[0] if len(sent) == 1 else np.cumsum(sent[0], dtype=np.uint64)[sent[1]]


def first_owners(stored: DataFrame, items: Callable[[B.Block], tuple[np.ndarray, np.ndarray]], width: int, short: int,
                 owners: Callable[[Pieces], np.ndarray], folder: str) -> tuple[DataFrame, Callable[[B.Block], np.ndarray]]:
    """Blocks with answers, and a function that marks a block's covered items.

    ``items`` gives a block's items in a row and the first one of each document.
    ``owners`` gets the distinct pieces around shared anchors and returns, window by
    window, the smallest id among the pieces that hold it. An item is covered if it lies
    in a window that also starts in a document with a smaller id.
    """
    buckets, most_runs = B.bucket_count(stored), _MOST_RUNS

    def runs(block: B.Block) -> tuple[np.ndarray, Hasher, Runs, np.ndarray]:
        row, first = items(block)
        return row, (hashed := Hasher(row)), anchored_runs(hashed, first, width, short), first

    def send_anchors(block: B.Block) -> Iterator[tuple[int, bytes]]:
        found = runs(block)[2]
        order, at = _grouped(found.anchor)
        doc = found.doc[order]
        several = doc[at] != doc[np.append(at[1:], len(order)) - 1] if len(at) else np.zeros(0, bool)
        return B.send_counts(found.anchor[order][at], np.where(several, np.diff(at, append=len(order)), 1).astype(np.uint32), buckets)

    def shared(sent: list[bytes]) -> list[bytes]:
        _, totals, places = B.total_counts(sent)
        level = (totals > 1).astype(np.uint8) + (totals > most_runs)
        return [B.pack(level[at].astype(np.uint8)) for at in places]

    def recurring(block: B.Block, hashed: Hasher, found: Runs) -> Runs:
        _, where = np.unique(found.anchor, return_inverse=True)
        level = B.answers(block, "anchors", np.uint8)[where]
        if not (level > 1).any():
            return found.keep(level > 0)
        rest, hot = found.keep(level == 1), found.keep(level > 1)
        start = ranges(hot.start, hot.count)
        return Runs(np.concatenate([rest.start, start]), np.concatenate([rest.count, np.ones_like(start)]),
                    np.concatenate([rest.anchor, mix(hashed(start, start + width))]), np.concatenate([rest.doc, np.repeat(hot.doc, hot.count)]))

    def pieces(hashed: Hasher, found: Runs) -> tuple[np.ndarray, np.ndarray]:
        return _grouped(found.anchor, hashed(found.start, found.start + found.count + width - 1))

    def send_pieces(block: B.Block) -> Iterator[tuple[int, bytes]]:
        row, hashed, found, first = runs(block)
        found = recurring(block, hashed, found)
        order, at = pieces(hashed, found)
        if not len(order):
            return
        ids, one = block.ids[found.doc[order]], found.keep(order[at])
        least, most, length = np.minimum.reduceat(ids, at), np.maximum.reduceat(ids, at), one.count + width - 1
        edge = B.by_bucket(one.anchor, buckets * _PARTS)
        for b in range(buckets):
            inner = edge[b * _PARTS:(b + 1) * _PARTS + 1]
            own = slice(inner[0], inner[-1])
            if inner[-1] > inner[0]:
                yield b, B.pack(np.diff(inner).astype(np.uint32), length[own].astype(np.uint16), least[own], most[own], *_brief(row[ranges(one.start[own], length[own])]))

    def answer(sent: list[bytes]) -> list[bytes]:
        parts = [B.unpack(x) for x in sent]
        part = np.concatenate([np.repeat(np.arange(_PARTS), p[0]) for p in parts])
        length, least, most = (np.concatenate(x) for x in zip(*(p[1:4] for p in parts)))
        row = np.concatenate([_full(p[4:]) for p in parts])
        length = length.astype(np.int64)
        start = np.cumsum(length) - length
        order, at = _grouped(Hasher(row)(start, start + length))
        one = order[at]
        windows = length[one] - width + 1
        begin = np.cumsum(windows) - windows
        least, most, found = np.minimum.reduceat(least[order], at), np.maximum.reduceat(most[order], at), np.empty(int(windows.sum()), np.int64)
        for own in (np.flatnonzero(part[one] == i) for i in range(_PARTS)):  # equal windows have equal anchors, so they share a part
            if len(own):
                found[ranges(begin[own], windows[own])] = owners(Pieces(row[ranges(start[one[own]], length[one[own]])], length[one[own]], least[own], most[own]))
        group = np.empty(len(order), np.int64)
        group[order] = np.repeat(np.arange(len(at)), np.diff(at, append=len(order)))
        cut = np.cumsum([len(p[1]) for p in parts])
        return [B.pack(found[ranges(begin[g], windows[g])]) for g in np.split(group, cut[:-1])]

    anchored = B.exchange(stored, send_anchors, shared, folder, "anchors")
    owned = B.exchange(anchored, send_pieces, answer, folder, "owners")

    def covered(block: B.Block) -> np.ndarray:
        row, hashed, found, _ = runs(block)
        found = recurring(block, hashed, found)
        order, at = pieces(hashed, found)
        owner, count = B.answers(block, "owners"), found.count[order]
        size = np.diff(at, append=len(order))
        begin = np.cumsum(count[at]) - count[at]
        window = ranges(found.start[order], count)
        earlier = owner[ranges(np.repeat(begin, size), count)] < np.repeat(block.ids[found.doc[order]], count)
        change = np.zeros(len(row) + 1, np.int64)
        change[:len(row)] += np.bincount(window[earlier], minlength=len(row))[:len(row)]
        change += np.bincount(window[earlier] + width, minlength=len(row) + 1) * -1
        return np.cumsum(change)[:-1] > 0

    return owned, covered
