"""A run-length index of many short texts that repeat each other.

The Burrows-Wheeler transform of repetitive text has few runs of equal symbols. The index
stores only runs, with the text position at both ends of each, and matches a pattern by
stepping from run to run. All patterns are streamed side by side, so a step is a few
numpy operations.
"""

from __future__ import annotations

import numpy as np

from habitlens.llm.text import ranges


def _order(keys: np.ndarray) -> np.ndarray:
    """Stable order of keys that are not negative. Small keys are sorted together with their place, which is faster."""
    bits = len(keys).bit_length()
    if not len(keys) or int(keys.max()) >> (63 - bits):
        return np.argsort(keys, kind="stable")
    return np.sort((keys.astype(np.int64) << bits) | np.arange(len(keys))) & ((1 << bits) - 1)


def _ranks(keys: np.ndarray) -> np.ndarray:
    """The place of each key among the distinct keys, from 0."""
    order = _order(keys)
    new = np.empty(len(keys), np.int64)
    ordered = keys[order]
    new[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
    return new


class RunIndex:
    """Index of byte texts in a row. Matches are followed to a length of ``window``."""

    def __init__(self, items: np.ndarray, length: np.ndarray, window: int):
        n = len(items) + len(length)
        self.window, self.begin = window, np.cumsum(length + 1) - length - 1
        self.text = np.zeros(n + max(window, 64), np.uint16)
        self.text[ranges(self.begin, length)] = items.astype(np.uint16) + 1
        left = np.repeat(self.begin + length, length + 1) - np.arange(n)
        key = np.zeros(n, np.uint64)
        used = np.zeros(257, np.uint64)
        used[1:] = np.cumsum(np.bincount(items, minlength=256) > 0)
        bits = int(used[-1]).bit_length()
        depth = max(1, min((63 - n.bit_length()) // max(1, bits), window - 1))  # the keys fit the fast order
        for j in range(depth):
            key = (key << np.uint64(bits)) | np.where(left > j, used[self.text[j:j + n]], np.uint64(0))
        rank, same = _ranks(key), None
        while depth < max(int(length.max(initial=1)), window):
            if same is None and 2 * depth >= window:
                same = self._pair(rank, left, window - depth)
            rank, depth = _ranks(self._pair(rank, left, depth)), 2 * depth
        self.rows = _order(rank)
        same = same[self.rows]
        self.head = np.flatnonzero(np.concatenate([[True], same[1:] != same[:-1]]))

    def _transform(self) -> None:
        """The runs of the Burrows-Wheeler transform, needed only for matching."""
        n = len(self.rows)
        before = self.text[self.rows - 1]
        before[self.rows == 0] = 0
        new = np.concatenate([[True], before[1:] != before[:-1]])
        self.run, self.run_of = np.flatnonzero(new), np.cumsum(new, dtype=np.int32) - 1
        self.symbol = before[self.run].astype(np.int64)
        size = np.diff(self.run, append=n)
        self.order = np.argsort(self.symbol, kind="stable")
        self.step = np.empty(len(self.run), np.int64)
        self.step[self.order] = np.cumsum(size[self.order]) - size[self.order]
        self.last = self.run + size - 1
        self.by_symbol = self.symbol[self.order] * len(self.run) + self.order
        self.first_at, self.last_at = self.rows[self.run], self.rows[self.last]

    @staticmethod
    def _pair(rank: np.ndarray, left: np.ndarray, shift: int) -> np.ndarray:
        """Keys that order places by what ``rank`` covers here and again ``shift`` items on."""
        on = np.zeros(len(rank), np.int64)
        on[:len(rank) - shift] = rank[shift:] + 1
        return rank * (len(rank) + 2) + np.where(left > shift, on, 0)

    def _common(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many symbols the texts from ``a`` and ``b`` on share, ``most`` at most."""
        out, some, span = np.zeros(len(a), np.int64), np.flatnonzero(most), np.arange(self.window)
        a, b, most = a[some], b[some], most[some]
        x, y = self.text[a[:, None] + span], self.text[b[:, None] + span]
        differ = (x != y) | (x == 0)
        out[some] = np.minimum(np.where(differ.any(1), differ.argmax(1), self.window), most)
        return out

    def stream(self, items: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Matching statistics: for each place of each pattern, how much of the pattern from there on
        (``window`` at most) occurs in one of the texts, and a row of the index where it does."""
        self._transform()
        start = np.cumsum(length) - length
        size, where = np.zeros(len(items), np.int64), np.zeros(len(items), np.int64)
        live = np.argsort(-length, kind="stable")
        row, match, at = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64), self.rows[np.zeros(len(length), np.int64)]
        for back in range(1, int(length.max(initial=0)) + 1):
            live = live[:np.searchsorted(-length[live], -back, "right")]
            place = start[live] + length[live] - back
            c = items[place].astype(np.int64) + 1
            run = self.run_of[row[live]].astype(np.int64)
            lost = np.flatnonzero(self.symbol[run] != c)
            if len(lost):
                mine, want = live[lost], c[lost]
                after = np.searchsorted(self.by_symbol, want * len(self.run) + run[lost])
                best, found = np.full(len(lost), -1), at[mine]
                for side, ends, rows in ((after, self.first_at, self.run), (after - 1, self.last_at, self.last)):
                    near = self.order[side.clip(0, len(self.order) - 1)]
                    fits = (side >= 0) & (side < len(self.order)) & (self.symbol[near] == want)
                    common = np.where(fits, self._common(at[mine], ends[near], match[mine]), -1)
                    better = common > best
                    best, found = np.maximum(best, common), np.where(better, ends[near], found)
                    run[lost[better]], row[mine[better]] = near[better], rows[near[better]]
                at[mine], match[mine] = found, best
            alive = match[live] >= 0
            stepped = self.step[run] + row[live] - self.run[run]
            row[live] = np.where(alive, stepped, 0)
            at[live] = np.where(alive, at[live] - 1, self.rows[0])
            match[live] = np.where(alive, np.minimum(match[live] + 1, self.window), 0)
            size[place], where[place] = match[live], row[live]
        return size, where

    def group_of(self, row: np.ndarray) -> np.ndarray:
        """The number of each row's group: the rows that share ``window`` symbols."""
        return np.searchsorted(self.head, row, "right") - 1

    def window_groups(self) -> np.ndarray:
        """The group of the text from each position on."""
        out = np.empty(len(self.rows), np.int64)
        out[self.rows] = np.repeat(np.arange(len(self.head)), np.diff(self.head, append=len(self.rows)))
        return out
