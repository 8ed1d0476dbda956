"""Packing tokenised documents into training sequences, one document at a time.

The sum-of-squares rule keeps an array with the number of partly filled windows at each
fill level, and puts the next document where the sum of the squared counts grows least.
That keeps the levels varied, so that a well-fitting window is nearly always open.
Each Spark task packs the documents it reads; nothing is shuffled.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from habitlens.llm.text import Hasher, ranges, slices

# How byte-level BPE vocabularies of this family split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def added_tokens(path: str) -> dict[str, int]:
    """The tokens that a tokenizer's JSON file adds to its vocabulary, such as a marker for the end of a text."""
    with open(path, encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file).get("added_tokens", ())}


@lru_cache(2)
def _tokenizer(path: str, added: tuple[tuple[str, int], ...]) -> tuple[tiktoken.Encoding, np.ndarray]:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    known = {**ranks, **{token.encode(): number for token, number in added}}
    size = np.zeros(max(known.values()) + 1, np.int64)
    size[list(known.values())] = [len(token) for token in known]
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=dict(added)), size


def encode(data: np.ndarray, ends: np.ndarray, path: str, added: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all documents in a row, and the number of tokens of each. ``added`` tokens, which
    must not hold blanks, are found in the text too.

    No token spans the place before a single blank that a visible character follows, so
    each distinct piece between such places is tokenised once.
    """
    encoding, size = _tokenizer(path, tuple(added.items()))
    begins = np.concatenate([[0], ends[:-1]])[ends > np.concatenate([[0], ends[:-1]])] if len(ends) else np.zeros(0, np.int64)
    after = data[1:]
    blank = np.flatnonzero((data[:-1] == 32) & ((after > 32) & (after < 127) | (after > 0xC2) & (after < 0xE0)))
    start = np.union1d(blank, begins)
    end = np.append(start[1:], len(data))[:len(start)]
    _, one, which = np.unique(Hasher(data)(start, end), return_index=True, return_inverse=True)
    joined = np.isin(start[one], blank)
    order = np.argsort(~joined, kind="stable")
    one, place = one[order], np.argsort(order)
    n = int(joined.sum())
    text = data[ranges(start[one[:n]], end[one[:n]] - start[one[:n]])].tobytes().decode()
    ids = np.array(encoding.encode(text, allowed_special="all"), np.uint32)
    last = np.searchsorted(np.cumsum(size[ids]), np.cumsum(end[one[:n]] - start[one[:n]])) + 1
    alone = [encoding.encode(data[start[i]:end[i]].tobytes().decode(), allowed_special="all") for i in one[n:]]
    last = np.concatenate([last, len(ids) + np.cumsum([len(x) for x in alone], dtype=np.int64)]).astype(np.int64)
    ids = np.concatenate([ids, *(np.array(x, np.uint32) for x in alone)])
    length = np.diff(last, prepend=0)
    which = place[which]
    total = np.concatenate([[0], np.cumsum(length[which])])
    return ids[ranges((last - length)[which], length[which])], np.diff(total[np.searchsorted(start, ends)], prepend=0)


class LevelPacker:
    """At most ``most_open`` open windows by fill level. A window is a list of pieces: length, document, start, ids and the document's length."""

    def __init__(self, size: int, most_open: int):
        self.size, self.most_open = size, most_open
        self.count = np.zeros(size + 1, np.int64)
        self.open: dict[int, list[list]] = {}

    def level_for(self, length: int) -> int:
        """The level whose use makes the sum of squared counts grow least; 0 opens a window."""
        here, there = self.count[:self.size - length + 1], self.count[length:]
        growth = np.where(here > 0, 2 * (there - here) + 2, np.iinfo(np.int64).max)
        growth[-1] -= here[-1] > 0
        growth[0] = 2 * there[0] + 1
        return len(growth) - 1 - int(np.argmin(growth[::-1]))

    def _put(self, piece: tuple, level: int) -> list | None:
        """Add a piece that fits to a window of ``level``; return the window if that fills it."""
        window = self.open[level].pop() if level else []
        window.append(piece)
        self.count[level] -= level > 0
        if level + piece[0] == self.size:
            return window
        self.count[level + piece[0]] += 1
        self.open.setdefault(level + piece[0], []).append(window)
        return None

    def place(self, piece: tuple) -> Iterator[list]:
        """Add a piece no longer than a window and give the windows that are full now.

        Where a new window would be one too many, the piece is cut to fill the fullest ones.
        """
        length, doc, start, ids, tokens = piece
        while length:
            level = 0 if length == self.size else self.level_for(length)
            take = length
            if not level and length < self.size and self.count.sum() >= self.most_open:
                level = int(np.flatnonzero(self.count)[-1])
                take = min(length, self.size - level)
            if window := self._put((take, doc, start, ids[:take], tokens), level):
                yield window
            length, start, ids = length - take, start + take, ids[take:]

    def drain(self) -> list[tuple]:
        """Close all windows and return their pieces, fullest window first."""
        left = [piece for level in sorted(self.open, reverse=True) for window in self.open[level] for piece in window]
        self.count[:], self.open = 0, {}
        return left


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 1, most_open: int = 4096, added: dict[str, int] | None = None) -> DataFrame:
    """Cut documents into pieces and lay them into sequences of at most ``size`` tokens.

    ``docs`` needs doc_id and text; ``tokenizer`` is a file of BPE ranks that every
    executor can read, and ``added`` holds tokens beyond the ranks by their text. A document is its tokens and then ``end_id``; NULL text is empty.
    Whole windows are cut off a long document first, and the rest is placed by the
    sum-of-squares rule; where that would open more than ``most_open`` windows, the piece is
    cut to fill the fullest. When a task ends, the open windows are joined and cut afresh;
    its last tokens fill sequences of halving lengths. So every sequence has ``size`` tokens or a power of two. ``size`` must be a
    power of two. Repeated rows are packed each for itself.

    Returns a row per piece: doc_id, start, ids (little-endian unsigned 32-bit), length,
    doc_tokens, sequence_id and offset in the sequence.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, number, rows = LevelPacker(size, most_open), TaskContext.get().partitionId() << 32, []

        def lay(window: list) -> None:
            nonlocal number
            for offset, piece in zip(accumulate((p[0] for p in window), initial=0), window):
                rows.append((*piece, number, offset))
            number += 1

        def finish(pieces: list[tuple]) -> None:
            left, goal, window, room = sum(p[0] for p in pieces), size, [], 0
            for length, doc, start, ids, tokens in pieces:
                at = 0
                while at < length:
                    if not room:
                        while goal > left:
                            goal //= 2
                        room = goal
                    take = min(room, length - at)
                    window.append((take, doc, start + at, ids[at:at + take], tokens))
                    at, room, left = at + take, room - take, left - take
                    if not room:
                        lay(window)
                        window = []

        def out() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * 7
            rows.clear()
            length, doc, start, ids, tokens, sequence, offset = columns
            return pa.RecordBatch.from_arrays(
                [pa.array(doc, pa.int64()), pa.array(start, pa.int64()), pa.array([x.tobytes() for x in ids], pa.binary()),
                 *(pa.array(x, pa.int64()) for x in (length, tokens, sequence, offset))],
                ["doc_id", "start", "ids", "length", "doc_tokens", "sequence_id", "offset"])

        for doc_ids, data, ends in slices(batches):
            ids, counts = encode(data, ends, tokenizer, added or {})
            ids, at = ids.astype("<u4", copy=False), 0
            for doc, n in zip(doc_ids.to_pylist(), counts.tolist()):
                own = np.append(ids[at:at + n], np.array([end_id], "<u4"))
                at += n
                for start in range(0, n + 1, size):
                    piece = own[start:start + size]
                    for window in packer.place((len(piece), doc, start, piece, n + 1)):
                        lay(window)
            yield out()
        finish(packer.drain())
        yield out()

    return docs.select(docs["doc_id"].cast("long"), docs["text"].cast("string")).mapInArrow(
        pack, "doc_id long, start long, ids binary, length long, doc_tokens long, sequence_id long, offset long")
