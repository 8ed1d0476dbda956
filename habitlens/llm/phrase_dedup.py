"""Removing passages of many words that an earlier document already has.

Passages that recur are confirmed first, then compiled into Aho-Corasick automata, one
for each bucket of text, which find every place where a passage stands.
"""

from __future__ import annotations

from functools import partial
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from habitlens.llm import blocks as B
from habitlens.llm.repeats import Pieces, first_owners
from habitlens.llm.text import Hasher, find_words, ranges

_HALF = 1000


def _letters(words: np.ndarray, length: np.ndarray) -> tuple[str, int]:
    """The pieces as text with one letter for each distinct word, and a blank after each piece.

    A very large vocabulary gets two letters for each word, from two alphabets, so that
    a match can't start halfway. The second value is the number of letters.
    """
    distinct, which = np.unique(words, return_inverse=True)
    wide = 2 if len(distinct) > 1_000_000 else 1
    code = np.full((len(words) + len(length), wide), 32)
    at = ranges(np.cumsum(length + 1) - length - 1, length)
    code[at] = np.stack([which // _HALF + 2 * _HALF, which % _HALF + _HALF], 1) if wide == 2 else which[:, None] + 33
    code[code >= 0xD800] += 0x800
    return code.astype("<u4").tobytes().decode("utf-32-le"), wide


def _owners(pieces: Pieces, window: int) -> np.ndarray:
    """The first owner of every window that several documents hold.

    A piece that several documents hold is one phrase for the automaton. A window that also
    stands in another piece is a phrase of its own, as it may have an earlier owner.
    """
    start = np.cumsum(pieces.length) - pieces.length
    count = pieces.length - window + 1
    at, piece = ranges(start, count), np.repeat(np.arange(len(count)), count)
    keys = Hasher(pieces.items).runs(window)[at]
    order = np.argsort(keys, kind="stable")
    head = np.flatnonzero(np.concatenate([[True], keys[order][1:] != keys[order][:-1]]))
    least, most = np.minimum.reduceat(pieces.least[piece][order], head), np.maximum.reduceat(pieces.most[piece][order], head)
    apart = (np.diff(head, append=len(order)) > 1) & (least < most)
    one, whole = order[head][apart], np.flatnonzero(pieces.least < pieces.most)
    text, wide = _letters(pieces.items, pieces.length)
    owner = np.full(len(text) // wide, B.NO_ID)
    # Windows come last: one that is a whole piece too must keep its own first owner.
    begin = np.concatenate([start[whole] + whole, at[one] + piece[one]])
    length = np.concatenate([pieces.length[whole], np.full(len(one), window)])
    first = np.concatenate([pieces.least[whole], least[apart]])
    if len(begin):
        automaton = ahocorasick.Automaton()
        for i, (a, b) in enumerate(zip((begin * wide).tolist(), ((begin + length) * wide).tolist())):
            automaton.add_word(text[a:b], i)
        automaton.make_automaton()
        found = np.fromiter(chain.from_iterable(automaton.iter(text)), np.int64).reshape(-1, 2)
        phrase, windows = found[:, 1], length[found[:, 1]] - window + 1
        np.minimum.at(owner, ranges((found[:, 0] + 1) // wide - length[phrase], windows), np.repeat(first[phrase], windows))
    return owner[at + piece]


def remove_repeats(docs: DataFrame, folder: str, window: int = 13) -> DataFrame:
    """Drop each word covered by ``window`` words that also start in a document with a smaller id.

    ``docs`` needs doc_id and text; NULL text has no words. Words are what stands between
    ASCII white space, unchanged. Windows are judged on the input, not on what is left. A
    NULL id counts as larger than all others, and rows with equal ids never take from each
    other. Intermediate tables go to ``folder``.

    Returns doc_id, n_words, n_removed and kept, the remaining words joined by one blank.
    """

    def items(block: B.Block) -> tuple[np.ndarray, np.ndarray]:
        words = find_words(block.data, block.ends)
        # 48 bits tell words apart well enough for runs of them, and take a quarter less to send.
        return Hasher(block.data)(words.start, words.end) >> np.uint64(16), words.first

    owned, covered = first_owners(B.write_blocks(docs, folder), items, window, min(4, window), partial(_owners, window=window), folder)

    def cut(block: B.Block) -> pa.RecordBatch:
        words, gone = find_words(block.data, block.ends), covered(block)
        length = np.where(gone, 0, words.end - words.start + 1)
        spaced = np.append(block.data, np.uint8(32))
        left = spaced[ranges(words.start[~gone], length[~gone])]
        end = np.cumsum(length)
        left[end[~gone] - 1] = 32
        at = np.concatenate([[0], end])[words.first]
        left = left.tobytes()
        return pa.RecordBatch.from_pydict({
            "doc_id": block.doc_ids(), "n_words": pa.array(words.per_doc(), pa.int64()),
            "n_removed": pa.array(np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first]), pa.int64()),
            "kept": pa.array([left[a:max(a, b - 1)] for a, b in zip(at.tolist(), at[1:].tolist())], pa.binary()).cast(pa.string())})

    return B.over_blocks(owned, cut, "doc_id long, n_words long, n_removed long, kept string")
