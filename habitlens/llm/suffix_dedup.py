"""Removing long passages that an earlier document already has, byte by byte."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from habitlens.llm import blocks as B
from habitlens.llm.repeats import Pieces, first_owners
from habitlens.llm.run_index import RunIndex
from habitlens.llm.text import ranges


def _owners(pieces: Pieces, window: int) -> np.ndarray:
    """The first owner of every window of every piece.

    Pieces that several documents hold are indexed, and those of a single document are streamed
    through the index. Where a streamed window matches, its owner counts for the indexed ones
    too. What matches nowhere can only recur among the single pieces, which get an index last.
    """
    count = pieces.length - window + 1
    begin = np.cumsum(count) - count
    owner = np.full(int(count.sum()), B.NO_ID)

    def settle(texts: np.ndarray, streamed: np.ndarray) -> np.ndarray:
        """Index ``texts``, stream the others, and return those of them with a window that matched nowhere."""
        if not len(texts):
            return streamed
        own, rest = pieces.of(texts), pieces.of(streamed)
        index = RunIndex(own.items, own.length, window)
        first = np.full(len(index.head), B.NO_ID)
        held = index.window_groups()[ranges(index.begin, count[texts])]
        np.minimum.at(first, held, np.repeat(own.least, count[texts]))
        if len(streamed):
            size, row = index.stream(rest.items, rest.length)
            at = ranges(np.cumsum(rest.length) - rest.length, count[streamed])
            known = size[at] >= window
            met = index.group_of(row[at][known])
            np.minimum.at(first, met, np.repeat(rest.least, count[streamed])[known])
            owner[ranges(begin[streamed], count[streamed])[known]] = first[met]
            streamed = streamed[np.add.reduceat(~known, np.cumsum(count[streamed]) - count[streamed]) > 0]
        mine = ranges(begin[texts], count[texts])
        owner[mine] = np.minimum(owner[mine], first[held])
        return streamed

    shared = pieces.least < pieces.most
    settle(settle(np.flatnonzero(shared), np.flatnonzero(~shared)), np.zeros(0, np.int64))
    return owner


def remove_repeats(docs: DataFrame, folder: str, window: int = 50) -> DataFrame:
    """Drop each byte covered by ``window`` bytes that also start in a document with a smaller id.

    ``docs`` needs doc_id and text; NULL text is empty. Windows are judged on the input,
    not on what is left, and never cross documents. A NULL id counts as larger than all
    others, and rows with equal ids never take from each other. Intermediate tables go to
    ``folder``.

    Returns doc_id, n_bytes, n_removed, n_spans (unbroken removed runs) and kept, the
    remaining bytes, which may begin or end inside a character.
    """

    def items(block: B.Block) -> tuple[np.ndarray, np.ndarray]:
        return block.data, np.concatenate([[0], block.ends])

    owned, covered = first_owners(B.write_blocks(docs, folder), items, window, min(20, window), partial(_owners, window=window), folder)

    def cut(block: B.Block) -> pa.RecordBatch:
        gone, first = covered(block), np.concatenate([[0], block.ends])
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        opens[block.ends[:-1][block.ends[:-1] < len(gone)]] = gone[block.ends[:-1][block.ends[:-1] < len(gone)]]
        sums = [np.concatenate([[0], np.cumsum(x)])[first] for x in (gone, opens)]
        left = block.data[~gone].tobytes()
        at = (first - sums[0]).tolist()
        return pa.RecordBatch.from_pydict({
            "doc_id": block.doc_ids(), "n_bytes": pa.array(np.diff(first), pa.int64()), "n_removed": pa.array(np.diff(sums[0]), pa.int64()),
            "n_spans": pa.array(np.diff(sums[1]), pa.int64()), "kept": pa.array([left[a:b] for a, b in zip(at, at[1:])], pa.binary())})

    return B.over_blocks(owned, cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
