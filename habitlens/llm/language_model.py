"""Scoring text with a bigram model smoothed by deleted interpolation.

The probability of a word mixes its maximum-likelihood estimate after the word before it
with its share of all words. How far the bigram is trusted depends on how often its
context was seen: contexts fall into buckets by frequency, and expectation-maximisation
finds one weight per bucket, on counts from which the predicted word itself was deleted.
Counts cover the whole training part of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitlens.llm import blocks as B
from habitlens.llm.text import LOWER, Hasher, doc_sums, find_words, mix

_END, _BEGIN = np.uint64(0x5D1F), np.uint64(0x3C42)
_RATIOS = 256


def _tokens(block: B.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys of each token, its context and the pair, and each document's first token.

    A document's tokens are its lower-cased words and one end. Keys of single tokens are
    odd, keys of pairs and of the context that stands before the first word are even.
    """
    data = LOWER[block.data]
    words = find_words(data, block.ends)
    first = words.first + np.arange(len(words.first))
    token = np.full(first[-1], _END | np.uint64(1), np.uint64)
    token[np.arange(len(words.start)) + words.doc()] = Hasher(data)(words.start, words.end) | np.uint64(1)
    before = np.empty_like(token)
    before[1:] = token[:-1]
    before[first[:-1]] = _BEGIN & ~np.uint64(1)
    return token, before, mix(before * np.uint64(0x9E3779B97F4A7C15) + token) & ~np.uint64(1), first


def _bucket(seen: np.ndarray) -> np.ndarray:
    """0 for a context never seen, else one more than the whole part of its binary logarithm."""
    return np.frexp(seen.astype(np.float64))[1].clip(0, 63)


def interpolation_weights(seen: np.ndarray, rounds: int = 60) -> np.ndarray:
    """The bigram's weight per bucket, from ``seen[bucket, ratio]``.

    A token's part in expectation-maximisation depends only on the ratio of its two
    estimates, so counts by quantised ratio are all that the iterations need. A bucket
    without tokens takes the weight of the one below it.
    """
    ratio = np.concatenate([[0.0], 2.0 ** ((np.arange(1, _RATIOS) - 48) / 4)])
    weight = np.full(len(seen), 0.5)
    for _ in range(rounds):
        mine = weight[:, None] * ratio
        weight = (seen * mine / (mine + 1 - weight[:, None])).sum(1) / np.maximum(1, seen.sum(1))
        weight = weight.clip(0, 1 - 1e-6)
    for bucket in range(1, len(seen)):
        if not seen[bucket].any():
            weight[bucket] = weight[bucket - 1]
    return weight


def score_documents(docs: DataFrame, folder: str, held_out: Callable[[int | None], bool]) -> DataFrame:
    """Each document's log10 probability under the model and under single words alone.

    ``docs`` needs doc_id and text; NULL text is empty and has one token, the end.
    ``held_out`` says by doc_id which documents the counts leave out; a NULL id is passed
    as None. Repeated rows count and are scored each for itself. With no training text at
    all, every token has the same probability. Intermediate tables go to ``folder``.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score and score.
    """
    spark = docs.sparkSession
    stored = B.write_blocks(docs, folder)
    buckets = B.bucket_count(stored)

    def out(block: B.Block) -> np.ndarray:
        return np.array([held_out(None if i == B.NO_ID else int(i)) for i in block.ids], bool)

    def send(block: B.Block) -> Iterator[tuple[int, bytes]]:
        token, before, pair, first = _tokens(block)
        learn = ~out(block)
        keys, where = np.unique(np.concatenate([token, pair, before[first[:-1]]]), return_inverse=True)
        each = np.repeat(learn, np.diff(first))
        counts = np.bincount(where, np.concatenate([each, each, learn]), len(keys))
        return B.send_counts(keys, counts.astype(np.uint32), buckets)

    def answer(sent: list[bytes]) -> list[bytes]:
        keys, totals, places = B.total_counts(sent)
        single = totals[(keys & np.uint64(1)).astype(bool)]
        return [B.pack(totals[at]) for at in places] + [B.pack(np.array([single.sum(), (single > 0).sum()]))]

    counted = B.exchange(stored, send, answer, folder, "counts")
    total, distinct = np.sum([B.unpack(r.data)[0] for r in B.notes(spark, folder, "counts").toLocalIterator()] or [[0, 0]], axis=0).tolist()
    slots = total + 0.5 * (distinct + 1)

    def look_up(block: B.Block) -> tuple[np.ndarray, ...]:
        token, before, pair, first = _tokens(block)
        _, where = np.unique(np.concatenate([token, pair, before[first[:-1]]]), return_inverse=True)
        got = B.answers(block, "counts")[where]
        n = len(token)
        context = np.empty(n, np.int64)
        context[1:] = got[:n - 1]
        context[first[:-1]] = got[2 * n:]
        return got[:n], got[n:2 * n], context, first

    def ratios(block: B.Block) -> pa.RecordBatch:
        single, pair, context, first = look_up(block)
        learn = np.repeat(~out(block), np.diff(first)) & (context > 1)
        single, pair, context = single[learn] - 1, pair[learn] - 1, context[learn] - 1
        with np.errstate(divide="ignore"):
            ratio = np.log2(pair / context / ((single + 0.5) / slots))
        ratio = np.where(pair > 0, np.round(ratio.clip(-11, 50) * 4) + 48, 0).astype(np.int64).clip(0, _RATIOS - 1)
        n = np.bincount(_bucket(context) * _RATIOS + ratio, minlength=64 * _RATIOS)
        cells = np.flatnonzero(n)
        return pa.RecordBatch.from_pydict({"cell": pa.array(cells, pa.int64()), "n": pa.array(n[cells], pa.int64())})

    seen = np.zeros(64 * _RATIOS)
    for row in B.over_blocks(counted, ratios, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        seen[row.cell] = row.n
    B.release(spark)
    weight = interpolation_weights(seen.reshape(64, _RATIOS))
    weight[0] = 0

    def score(block: B.Block) -> pa.RecordBatch:
        single, pair, context, first = look_up(block)
        alone = (single + 0.5) / slots
        trust = weight[_bucket(context)]
        mixed = trust * pair / np.maximum(1, context) + (1 - trust) * alone
        n = len(block.ids)
        return pa.RecordBatch.from_pydict({
            "doc_id": block.doc_ids(), "held_out": pa.array(out(block)), "n_tokens": pa.array(np.diff(first), pa.int64()),
            "n_known": pa.array(doc_sums(single > 0, first), pa.int64()), "train_tokens": pa.array([int(total)] * n, pa.int64()),
            "base_score": pa.array(np.add.reduceat(np.log10(alone), first[:-1]) if n else [], pa.float64()),
            "score": pa.array(np.add.reduceat(np.log10(mixed), first[:-1]) if n else [], pa.float64())})

    return B.over_blocks(counted, score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                         "base_score double, score double")
