"""Filtering documents by simple counts and by likeness to trusted text.

Two multinomials over hashed character n-grams, one of trusted documents and one of the
whole corpus, give each document a log-likelihood ratio per n-gram. Documents below one
fixed threshold go, as do very short ones and those that mostly repeat themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitlens.llm.lookup import finder
from habitlens.llm.text import SPACE, Hasher, doc_sums, find_words, gram_starts, grams, mix, slices

FEATURES = 1 << 16
# Scores are told apart to a ten-thousandth when the threshold is set.
STEPS = 10_000
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def ngram_features(data: np.ndarray) -> np.ndarray:
    """A hashed feature for the four bytes from each place on."""
    four = np.zeros(len(data), np.uint32)
    for j in range(4):
        four[:max(0, len(data) - j)] |= data[j:].astype(np.uint32) << np.uint32(8 * j)
    return (four * np.uint32(0x9E3779B1)) >> np.uint32(16)


def inside(ends: np.ndarray) -> np.ndarray:
    """True where the four bytes from a place on belong to one document."""
    return gram_starts(np.concatenate([[0], ends]), 4)


def mean_ratio(data: np.ndarray, ends: np.ndarray, ratio: np.ndarray) -> np.ndarray:
    """Each document's log-likelihood ratio per n-gram; 0 where it has none."""
    fits, first = inside(ends), np.concatenate([[0], ends])
    return doc_sums(np.where(fits, ratio[ngram_features(data)], 0.0), first) / np.maximum(1, doc_sums(fits, first))


def counts(data: np.ndarray, ends: np.ndarray) -> dict[str, np.ndarray]:
    """The rule counts of each document."""
    first, words = np.concatenate([[0], ends]), find_words(data, ends)
    hashed, doc = Hasher(data), words.doc()
    visible = ~SPACE[data]

    stops = np.union1d(np.flatnonzero(data == 10), ends[ends > 0] - 1) + 1
    starts = np.concatenate([[0], stops[:-1]])[:len(stops)]
    length = stops - starts - (data[stops - 1] == 10)
    seen = np.concatenate([[0], np.cumsum(visible)])
    full = seen[stops] > seen[starts]
    line_doc = np.searchsorted(ends, starts[full], "right")
    lines = np.unique(mix(hashed(starts[full], (starts + length)[full]) + line_doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]

    covered = np.zeros(len(doc) + 1, np.int64)
    fits = np.flatnonzero(gram_starts(words.first, 5))
    if len(fits):
        keys = grams(hashed(words.start, words.end), 5)[fits] + doc[fits].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        twice = fits[order[np.append(same, False) | np.append(False, same)]]
        covered += np.bincount(twice, minlength=len(covered)) - np.bincount(twice + 5, minlength=len(covered))[:len(covered)]
    return {"n_words": words.per_doc(), "word_chars": doc_sums(visible & (data & 0xC0 != 0x80), first), "n_symbols": doc_sums(_SYMBOL[data], first),
            "n_dup_lines": np.bincount(line_doc, minlength=len(ends)) - np.bincount(line_doc[lines], minlength=len(ends)),
            "n_repeat_words": doc_sums(np.cumsum(covered)[:-1] > 0, words.first)}


def ngram_totals(docs: DataFrame) -> np.ndarray:
    """How often each hashed n-gram occurs in all of ``docs`` (text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FEATURES, np.int64)
        for _, data, ends in slices(batches):
            total += np.bincount(ngram_features(data)[inside(ends)], minlength=FEATURES)
        own = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(own, pa.int64()), pa.array(total[own])], ["feature", "n"])

    out = np.zeros(FEATURES)
    text = F.col("text").cast("string")
    for feature, n in docs.select(text.alias("text"), text.alias("again")).mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n")).collect():
        out[feature] = n
    return out


def best_threshold(steps: np.ndarray, trusted: np.ndarray, poor: np.ndarray, most_lost: float = 0.01) -> float:
    """The cut that best parts trusted from poor documents while at most ``most_lost`` of the trusted fall below it.

    ``trusted`` and ``poor`` count the documents at each of the ascending ``steps``.
    """
    if not trusted.sum():
        return -np.inf
    places = np.concatenate([steps[:1], (steps[1:] + steps[:-1]) / 2])
    lost = (np.cumsum(trusted) - trusted) / trusted.sum()
    caught = (np.cumsum(poor) - poor) / poor.sum() if poor.sum() else 2 * lost
    return float(places[np.argmax(np.where(lost <= most_lost, caught - lost, -1))])


def filter_documents(docs: DataFrame, labels: DataFrame, folder: str) -> DataFrame:
    """Count what the rules need in every document, score it, and say whether it is kept.

    ``docs`` needs doc_id and text, ``labels`` doc_id and quality (1 trusted, 0 poor). All
    trusted documents make the trusted model, the whole corpus the other one, and the scores
    of all labelled documents set the threshold. Without labels only the rules decide. NULL
    text is empty and fails. Repeated rows are judged each for itself.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (under 10 words, or over a fifth of them in repeated five-word runs),
    ratio and kept.
    """
    labels = labels.where("quality IN (0, 1)").select(F.col("doc_id").cast("long").alias("doc_id"), "quality").distinct()
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    corpus, trusted = ngram_totals(docs), ngram_totals(finder(docs, labels.where("quality = 1").select("doc_id"))(docs))
    ratio = np.log((trusted + 0.5) / (trusted.sum() + 0.5 * FEATURES)) - np.log((corpus + 0.5) / (corpus.sum() + 0.5 * FEATURES))
    shared = docs.sparkSession.sparkContext.broadcast(ratio)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, data, ends in slices(batches):
            found = counts(data, ends)
            failed = (found["n_words"] < 10) | (100 * found["n_repeat_words"] > 20 * found["n_words"])
            yield pa.RecordBatch.from_arrays([ids, *(pa.array(x, pa.int64()) for x in found.values()), pa.array(failed), pa.array(mean_ratio(data, ends, shared.value))],
                                             ["doc_id", *found, "base_failed", "ratio"])

    # Stored without the texts: the threshold needs the scores of all labelled documents first.
    docs.mapInArrow(judge, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                           "base_failed boolean, ratio double").write.parquet(f"{folder}/judged")
    judged = docs.sparkSession.read.parquet(f"{folder}/judged")
    step = F.floor(F.col("ratio") * STEPS)
    seen = judged.join(labels, "doc_id").groupBy(step.alias("step")).agg(F.count_if(F.col("quality") == 1), F.count_if(F.col("quality") == 0)).orderBy("step").collect()
    threshold = best_threshold(*np.array(seen, float).reshape(-1, 3).T)
    return judged.withColumn("kept", ~F.col("base_failed") & (step >= F.lit(threshold)))
