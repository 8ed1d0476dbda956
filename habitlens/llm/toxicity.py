"""Finding toxic text from confirmed examples and unlabelled text.

Unlabelled text holds toxic documents too, so it can't serve as the clean class. The
non-negative positive-unlabelled risk corrects for them with the share of toxic
documents: their part is taken out of the unlabelled loss, which is kept from falling
below zero. The classifier is linear over words and word beginnings that the confirmed
examples hold more often than other text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from habitlens.llm.lookup import finder
from habitlens.llm.text import LOWER, Hasher, cuts, find_words, slices

_GAP = np.ones(256, bool)
_GAP[128:] = _GAP[48:58] = _GAP[65:91] = _GAP[97:123] = False
_STEMS = (4, 5, 6)


def features(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and word beginnings, with the number of the document of each."""
    data = LOWER[data]
    words = find_words(data, ends, _GAP)
    hashed, doc = Hasher(data), words.doc()
    out = [(hashed(words.start, words.end), doc)]
    for n in _STEMS:
        long = words.end - words.start > n
        out.append((~hashed(words.start[long], words.start[long] + n), doc[long]))
    return np.concatenate([x for x, _ in out]), np.concatenate([x for _, x in out])


def beginnings(keys: np.ndarray) -> np.ndarray:
    """A table of the first bits of ``keys``, to pass over most other features quickly."""
    near = np.zeros(1 << 22, bool)
    near[keys >> np.uint64(42)] = True
    return near


def held_features(data: np.ndarray, ends: np.ndarray, keys: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each document's number with the places in the sorted ``keys`` of the features it has, once each and in order."""
    own, doc = features(data, ends)
    maybe = near[own >> np.uint64(42)]
    own, doc = own[maybe], doc[maybe]
    if not len(own):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.searchsorted(keys, own).clip(0, len(keys) - 1)
    hit = np.unique((doc * len(keys) + at)[keys[at] == own])
    return hit // len(keys), hit % len(keys)


@dataclass
class Classifier:
    """Weights by sorted feature hash, and a bias."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, data: np.ndarray, ends: np.ndarray, near: np.ndarray) -> np.ndarray:
        """The probability that each document is toxic. A feature counts once in a document."""
        doc, at = held_features(data, ends, self.keys, near)
        total = self.bias + np.bincount(doc, self.weights[at], len(ends))
        return 1 / (1 + np.exp(-total))


def _distinct_features(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each feature of each document once, with the document's number."""
    keys, doc = features(data, ends)
    order = np.lexsort((keys, doc))
    keys, doc = keys[order], doc[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (doc[1:] != doc[:-1])
    return keys[new], doc[new]


def toxic_features(toxic: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The sorted hashes of what at least one in 500 of the ``size`` toxic texts holds, how many do, and the number of all their features.

    Tasks count. However many texts there are, only some hundred times the features of one
    are that frequent, and only those reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, ends in slices(batches):
            own, seen = np.unique(_distinct_features(data, ends)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64)), pa.array(seen)], ["key", "seen"])

    counts = toxic.mapInArrow(count, "key long, seen long").groupBy("key").agg(F.sum("seen").alias("seen")).persist()
    try:
        found = counts.where(F.col("seen") >= max(2, size // 500)).toArrow()
        keys = found["key"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        return keys[order], found["seen"].to_numpy()[order], counts.count()
    finally:
        counts.unpersist()


def base_counts(held: DataFrame, n: int) -> np.ndarray:
    """How many rows of ``held`` have each of ``n`` features."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["held"].to_pylist()), np.uint32), minlength=n)
        own = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(total[own])], ["at", "n"])

    found = held.select("held").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(n)
    out[found["at"].to_numpy()] = found["n"].to_numpy()
    return out


def choose_features(seen: np.ndarray, base: np.ndarray, toxic: int, other: int, luck: float, most: int = 4096) -> np.ndarray:
    """The places of the features that toxic texts hold clearly more often than others do, beyond ``luck``."""
    gain = seen * np.log(seen / max(1, toxic) * (other + 1) / (base + 0.5)) - luck
    best = np.argsort(-gain, kind="stable")[:most]
    return np.sort(best[gain[best] > 0])


def adder(to: np.ndarray, size: int, take: np.ndarray, step: int = 1 << 16) -> Callable[[np.ndarray], np.ndarray]:
    """A function that adds up ``values[take]`` by the places ``to``, below ``size``.

    The places are sorted once, so that each of many calls reads through memory in order,
    about ``step`` values at a time. Place and value share a number, which takes less memory
    to sort than an order of 64-bit places.
    """
    narrow = np.min_scalar_type(max(size, int(take.max(initial=0))))
    both, bits = to.astype(f"u{2 * narrow.itemsize}"), 8 * narrow.itemsize
    both <<= bits
    both |= take.astype(narrow)
    both.sort()
    at = np.searchsorted(both, np.arange(size + 1, dtype=both.dtype) << bits)
    take, full = both.astype(narrow), np.flatnonzero(np.diff(at))
    first = np.append(at[full], at[-1])
    del both
    edges = cuts(first[1:], step)

    def add(values: np.ndarray) -> np.ndarray:
        out = np.zeros(size)
        for a, b in zip(edges, edges[1:]):
            out[full[a:b]] = np.add.reduceat(np.take(values, take[first[a]:first[b]], mode="clip"), first[a:b] - first[a])
        return out

    return add


def fit_positive_unlabelled(toxic: list[np.ndarray], other: list[np.ndarray], prior: float, keys: np.ndarray,
                            steps: int = 400, rate: float = 0.05, decay: float = 1e-4) -> Classifier:
    """Minimise the non-negative positive-unlabelled logistic risk with Adam.

    ``toxic`` and ``other`` hold, for each document, which of the features ``keys`` it has.
    """
    start = np.log(prior / (1 - prior))
    if not toxic or not other or not len(keys):
        return Classifier(np.zeros(0, np.uint64), np.zeros(0), float(start))
    groups = []
    for docs in (toxic, other):
        n, narrow = len(docs), np.min_scalar_type(max(len(docs), len(keys)))
        doc, at = np.repeat(np.arange(n, dtype=narrow), [len(x) for x in docs]), np.concatenate([x.astype(narrow) for x in docs])
        groups.append((adder(doc, n, at), adder(at, len(keys), doc), n))
    w = np.zeros(len(keys) + 1)
    w[-1], m, v = start, np.zeros_like(w), np.zeros_like(w)
    sigmoid = lambda x: 1 / (1 + np.exp(-x))
    for step in range(1, steps + 1):
        (pf, uf) = (by_doc(w) + w[-1] for by_doc, _, _ in groups)

        def slope(group: tuple, each: np.ndarray) -> np.ndarray:
            _, by_feature, n = group
            return np.append(by_feature(each), each.sum()) / n

        clean = np.logaddexp(0, uf).mean() - prior * np.logaddexp(0, pf).mean()
        down = slope(groups[1], sigmoid(uf)) - prior * slope(groups[0], sigmoid(pf))
        grad = prior * slope(groups[0], -sigmoid(-pf)) + down if clean >= 0 else -down
        grad[:-1] += decay * w[:-1]
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad**2
        w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return Classifier(keys, w[:-1], float(w[-1]))


def fit_shares(held: DataFrame, examples: DataFrame, toxic: int, other: int, prior: float, keys: np.ndarray, share_size: int, least_toxic: int) -> Classifier:
    """The average of the classifiers that tasks fit to equal shares of all documents, ``held``.

    Toxic examples are rare, so each goes to as many shares as it takes to give every share
    ``least_toxic`` of them, or all.
    """
    shares = max(1, other // share_size)
    copies = min(shares, -(-least_toxic * shares // toxic))
    place = F.xxhash64("doc_id", "held")
    spread = F.explode(F.transform(F.sequence(F.lit(0), F.lit(copies - 1)), lambda i: F.pmod(place + i, F.lit(shares))))
    rows = held.select(F.pmod(place, F.lit(shares)).alias("share"), F.lit(0).alias("role"), "held").unionAll(
        examples.select(spread.alias("share"), F.lit(1).alias("role"), "held"))

    def fit(group: pa.Table) -> pa.Table:
        known: tuple[list, list] = [], []
        for role, own in sorted(zip(group["role"].to_pylist(), group["held"].to_pylist())):
            known[role].append(np.frombuffer(own, np.uint32))
        model = fit_positive_unlabelled(known[1], known[0], prior, keys)
        weights = np.append(model.weights, model.bias) if len(model.keys) else np.zeros(0)
        return pa.table({"at": np.arange(len(weights)), "weight": weights})

    # The rows are small but take long to fit, so each share gets a task.
    mean = rows.repartition(shares, "share").groupBy("share").applyInArrow(fit, "at long, weight double").groupBy("at").agg(F.avg("weight").alias("weight")).orderBy("at").toArrow()["weight"].to_numpy()
    return Classifier(keys, mean[:-1], float(mean[-1]))


def train(docs: DataFrame, labels: DataFrame, share_size: int = 20000, least_toxic: int = 2000) -> Classifier:
    """Fit on all documents, those labelled toxic against those of any kind.

    ``docs`` needs doc_id and text, ``labels`` doc_id and toxic; pass only rows that
    may be learned from. Shares of about ``share_size`` documents are fitted side by side.
    The class prior is the toxic share of all labels. NULL labels are ignored.
    """
    share = labels.agg(F.avg(F.col("toxic").cast("int").cast("double"))).first()[0]
    prior = min(0.9, max(0.001, share or 0.001))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    toxic_ids = labels.where("toxic = 1").select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    find_toxic = finder(docs, toxic_ids)
    examples = find_toxic(docs)
    toxic, other = examples.count(), docs.count()
    nothing = Classifier(np.zeros(0, np.uint64), np.zeros(0), float(np.log(prior / (1 - prior))))
    frequent, seen, different = toxic_features(examples, toxic) if toxic else (nothing.keys, nothing.weights, 0)
    if not len(frequent):
        return nothing

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near = beginnings(frequent)
        for ids, data, ends in slices(batches):
            doc, at = held_features(data, ends, frequent, near)
            at, edge = at.astype(np.uint32), np.searchsorted(doc, np.arange(len(ends) + 1))
            yield pa.RecordBatch.from_arrays([ids, pa.array([at[a:b].tobytes() for a, b in zip(edge, edge[1:])], pa.binary())], ["doc_id", "held"])

    held = docs.mapInArrow(read, "doc_id long, held binary").persist()
    try:
        chosen = choose_features(seen, base_counts(held, len(frequent)), toxic, other, np.log(max(1, different)) / 2)
        if not len(chosen):
            return nothing
        new = np.full(len(frequent), -1)
        new[chosen] = np.arange(len(chosen))

        def narrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                own = (new[np.frombuffer(x, np.uint32)] for x in batch["held"].to_pylist())
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([x[x >= 0].astype(np.uint32).tobytes() for x in own], pa.binary())], ["doc_id", "held"])

        known, examples = (rows.mapInArrow(narrow, "doc_id long, held binary") for rows in (held, find_toxic(held)))
        return fit_shares(known, examples, toxic, other, prior, frequent[chosen], share_size, least_toxic)
    finally:
        held.unpersist()


def score_documents(docs: DataFrame, model: Classifier) -> DataFrame:
    """Add ``score``, the probability that ``text`` is toxic, to ``docs``.

    All other columns are kept; a column named score is replaced. NULL and empty texts
    get the probability that no evidence leaves.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c.lower() != "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near = beginnings(shared.value.keys)
        for batch in batches:
            found = [shared.value.score(data, ends, near) for _, data, ends in slices([batch.select(["text", "text"])])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([np.zeros(0), *found]))], [*batch.schema.names, "score"])

    rows = docs.select(*kept)
    return rows.mapInArrow(score, StructType([*rows.schema.fields, StructField("score", DoubleType())]))
