"""Ranking documents for short query texts, scoring texts that look the same to the queries once.

Only terms that some query holds can change a score. Documents are cut down to those terms
and their counts, and documents with equal counts and equal length factor form a class. Each
class is scored once for all queries; its documents then share the score, smallest id first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from habitlens.llm.text import LOWER, Hasher, Words, find_words, slices, utf8

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_GAP = np.ones(256, bool)
_GAP[128:] = _GAP[48:58] = _GAP[65:91] = _GAP[97:123] = False
_CLASSES, _ITEMS = 1024, 256
_FULL = 1_000_000


def _terms(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, Words]:
    """The hash of every term, A to Z taken in lower case."""
    data = LOWER[data]
    words = find_words(data, ends, _GAP)
    return Hasher(data)(words.start, words.end), words


def _in_bags(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number, term number and count of every entry of the batch's bags."""
    bags = batch["bag"].cast(pa.large_binary())
    size = np.diff(np.frombuffer(bags.buffers()[1], np.int64)[bags.offset:bags.offset + len(bags) + 1]) // 8
    entries = np.frombuffer(b"".join(bags.to_pylist()), "<u4").reshape(-1, 2).astype(np.int64)
    return np.repeat(np.arange(len(bags)), size), entries[:, 0], entries[:, 1]


@dataclass
class Queries:
    """The queries' ids and, for each of their distinct terms, its place in ``vocabulary`` and its repeats."""

    ids: pa.Array
    vocabulary: np.ndarray
    item: np.ndarray
    term: np.ndarray
    repeats: np.ndarray

    @staticmethod
    def of(items: pa.Table) -> Queries:
        hashed, words = _terms(*utf8(items["text"]))
        vocabulary, term = np.unique(hashed, return_inverse=True)
        pairs, repeats = np.unique(words.doc() * max(1, len(vocabulary)) + term, return_counts=True)
        return Queries(items["item_id"].combine_chunks(), vocabulary, *np.divmod(pairs, max(1, len(vocabulary))), repeats)

    def blocks(self, weight: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Some queries at a time: the number of the first, their terms, and the weights by term and query."""
        for begin in range(0, len(self.ids), _ITEMS):
            own = slice(*np.searchsorted(self.item, [begin, begin + _ITEMS]))
            terms, at = np.unique(self.term[own], return_inverse=True)
            weights = np.zeros((len(terms), min(_ITEMS, len(self.ids) - begin)), np.int64)
            weights[at, self.item[own] - begin] = weight[self.term[own]] * self.repeats[own]
            # Whole numbers below 2**53 stay exact as doubles, which multiply faster.
            yield begin, terms, weights.astype(float) if weights.sum(0).max(initial=0) < 2**53 // _FULL else weights


def _store_bags(docs: DataFrame, vocabulary: np.ndarray, path: str) -> DataFrame:
    """Each document's number of terms, and its terms in ``vocabulary`` with their counts as bytes."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, width = shared.value, max(1, len(shared.value))
        for doc_ids, data, ends in slices(batches):
            hashed, words = _terms(data, ends)
            at = np.searchsorted(known, hashed).clip(0, width - 1)
            hit = known[at] == hashed if len(known) else np.zeros(len(at), bool)
            entries, times = np.unique(words.doc()[hit] * width + at[hit], return_counts=True)
            edge = 8 * np.searchsorted(entries, np.arange(len(ends) + 1) * width)
            packed = np.column_stack([entries % width, times]).astype("<u4").tobytes()
            yield pa.RecordBatch.from_arrays([doc_ids, pa.array(words.per_doc(), pa.int64()), pa.array([packed[a:b] for a, b in zip(edge, edge[1:])], pa.binary())],
                                             ["doc_id", "n", "bag"])

    docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, "doc_id long, n long, bag binary") \
        .write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def _document_counts(bags: DataFrame, terms: int) -> np.ndarray:
    """How many documents hold each term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(_in_bags(batch)[1], minlength=terms)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(terms)), pa.array(total)], ["term", "df"])

    out = np.zeros(terms, np.int64)
    for term, df in bags.select("bag").mapInArrow(count, "term long, df long").groupBy("term").agg(F.sum("df")).collect():
        out[term] = df
    return out


def _best_classes(classes: DataFrame, queries: Queries, weight: np.ndarray, k: int) -> DataFrame:
    """For each query, classes that may be among its ``k`` best: item_id, score and members."""
    shared = classes.sparkSession.sparkContext.broadcast((queries, weight))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weight = shared.value
        blocks = list(queries.blocks(weight)) if len(queries.ids) <= _ITEMS else None
        least = np.ones(len(queries.ids))  # what a class must reach: k others of this task have it
        for whole in batches:
            for part in (whole.slice(at, _CLASSES) for at in range(0, whole.num_rows, _CLASSES)):
                row, term, times = _in_bags(part)
                worth = 1_000_000_000 * times // (1000 * times + 12 * part["m"].to_numpy()[row])
                oldest = part["first"].fill_null(np.iinfo(np.int64).max).to_numpy()
                for begin, terms, weights in blocks or queries.blocks(weight):
                    at = np.searchsorted(terms, term).clip(0, max(0, len(terms) - 1))
                    hit = terms[at] == term if len(terms) else np.zeros(len(term), bool)
                    held = np.zeros((part.num_rows, len(terms)), weights.dtype)
                    held[row[hit], at[hit]] = worth[hit]
                    scores = (held @ weights).T
                    item, own = np.nonzero(scores >= least[begin:begin + len(scores), None])
                    found = scores[item, own]
                    order = np.lexsort((oldest[own], -found, item))
                    item, own, found = item[order], own[order], found[order]
                    place = np.arange(len(item)) - np.searchsorted(item, item)
                    last = place == k - 1
                    least[begin + item[last]] = found[last]
                    best = place < k
                    yield pa.RecordBatch.from_arrays([queries.ids.take(pa.array(begin + item[best])), pa.array(found[best].astype(np.int64)),
                                                      part["members"].take(pa.array(own[best]))], ["item_id", "score", "members"])

    schema = classes.select("members").schema
    return classes.mapInArrow(score, type(schema)().add("item_id", from_arrow_type(queries.ids.type)).add("score", "long").add(schema["members"]))


def rank_documents(docs: DataFrame, items: DataFrame, folder: str, k: int = 20, most_bytes: int = 16 << 20) -> DataFrame:
    """The ``k`` best documents (doc_id, text) for each item (item_id, text), by the terms they share.

    A term weighs more the fewer documents hold it. Its count in a document adds less the
    more there already are, and less in documents longer than the average. Whole texts
    count. NULL and empty texts have no terms and are never found. Rows of ``items`` that
    share an id are one item; equal texts among them count once. Repeated rows of ``docs``
    count each, with NULL ids last. ``most_bytes`` of item texts are taken at a time; more
    take several passes. Intermediate tables go to ``folder``.

    Returns item_id, rank (from 1), doc_id and score; equal scores go by ascending doc_id,
    and scores of 0 are left out.
    """
    items = items.select("item_id", F.col("text").cast("string").alias("text")).groupBy("item_id") \
        .agg(F.array_join(F.sort_array(F.collect_set("text")), " ").alias("text"))
    passes = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // most_bytes))
    found = None
    for i in range(passes):
        queries = Queries.of(items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i).toArrow())
        bags = _store_bags(docs, queries.vocabulary, f"{folder}/bags-{i}")
        n_docs, n_terms = bags.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        df = _document_counts(bags, len(queries.vocabulary)).tolist()
        weight = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * n + 1))) for n in df], np.int64)
        same = ["key", "m", "bag"]
        factor = F.expr(f"100 - 25 + (25 * n * {n_docs}L) div {max(1, n_terms)}L")
        alike = bags.where("length(bag) > 0").select("doc_id", factor.alias("m"), "bag").withColumn("key", F.xxhash64("m", "bag"))
        # No query needs more than k documents of a class, and Spark drops the others before it shuffles.
        place = F.row_number().over(Window.partitionBy(*same).orderBy(F.asc_nulls_last("doc_id")))
        classes = alike.withColumn("place", place).where(F.col("place") <= k).groupBy(*same) \
            .agg(F.min("doc_id").alias("first"), F.collect_list(F.struct("doc_id")).alias("members"))
        best = _best_classes(classes.select("m", "bag", "first", "members"), queries, weight, k)
        found = best if found is None else found.unionAll(best)
    ranked = found.select("item_id", "score", F.inline("members"))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return ranked.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
