"""Finding the documents of certain ids without moving the texts of all others.

A join by id sends every text through a shuffle, also those that match nothing. Here the
ids make a Bloom filter that is small enough to broadcast, and so do the documents' ids
that it lets pass by mistake. What passes the first filter and not the second is certain;
only the few rows that pass both are joined.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# With many more ids than this holds, some 16 for each word, most rows are in doubt and joined.
MOST_WORDS = 1 << 20
_HASH = "xxhash64(doc_id)"
# Four of a word's 64 bits stand for an id.
_BITS = "(" + " | ".join(f"shiftleft(1L, int(shiftrightunsigned({_HASH}, {at}) & 63))" for at in (40, 46, 52, 58)) + ")"


def _filter(ids: DataFrame, words: int) -> Callable[[DataFrame, str], DataFrame]:
    """A function that joins rows ("left_semi" or "left_anti") with what may be among ``ids``; all that are may be."""
    found = ids.groupBy(F.expr(f"pmod({_HASH}, {words})").alias("id_word")).agg(F.expr(f"bit_or({_BITS})").alias("id_bits")).toArrow()
    held = F.broadcast(ids.sparkSession.createDataFrame(found))
    return lambda rows, how: rows.join(held, F.expr(f"pmod({_HASH}, {words}) = id_word AND {_BITS} & id_bits = {_BITS}"), how)


def split_by_ids(docs: DataFrame, ids: DataFrame, most_words: int = MOST_WORDS) -> Callable[[DataFrame], tuple[DataFrame, DataFrame]]:
    """A function that takes rows of ``docs`` and returns those surely among ``ids``, and those that only a join can tell.

    Both need doc_id, of one type. All other rows are surely not among ``ids``.
    """
    words = min(most_words, 1 << max(4, (ids.count() // 4).bit_length()))
    first = _filter(ids, words)
    near = lambda rows: first(rows.where("doc_id IS NOT NULL"), "left_semi")
    doubt = _filter(near(docs.select("doc_id")).join(ids, "doc_id", "left_anti"), words)
    return lambda rows: (doubt(near(rows), "left_anti"), doubt(near(rows), "left_semi"))


def finder(docs: DataFrame, ids: DataFrame, most_words: int = MOST_WORDS) -> Callable[[DataFrame], DataFrame]:
    """A function that takes rows of ``docs`` and returns those whose doc_id is among ``ids``, as a left semi join does."""
    split = split_by_ids(docs, ids, most_words)

    def find(rows: DataFrame) -> DataFrame:
        sure, doubtful = split(rows)
        return sure.unionByName(doubtful.join(ids, "doc_id", "left_semi"))

    return find
