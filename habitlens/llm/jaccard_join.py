"""Joining near-duplicate documents by the Jaccard distance of their word shingles, exactly.

Documents with equal shingle sets are one point. Points that may be close share a rare
shingle and have sets of similar size; those that do are a region. Regions that fit a task
are joined there, pivot by pivot. In a larger one some points become pivots, and each
other point goes to the region of its nearest pivot. It also goes to that of every pivot
which is farther by at most twice the limit: only there can the nearest pivot of a match be
(triangle inequality), so no pair is lost at a border. The new regions are joined in the same
way. Where all points lie so close or so far that pivots don't part them, the region is cut
into parts, each two of which meet in a task.

Two points whose distances to a pivot differ by more than the limit can't match, and two
that links already connect need no link of their own. Any other two points are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from habitlens.llm import blocks as B
from habitlens.llm.text import LOWER, Hasher, cuts, find_words, gram_starts, grams, mix, ranges


_TASK_POINTS, _TASK_SHINGLES = 8192, 3_000_000
_PIVOTS = 8


def shingle_sets(data: np.ndarray, ends: np.ndarray, size: int, step: int = 1 << 19) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each document, one document after another, and where each starts.

    A document of fewer than ``size`` words has one shingle, the whole of it; one without words has none.
    About ``step`` bytes are read at a time.
    """
    edges, keys, counts = cuts(ends, step), [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for a, b in zip(edges, edges[1:]):
        begin = int(ends[a - 1]) if a else 0
        own, at = _shingle_sets(data[begin:ends[b - 1]], ends[a:b] - begin, size)
        keys.append(own)
        counts.append(np.diff(at))
    return np.concatenate(keys), np.cumsum(np.concatenate(counts))


def _shingle_sets(data: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    data = LOWER[data]
    words = find_words(data, ends)
    hashed, count = Hasher(data)(words.start, words.end), words.per_doc()
    at = np.flatnonzero(gram_starts(words.first, size))
    keys, doc = grams(hashed, size)[at] if len(at) else np.zeros(0, np.uint64), words.doc()[at]
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        keys = np.concatenate([keys, Hasher(hashed)(words.first[short], words.first[short + 1])])
        doc = np.concatenate([doc, short])
    order = np.lexsort((keys, doc))
    keys, doc = keys[order], doc[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (doc[1:] != doc[:-1])
    return keys[new], np.searchsorted(doc[new], np.arange(len(ends) + 1))


def _points(docs: DataFrame, folder: str, size: int, percent: int) -> DataFrame:
    """A row per document: id, set size, and where other documents hold its rarest shingles, those and the set."""
    stored = B.write_blocks(docs, folder)
    B.release(docs.sparkSession)
    buckets = B.bucket_count(stored)

    def send(block: B.Block) -> Iterator[tuple[int, bytes]]:
        keys, n = np.unique(shingle_sets(block.data, block.ends, size)[0], return_counts=True)
        return B.send_counts(keys, n.clip(0, 255).astype(np.uint8), buckets)

    def answer(sent: list[bytes]) -> list[bytes]:
        _, totals, places = B.total_counts(sent)
        level = np.frexp(totals - 1.0)[1].clip(0, 60).astype(np.uint8)
        return [B.pack(np.where(totals > 1, level, 0)[at].astype(np.uint8)) for at in places]

    def point(block: B.Block) -> pa.RecordBatch:
        keys, at = shingle_sets(block.data, block.ends, size)
        _, where = np.unique(keys, return_inverse=True)
        common = B.answers(block, "common", np.uint8)[where]
        count, doc = np.diff(at), np.repeat(np.arange(len(at) - 1), np.diff(at))
        order = np.lexsort((keys, common, doc))
        # Two sets this similar share one of this many first shingles, in any order that holds for all.
        need = count - -(-percent * count // 100) + 1
        rare = (np.arange(len(keys)) - at[doc] < need[doc]) & (common[order] > 0)
        some = np.bincount(doc[rare], minlength=len(count)) > 0
        ordered = keys[order].view(np.int64)
        first = np.split(ordered[rare], np.cumsum(np.bincount(doc[rare], minlength=len(count)))[:-1])
        same = np.bitwise_xor.reduceat(np.append(mix(keys), np.uint64(0)), at[:-1]) if len(count) else np.zeros(0, np.uint64)
        return pa.RecordBatch.from_pydict({
            "doc_id": block.doc_ids(), "n": pa.array(count, pa.int64()), "same": pa.array(np.where(count > 0, same, 0).astype(np.uint64).view(np.int64)),
            "rare": pa.array(first, pa.list_(pa.int64())),
            "shingles": pa.array([keys[a:b].view(np.int64) if s else None for a, b, s in zip(at, at[1:], some)], pa.list_(pa.int64()))})

    counted = B.exchange(stored, send, answer, folder, "common")
    B.over_blocks(counted, point, "doc_id long, n long, same long, rare array<long>, shingles array<long>") \
        .withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/points")
    B.release(docs.sparkSession)
    return docs.sparkSession.read.parquet(f"{folder}/points")


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def components(spark: SparkSession, edges: DataFrame, folder: str) -> DataFrame:
    """The smallest node that each node (a, b of ``edges``) can reach, by alternating star contraction."""
    now, i = _stored(edges.selectExpr("greatest(a, b) AS a", "least(a, b) AS b").where("a <> b").distinct(), f"{folder}/edges-0"), 0
    while True:
        i += 1
        both = now.unionAll(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = _stored(large, f"{folder}/large-{i}")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").selectExpr("b AS a", "m AS b").where("a <> b").unionAll(least.selectExpr("a", "m AS b")).distinct()
        after = _stored(small, f"{folder}/edges-{i}")
        if not after.join(after.select(F.col("a").alias("b"), F.lit(1).alias("on")).distinct(), "b", "left_semi").take(1):
            return after.selectExpr("a AS node", "b AS component")
        now = after


def _region_links(table: pa.Table, percent: int) -> pa.Table:
    """Links that join all connected points of one task; points of one ``joined`` are known to be connected."""
    keys, sets = table["key"].to_numpy(), table["shingles"].combine_chunks()
    sets = sets.combine_chunks() if isinstance(sets, pa.ChunkedArray) else sets
    flat, size = sets.flatten().to_numpy(), sets.value_lengths().to_numpy().astype(np.int64)
    at, of = np.concatenate([[0], np.cumsum(size)]), np.repeat(np.arange(len(keys)), size)
    # For each place in ``flat``: where the points that hold the same shingle stand in ``holders``.
    order = np.argsort(flat, kind="stable")
    holders, new = of[order], np.flatnonzero(np.diff(flat[order], prepend=~flat[order[:1]]))
    count, which = np.diff(new, append=len(flat)), np.empty(len(flat), np.int64)
    which[order] = np.repeat(np.arange(len(new)), count)
    group = np.unique(table["joined"].to_numpy(), return_inverse=True)[1]
    live, limit, a, b = np.arange(len(keys)), 1 - percent / 100, [], []
    while len(live) > 1 and (group[live] != group[live[0]]).any():
        # Points of small groups go first: the largest group then needs no pivots of its own.
        pivot = live[np.argmin(np.bincount(group[live])[group[live]])]
        live = live[live != pivot]
        held = which[at[pivot]:at[pivot + 1]]
        both = np.bincount(holders[ranges(new[held], count[held])], minlength=len(keys))[live]
        union = size[live] + size[pivot] - both
        match = live[100 * both >= percent * union]
        link = match[group[match] != group[pivot]]
        a.append(keys[link])
        b.append(np.full(len(link), keys[pivot]))
        group[np.isin(group, group[link])] = group[pivot]
        # A point stays while one of another group may be within reach of it.
        far = 1 - both / union
        near = np.argsort(far)
        live, far = live[near], far[near]
        change = np.cumsum(np.diff(group[live], prepend=-1) != 0)
        first, last = np.searchsorted(far, far - limit - 1e-9), np.searchsorted(far, far + limit + 1e-9, "right") - 1
        live = live[change[first] != change[last]]
    return pa.table({"a": pa.array(np.concatenate([keys[:0], *a]), pa.int64()), "b": pa.array(np.concatenate([keys[:0], *b]), pa.int64())})


def _sized(members: DataFrame) -> DataFrame:
    """Each region's number of points, and how many tasks' worth of points or shingles (region, n) it has."""
    return members.groupBy("region").agg(F.count("*").alias("points"), F.greatest(F.count("*") / _TASK_POINTS, F.sum("n") / _TASK_SHINGLES).alias("tasks"))


def _members(points: DataFrame, percent: int) -> DataFrame:
    """Regions of points that may be close (region, key), each named after its smallest key.

    Sets of this similarity differ in size by one band at most, so a region spans two bands.
    """
    band = F.floor(F.log("n") / (math.log(100 / percent) + 1e-9))
    held = points.select("key", band.alias("band"), F.explode("rare").alias("s"))
    bands = Window.partitionBy("s").orderBy("band")
    found = held.groupBy("s", "band").agg(F.min("key").alias("least"), F.count("*").alias("n")).select(
        "s", "band", "least", "n", F.lag("band").over(bands).alias("before"), F.lead(F.struct("band", "least")).over(bands).alias("next"))
    # A band whose neighbour below is taken has all its own pairs in that region.
    pairs, alone = F.col("next.band") == F.col("band") + 1, (F.col("n") > 1) & ~F.coalesce(F.col("before") == F.col("band") - 1, F.lit(False))
    regions = found.where(F.coalesce(pairs, F.lit(False)) | alone).select(
        "s", F.when(pairs, F.least("least", "next.least")).otherwise(F.col("least")).alias("region"), F.explode(F.array(F.col("band"), F.col("band") + 1)).alias("band"))
    return held.join(regions, ["s", "band"]).select("region", "key").distinct()


def _measured(now: DataFrame) -> DataFrame:
    """The points of each region with what they share (``far``) with some pivots from among them."""
    first = Window.partitionBy("region").orderBy(F.col("joined") != F.col("key"), F.xxhash64("key"))
    pivots = now.select("region", "key", "n", "shingles", "joined", F.row_number().over(first).alias("place")).where(F.col("place") <= _PIVOTS) \
        .groupBy("region").agg(F.sort_array(F.collect_list(F.struct("place", "key", "n", "shingles", "joined"))).alias("pivots"))
    far = F.transform("pivots", lambda p: F.struct(
        p["key"].alias("pivot"), p["joined"].alias("joined"), F.size(F.array_intersect("shingles", p["shingles"])).alias("both"), (F.col("n") + p["n"]).alias("sum")))
    return now.join(pivots, "region").select("region", "key", "n", "shingles", "joined", "points", far.alias("far"))


def _divided(near: DataFrame, percent: int) -> DataFrame:
    """The points of ``near`` that still need comparing, in the regions of their nearest pivots."""
    distance = "(1 - p.both / (p.sum - p.both))"
    reach = 2 * (1 - percent / 100) + 1e-9
    rest = near.where("NOT exists(far, p -> p.pivot = key)").withColumn("nearest", F.expr(f"array_min(transform(far, p -> {distance}))")) \
        .withColumn("cells", F.expr(f"filter(far, p -> {distance} <= nearest + {reach})")) \
        .withColumn("joined", F.expr(f"coalesce(get(filter(far, p -> 100 * p.both >= {percent} * (p.sum - p.both)), 0).joined, joined)"))
    # Where most points lie at a border, one pivot keeps them together.
    whole = rest.groupBy("region").agg((F.sum(F.size("cells")) > 1.25 * F.max("points")).alias("whole"))
    cells = rest.join(whole, "region").withColumn("p", F.explode(F.expr("IF(whole, slice(far, 1, 1), cells)"))).select(
        F.xxhash64("region", "p.pivot").alias("region"), F.expr(f"int(floor(100 * {distance}))").alias("ring"), "key", "n", "shingles", "joined", F.col("points").alias("before"))
    # A point stays while one that isn't known to be connected with it may be within reach.
    rings = f"OVER (PARTITION BY region ORDER BY ring RANGE BETWEEN {101 - percent} PRECEDING AND {101 - percent} FOLLOWING)"
    open_rings = cells.groupBy("region", "ring").agg(F.min("joined").alias("low"), F.max("joined").alias("high")) \
        .selectExpr("region", "ring", f"min(low) {rings} AS low", f"max(high) {rings} AS high").where("low <> high").select("region", "ring")
    return cells.join(open_rings, ["region", "ring"]).drop("ring")


def links(points: DataFrame, folder: str, percent: int) -> DataFrame:
    """Enough links (a, b) between points of at least this similarity to connect all that are connected.

    ``points`` needs key, n, rare and shingles.
    """
    spark = points.sparkSession
    members = _stored(_members(points, percent).join(points.select("key", "n"), "key"), f"{folder}/members")
    # parts: 1 for a region that a task can join, 0 for one that is divided first
    now = members.join(_sized(members), "region").join(points.select("key", "shingles"), "key") \
        .withColumn("joined", F.col("key")).withColumn("parts", F.expr("int(tasks <= 1)")).drop("tasks")
    now = _stored(now, f"{folder}/region-0")
    B.release(spark)
    found, i = [], 0
    while True:
        # Each two parts of a region meet in one task.
        dealt = now.where("parts > 0").withColumn("part", F.expr("pmod(xxhash64(key), parts)")).withColumn("other", F.expr("explode(sequence(0L, parts - 1L))")) \
            .where("parts = 1 OR part <> other").withColumn("task", F.expr("least(part, other) * parts + greatest(part, other)"))
        found.append(_stored(dealt.select("region", "task", "key", "shingles", "joined").groupBy("region", "task").applyInArrow(
            lambda table: _region_links(table, percent), "a long, b long"), f"{folder}/links-{i}"))
        B.release(spark)
        now = now.where("parts = 0")
        if not now.take(1):
            break
        i += 1
        near = _stored(_measured(now), f"{folder}/distances-{i}")
        found.append(near.select("key", F.explode("far").alias("p")).where(f"key <> p.pivot AND 100 * p.both >= {percent} * (p.sum - p.both)")
                     .select(F.col("key").alias("a"), F.col("p.pivot").alias("b")))
        cells = _stored(_divided(near, percent), f"{folder}/cells-{i}")
        # Where pivots hardly thin out a region, more of them would take too many rounds.
        parts = F.expr("CASE WHEN tasks <= 1 THEN 1 WHEN points > 0.75 * before THEN int(ceil(2 * tasks)) ELSE 0 END")
        now = _stored(cells.join(_sized(cells), "region").withColumn("parts", parts).drop("before", "tasks"), f"{folder}/region-{i}")
        B.release(spark)
    out = points.selectExpr("key AS a", "key AS b").limit(0)
    for some in found:
        out = out.unionAll(some)
    return out


def near_duplicates(docs: DataFrame, folder: str, size: int = 5, percent: int = 80) -> DataFrame:
    """Find each document's group of near duplicates.

    Two documents are linked when their sets of lower-cased ``size``-word shingles have a
    Jaccard similarity of ``percent`` or more; a group is all that links connect. ``docs``
    needs doc_id and text. A text without words, NULL included, is linked with nothing.
    Repeated rows are in one group. A NULL id counts as larger than all others; a group of
    nothing else has a NULL component_id.
    Intermediate tables go to ``folder``.

    Returns a row per document: doc_id, n_shingles and component_id, the smallest doc_id
    of its group.
    """
    spark = docs.sparkSession
    rows = _points(docs, folder, size, percent).withColumn("id", F.coalesce("doc_id", B.NO_ID - F.col("row")))
    full = rows.where("n > 0")
    points = full.where("shingles IS NOT NULL").groupBy("same", "n").agg(F.min_by(F.struct("rare", "shingles"), "id").alias("p"), F.min("id").alias("key"))
    points = _stored(points.select("key", "n", "p.*"), f"{folder}/distinct")
    B.release(spark)
    joined = components(spark, links(points, folder, percent), folder)
    B.release(spark)
    copies = full.groupBy("same", "n").agg(F.min("id").alias("node"))
    groups = copies.join(joined, "node", "left").select("same", "n", F.coalesce("component", "node").alias("component"))
    own = F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id"))
    return rows.select("doc_id", "id", "same", "n").join(groups, ["same", "n"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(own < B.NO_ID // 2, own).alias("component_id"))
